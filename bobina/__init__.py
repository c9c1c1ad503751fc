"""bobina: procurement and paper-purchasing analytics on Apache Spark.

Raw spreadsheet extracts (purchase-order lines, paper receipt books and supplier price-quote
workbooks) are typed and cleaned with Spark SQL expressions, then answered with DataFrame jobs:
spend and backlog, ABC classes, supplier and buyer scorecards, payment days, price changes,
received volume and weighted cost, and ranked quote offers.

Sub-packages: ``functions`` (column expressions), ``sources`` (tables, workbooks, exports),
``operators`` (DataFrame -> DataFrame steps), ``plans`` (jobs over a folder of tables) and
``streaming`` (incremental versions of the jobs).
"""

__version__ = "0.1.0"

"""Incremental jobs: files land in rounds, the job restarts from its checkpoint between rounds,
and after the last round the result equals the batch report over all rows."""

import os

from pyspark.sql import functions as F

from bobina.operators import order_reports, orders as order_ops, receipts as receipt_ops
from bobina.operators.quotes import OFFER_COLUMNS, QuoteWorkbooks
from bobina.sources.tables import read_table
from bobina.streaming import orders as order_streams
from bobina.streaming import quotes as quote_streams
from bobina.streaming import receipts as receipt_streams


def land(df, landing, name):
    df.write.mode("overwrite").parquet(os.path.join(landing, name))


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_order_streams_resume(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    lines = read_table(spark, folder, "po_lines")
    first, second = lines.randomSplit([0.6, 0.4], seed=7)
    landing, out_spend, out_aging = (os.path.join(scratch, d) for d in ("landing", "spend", "aging"))
    land(first, landing, "round1")
    order_streams.run_monthly_spend_stream(spark, landing, out_spend)
    order_streams.run_backlog_aging_stream(spark, landing, out_aging)
    land(second, landing, "round2")
    for _ in range(2):  # the second run finds nothing new and must not count anything twice
        order_streams.run_monthly_spend_stream(spark, landing, out_spend)
        order_streams.run_backlog_aging_stream(spark, landing, out_aging)
    groups, terms = read_table(spark, folder, "supplier_groups"), read_table(spark, folder, "payment_terms")
    prepared = order_ops.prepare_order_lines(lines, groups, terms)
    expected_spend = order_reports.monthly_spend(prepared)
    got_spend = spark.read.parquet(os.path.join(out_spend, "monthly_spend"))
    assert rows(got_spend, ["order_month", "spend"]) == rows(expected_spend, ["order_month", "spend"])
    got_aging = spark.read.parquet(os.path.join(out_aging, "backlog_aging"))
    assert rows(got_aging, ["bucket", "bucket_order", "open_value"]) == rows(
        order_reports.backlog_aging(prepared), ["bucket", "bucket_order", "open_value"])


def test_receipt_stream(spark, data_root, scratch):
    receipts = read_table(spark, os.path.join(data_root, "sf0.001"), "receipts")
    a, b = receipts.randomSplit([0.5, 0.5], seed=3)
    landing, out = os.path.join(scratch, "landing"), os.path.join(scratch, "out")
    land(a, landing, "book1")
    receipt_streams.run_receipt_volume_stream(spark, landing, out)
    land(b, landing, "book2")
    receipt_streams.run_receipt_volume_stream(spark, landing, out)
    cols = ["year", "month", "quantity_kg", "quantity_ton", "value_eur", "eur_per_kg"]
    expected = receipt_ops.monthly_volume(receipt_ops.clean_receipts(receipts))
    assert rows(spark.read.parquet(os.path.join(out, "monthly_volume")), cols) == rows(expected, cols)


def test_quote_workbooks_upsert(spark, data_root, scratch):
    cells = read_table(spark, os.path.join(data_root, "sf0.001"), "quote_cells")
    sources = sorted(r.source for r in cells.select("source").distinct().collect())
    early, late = sources[: len(sources) // 2], sources[len(sources) // 2:]
    landing, table = os.path.join(scratch, "landing"), os.path.join(scratch, "table")
    land(cells.filter(F.col("source").isin(*early)), landing, "batch1")
    quote_streams.run_quote_dedupe_incremental(spark, landing, table)
    # A later, broken version of the first workbook (no header row) and the rest of the workbooks.
    broken = cells.filter(F.col("source") == sources[0]).withColumn("value", F.lit("x"))
    land(broken, landing, "batch2")
    land(cells.filter(F.col("source").isin(*late)), landing, "batch3")
    quote_streams.run_quote_dedupe_incremental(spark, landing, table)
    current = quote_streams.current_quotes(spark, table)
    expected = QuoteWorkbooks(cells.filter(F.col("source") != sources[0])).deduped()
    assert rows(current, OFFER_COLUMNS) == rows(expected, OFFER_COLUMNS)
    assert [r.source for r in quote_streams.skipped_workbooks(spark, table).collect()] == [sources[0]]
    # Re-sending the original version restores its offers.
    land(cells.filter(F.col("source") == sources[0]), landing, "batch4")
    quote_streams.run_quote_dedupe_incremental(spark, landing, table)
    assert rows(quote_streams.current_quotes(spark, table), OFFER_COLUMNS) == rows(
        QuoteWorkbooks(cells).deduped(), OFFER_COLUMNS)


def test_quote_files_in_any_batches(spark, data_root, scratch):
    cells = read_table(spark, os.path.join(data_root, "sf0.001"), "quote_cells")
    expected = rows(QuoteWorkbooks(cells).deduped(), OFFER_COLUMNS)
    landing = os.path.join(scratch, "landing")
    land(cells.withColumn("value", F.lit("an older version")).coalesce(1), landing, "a")
    land(cells.repartition(3, "row_idx"), landing, "b")  # every workbook is spread over all files
    for per_batch in (1, 3, 100):
        table = os.path.join(scratch, f"table-{per_batch}")
        quote_streams.run_quote_dedupe_incremental(spark, landing, table, max_files_per_trigger=per_batch)
        assert rows(quote_streams.current_quotes(spark, table), OFFER_COLUMNS) == expected

"""Plan shaping for parsed columns.

Catalyst pushes a filter below the projection that defines the filtered columns by copying the
defining expressions into the filter. For parsed spreadsheet cells those expressions are long
(trim, regular expressions, date assembly), so a filter on a parsed value would evaluate the whole
parse twice and can push generated code past the JVM's 64 KB method limit, disabling whole-stage
codegen. :func:`fence` re-emits the rows through a generator: later filters reference generator
output, which stays above it, so each parse runs once, inside codegen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fence(df: DataFrame) -> DataFrame:
    """The same rows and columns, with filters above this point kept above it."""
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))

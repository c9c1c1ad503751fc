"""Queries compared with their reference SQL, run in DuckDB over the same sample tables."""

import os

import pytest

from bobina.plans import orders, orders_sql, receipts, receipts_sql
from reference_sql import duckdb_rows, same_rows

CASES = [(orders, n, s) for n, s in orders_sql.ORACLE_SQL.items()] + [
    (receipts, n, s) for n, s in receipts_sql.ORACLE_SQL.items()]


@pytest.mark.parametrize("sample", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, module, name, sql, sample):
    folder = os.path.join(data_root, sample)
    columns, expected = duckdb_rows(folder, sql)
    df = getattr(module, name)(spark, folder)
    assert sorted(df.columns) == sorted(columns)
    ok, message = same_rows([tuple(r) for r in df.select(*columns).collect()], expected)
    assert ok, message

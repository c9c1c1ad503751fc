"""Helpers to compare a Spark query with its reference SQL run in DuckDB."""

import datetime as dt
import math
import os

import duckdb

TABLES = ("po_lines", "supplier_groups", "payment_terms", "receipts", "quote_cells", "workbooks")


def duckdb_rows(folder, sql):
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in map(_norm, row))


def same_rows(a, b, rel=1e-9, abs_=1e-9):
    """Order-insensitive equality of two row lists, floats compared with tolerance."""
    if len(a) != len(b):
        return False, f"{len(a)} rows vs {len(b)}"
    for x, y in zip(sorted(a, key=_sort_key), sorted(b, key=_sort_key)):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)) and v is not None:
                if not math.isclose(u, float(v), rel_tol=rel, abs_tol=abs_):
                    return False, f"{x} vs {y}"
            elif isinstance(u, dt.date) and isinstance(v, dt.date):
                if _norm(u) != _norm(v):
                    return False, f"{x} vs {y}"
            elif u != v:
                return False, f"{x} vs {y}"
    return True, ""

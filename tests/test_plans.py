"""Physical plans have the shape that scales: no Python in the SQL paths, broadcast lookups,
partial top-n, and windows over whole inputs only per ranking slice."""

import os
import re

import pytest

from bobina.plans import orders, quotes, receipts

PYTHON_NODES = ("ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


def test_order_path_has_no_python_and_broadcasts_lookups(spark, folder, capsys):
    text = plan(orders.prepared_lines(spark, folder), capsys)
    assert not any(node in text for node in PYTHON_NODES)
    assert len(re.findall(r"\(\d+\) BroadcastHashJoin", text)) == 2


def test_scans_read_only_needed_columns(spark, folder, capsys):
    text = plan(orders.monthly_spend(spark, folder), capsys)
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    lines = [s for s in schemas if "pos_value" in s]
    assert len(lines) == 1
    assert sorted(f.split(":")[0] for f in lines[0].split(",")) == ["order_date", "pos_value"]


def test_top_lists_are_partial(spark, folder, capsys):
    assert "TakeOrderedAndProject" in plan(orders.top_buyers(spark, folder), capsys)
    for df in (orders.price_changes(spark, folder), quotes.dedupe_quotes(spark, folder)):
        # One limit before the shuffle (partial) and one after it (final).
        assert len(re.findall(r"\(\d+\) WindowGroupLimit", plan(df, capsys))) == 2


@pytest.mark.parametrize("query", [orders.abc_suppliers, orders.follow_up_list, receipts.supplier_ranking_ytd])
def test_rankings_window_per_slice(spark, folder, capsys, query):
    text = plan(query(spark, folder), capsys)
    # Each window runs per ranking slice, or over the per-slice counts (one row per slice).
    windows = re.findall(r"\(\d+\) Window\n(Input \[\d+\]: \[[^\]]*\]\nArguments: .*)", text)
    assert windows
    assert all("_slice" in w for w in windows)


def test_no_python_in_quote_and_receipt_paths(spark, folder, capsys):
    for df in (quotes.quote_summary(spark, folder), receipts.monthly_volume_grid(spark, folder)):
        text = plan(df, capsys)
        assert not any(node in text for node in PYTHON_NODES)


def test_monthly_grid_reads_receipts_once(spark, folder, capsys):
    assert len(re.findall(r"\(\d+\) Scan parquet", plan(receipts.monthly_volume_grid(spark, folder), capsys))) == 1


@pytest.mark.parametrize("query, scans", [(quotes.quote_summary, 2), (quotes.promote_headers, 2), (quotes.quote_audit, 3)])
def test_quote_reports_scan_the_cells_seldom(spark, folder, capsys, query, scans):
    assert len(re.findall(r"\(\d+\) Scan parquet", plan(query(spark, folder), capsys))) <= scans

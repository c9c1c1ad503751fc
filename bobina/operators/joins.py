"""Joins against small sides: broadcast only behind a row-count check, else a shuffle join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sides with at most this many rows are broadcast; larger ones are joined by shuffle (where AQE
# may still pick a broadcast from runtime sizes, and splits skewed partitions).
BROADCAST_MAX_ROWS = 1_000_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows; reads at most ``max_rows + 1`` of them."""
    return df.limit(max_rows + 1).count() <= max_rows


def join_small(left: DataFrame, right: DataFrame, on: str | list[str] | Column, how: str = "left",
               max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``right`` to ``left``, broadcasting ``right`` when its size check passes."""
    return left.join(F.broadcast(right) if is_small(right, max_rows) else right, on=on, how=how)

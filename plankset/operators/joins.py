"""Join helpers for dimension tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when it holds at most this many rows.
BROADCAST_MAX_ROWS = 200_000


def is_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> bool:
    """Whether ``df`` has at most ``max_rows`` rows, reading at most one row more than that."""
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when a bounded count proves it small, else leave it to a shuffle join.

    The count reads at most ``max_rows + 1`` rows of an already small table (taxonomy, grouping
    sheet), so the check is cheap, and a side that outgrows the bound falls back to a sort-merge
    join instead of exhausting executor memory.
    """
    return F.broadcast(df) if is_small(df, max_rows) else df

"""Broadcast only what is proven small.

Metadata tables (fields, dictionary, settings, per-table plans) have one row
per source column or table, so they stay small whatever the change volume.
Their size is still checked before they are broadcast; past the limit the
join falls back to a shuffle join picked by the planner.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Upper bound on rows for a metadata side to be broadcast. A source system
# has at most tens of thousands of tables and columns.
MAX_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it has at most ``max_rows`` rows, else ``df``."""
    if df.isStreaming:
        return df
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df

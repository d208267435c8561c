"""Applying ordered changes by key: latest change, live rows, stored state.

Change order is ``(_batch, _pos)``: the source's send sequence and the record
position in the body. Copies of a message produce the same ``(_batch, _pos)``
and the same values, so they collapse inside the per-key aggregation without a
separate de-duplication pass. Keys compare NULL-safe (grouping puts NULLs
together).

Skew: one key may carry a large share of all changes. Every per-key step is an
aggregation with a map-side partial stage, so a hot key reaches its reducer as
one row per map task, never as its full history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UPSERT = "UPSERT"
DELETE = "DELETE"
HIDDEN_COLUMNS = ("_batch", "_pos", "_received", "change_type")


def change_order() -> F.Column:
    """Later send order wins; among copies the earliest landing wins."""
    return F.struct(F.col("_batch"), F.col("_pos"), F.negative(F.unix_micros("_received")))


def latest_per_key(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The last change of every key, deletes included.

    Input columns: the keys, payload columns, ``_batch``, ``_pos``,
    ``_received`` and ``change_type``. Output: the same columns, one row per key.
    """
    keys = list(keys)
    others = [c for c in changes.columns if c not in keys]
    best = F.max_by(F.struct(*others), change_order())
    return changes.groupBy(*keys).agg(best.alias("_last")).select(*keys, "_last.*")


def live_rows(latest: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Keys whose last change is an upsert, with that change's values."""
    return latest.where(F.col("change_type") == UPSERT).select(*columns)


def apply_changes(state: DataFrame | None, changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New state from stored state plus newly landed changes.

    State rows keep their order columns and delete markers, so an older change
    landing late never overrides a newer one and a replayed message changes
    nothing: the merge is the same per-key maximum as a full replay.
    """
    combined = changes if state is None else state.unionByName(changes)
    return latest_per_key(combined, keys)


def key_change_stats(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key: changes, deletes, first and last batch, and whether it is live.

    Copies are removed by a first aggregation on (key, _batch, _pos), whose
    shuffle spreads a hot key over many reducers; the second aggregation then
    sees at most one row per change.
    """
    keys = list(keys)
    once = (changes.groupBy(*keys, "_batch", "_pos")
            .agg(F.first("change_type").alias("change_type")))
    order = F.struct("_batch", "_pos")
    return once.groupBy(*keys).agg(
        F.count("*").alias("changes"),
        F.sum((F.col("change_type") == DELETE).cast("long")).alias("deletes"),
        F.min("_batch").alias("first_batch"),
        F.max("_batch").alias("last_batch"),
        (F.max_by("change_type", order) == UPSERT).alias("live"),
    )

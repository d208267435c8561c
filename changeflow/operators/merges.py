"""Merging at fixed times, with a log of what each merge did to its target.

Changes that landed wait for the next merge time. When several merge times have
passed, all that is due goes into the target in one merge, which leaves the same
rows as one merge after the other; the log still has every merge time apart. So a
backlog of a year costs one rewrite of the target, not one for each quarter hour.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.operators import replicate_all as RA
from changeflow.operators.changes import UPSERT, latest_per_key
from changeflow.plans.spec import TableSpec
from changeflow.sources.targets import TargetStore, new_part

QUARTER_HOUR = dt.timedelta(minutes=15)
MERGES = "_merges"
LOG_COLUMNS = ("changes", "inserted", "updated", "deleted", "live_rows")
LOG_SCHEMA = f"table_name string, merged_at timestamp, {', '.join(f'{c} long' for c in LOG_COLUMNS)}, logged_at timestamp"


def next_merge(landed: Column, every: dt.timedelta = QUARTER_HOUR) -> Column:
    """The first merge time after ``landed``; merge times are whole multiples of ``every`` in UTC."""
    seconds = int(every.total_seconds())
    return F.timestamp_seconds((F.floor(F.unix_seconds(landed) / seconds) + 1) * seconds)


def merge_outcomes(state: DataFrame | None, changes: DataFrame, spec: TableSpec, every: dt.timedelta = QUARTER_HOUR) -> DataFrame:
    """What each merge of ``changes`` does to a keyed table that holds ``state``: one row per merge time with changes.

    A key counts as updated if it is live before and after and its row comes from
    another change. Changes are first reduced to one row per key and merge time, so
    a key that takes most of the changes is no more than one row per merge time
    when its merges are put in order.
    """
    place = F.struct("_batch", "_pos", "change_type")
    key = F.array(*(F.col(k).cast("string") for k in spec.keys)).alias("key")
    once = latest_per_key(changes.select(key, "_batch", "_pos", "_received", "change_type"), ["_batch", "_pos"])
    steps = (once.groupBy("key", next_merge(F.col("_received"), every).alias("merged_at"))
             .agg(F.max(place).alias("last"), F.count("*").alias("changes")))
    if state is not None:
        held = state.select(key, F.lit(None).cast("timestamp").alias("merged_at"), place.alias("last"), F.lit(0).cast("long").alias("changes"))
        steps = steps.unionByName(held)
    earlier = Window.partitionBy("key").orderBy("merged_at").rowsBetween(Window.unboundedPreceding, -1)
    steps = steps.withColumn("before", F.max("last").over(earlier)).withColumn("after", F.greatest("before", "last"))
    was_live, is_live = (F.coalesce(F.col(f"{side}.change_type") == UPSERT, F.lit(False)) for side in ("before", "after"))
    count = lambda condition: F.count_if(condition)
    merges = steps.groupBy("merged_at").agg(
        F.sum("changes").alias("changes"), count(~was_live & is_live).alias("inserted"),
        count(was_live & is_live & (F.col("before") != F.col("after"))).alias("updated"), count(was_live & ~is_live).alias("deleted"))
    # The rows held before come first: their merge time is null. There is one row per merge time.
    so_far = Window.partitionBy("table_name").orderBy("merged_at")
    return (merges.withColumn("table_name", F.lit(spec.table_name))
            .withColumn("live_rows", F.sum(F.col("inserted") - F.col("deleted")).over(so_far)).where("merged_at IS NOT NULL")
            .select("table_name", "merged_at", *LOG_COLUMNS))


def merge_due(messages: DataFrame, plans: DataFrame, specs: dict[str, TableSpec], store: TargetStore, quarantine: str,
              every: dt.timedelta = QUARTER_HOUR, until: dt.datetime | None = None) -> None:
    """Merge landed messages into the targets and log what the merge at each merge time did.

    ``messages`` may hold any that were merged before. With ``until``, those whose
    merge time comes later wait for a later call; without it all are due.
    """
    due = messages if until is None else messages.where(next_merge(F.col("received_at"), every) <= F.lit(until))

    def merge(spec: TableSpec, changes: DataFrame) -> None:
        if spec.keys:
            outcomes = merge_outcomes(store.read_state(spec), changes, spec, every)
            outcomes.withColumn("logged_at", F.current_timestamp()).coalesce(1).write.parquet(new_part(f"{store.root}/{MERGES}"))
        store.merge(spec, changes)

    RA.apply_batch(due, plans, specs, store, quarantine, write=merge)


def merge_log(store: TargetStore) -> DataFrame:
    """One row per table and merge. Of a merge that was cut short and done again, the first entry counts."""
    parts = store.fs.complete_parts(f"{store.root}/{MERGES}")
    if not parts:
        return store.spark.createDataFrame([], LOG_SCHEMA).drop("logged_at")
    rows = store.spark.read.schema(LOG_SCHEMA).parquet(*parts)
    return rows.groupBy("table_name", "merged_at").agg(F.min_by(F.struct(*LOG_COLUMNS), "logged_at").alias("m")).select("table_name", "merged_at", "m.*")

"""Which messages a set of targets has taken in, and what became of their records.

Every write adds its messages to ``<root>/_applied``: per message the number of
records and how many were accepted, rejected or held back because the table's
metadata is missing or incomplete. Later writes leave those messages out before
they decode anything, so replays cost next to nothing, and counts per table stay
right however often a message lands and whoever writes it. The rows are sorted by
batch number, which Parquet stores in a few bytes each, and only the range of
batches that a write touches is read.

Traffic is counted apart, in ``<root>/_traffic``, copies included. Each write has
a name; a micro-batch that is delivered again has the same one and counts once.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.operators import messages as M
from changeflow.plans.bounded import MAX_BROADCAST_ROWS, bounded_broadcast
from changeflow.sources.targets import TargetStore, new_part, same_values

APPLIED = "_applied"
TRAFFIC = "_traffic"
MESSAGE = ["table_name", "batch_index"]
APPLIED_SCHEMA = "table_name string, batch_index long, records long, accepted long, rejected long, held long"
TRAFFIC_SCHEMA = "table_name string, messages long, records long, bytes long"


def applied_messages(store: TargetStore) -> DataFrame:
    """One row per message with its counts; of several rows the one that held least back counts."""
    parts = store.fs.complete_parts(f"{store.root}/{APPLIED}")
    if not parts:
        return store.spark.createDataFrame([], APPLIED_SCHEMA)
    rows = store.spark.read.schema(APPLIED_SCHEMA).parquet(*parts)
    return rows.groupBy(*MESSAGE).agg(F.min_by(F.struct("records", "accepted", "rejected", "held"), "held").alias("m")).select(*MESSAGE, "m.*")


def unapplied(messages: DataFrame, store: TargetStore) -> DataFrame:
    """``messages`` without those applied before and without copies that landed after the first one.

    Only the narrow columns are compared. Messages that were held back come again.
    """
    return unapplied_among(messages, store)(messages)


def unapplied_among(landed: DataFrame, store: TargetStore) -> Callable[[DataFrame], DataFrame]:
    """What :func:`unapplied` does, for any rows about the messages in ``landed``, which needs no bodies."""
    landed = landed.select(*MESSAGE, "received_at")
    first = landed.groupBy(*MESSAGE).agg(F.min("received_at").alias("first"), F.max("received_at").alias("last"))
    copies = first.where("last > first").select(*MESSAGE, "first")
    later = bounded_broadcast(landed.join(bounded_broadcast(copies), MESSAGE).where("received_at > first").select(*MESSAGE, "received_at").distinct())

    def first_landed(rows: DataFrame) -> DataFrame:
        return rows.join(later, [*MESSAGE, "received_at"], "left_anti").select(*rows.columns)

    if not store.fs.exists(f"{store.root}/{APPLIED}"):
        return first_landed
    low, high = landed.agg(F.min("batch_index"), F.max("batch_index")).first()
    done = applied_messages(store).where(F.col("batch_index").between(low, high) & (F.col("held") == 0))
    again = done.join(first, MESSAGE, "left_semi").select(*MESSAGE)
    if again.limit(MAX_BROADCAST_ROWS + 1).count() <= MAX_BROADCAST_ROWS:
        return lambda rows: first_landed(rows).join(F.broadcast(again), MESSAGE, "left_anti").select(*rows.columns)
    # After a large replay few messages are left: those are looked for, so that no bodies are shuffled to be dropped.
    new = bounded_broadcast(first.join(again, MESSAGE, "left_anti").select(*MESSAGE))
    return lambda rows: (first_landed(rows).alias("landed").join(new.alias("new"), same_values("landed", "new", MESSAGE), "left_semi")
                         .select(*rows.columns))


def record_applied(messages: DataFrame, rejects: DataFrame | None, store: TargetStore, complete: list[str]) -> None:
    """Note that ``messages`` have been applied; call it last, when everything else is stored.

    ``rejects`` is the quarantine. Records of tables that are not in ``complete`` are held back.
    """
    sizes = M.message_records(messages).groupBy(*MESSAGE).agg(F.max(F.when(~M.is_marker(F.col("kind")), F.col("records"))).alias("records"))
    counted = sizes.withColumn("records", F.coalesce("records", F.lit(0)).cast("long"))
    if rejects is None:
        counted = counted.withColumn("failed", F.lit(0).cast("long"))
    else:
        failed = (rejects.select(*MESSAGE, "record_pos").distinct().groupBy(*MESSAGE).agg(F.count("*").alias("failed")))
        counted = counted.join(failed, MESSAGE, "left").withColumn("failed", F.coalesce("failed", F.lit(0)))
    held = ~F.col("table_name").isin(complete)
    nothing = F.lit(0).cast("long")
    rows = counted.select(*MESSAGE, "records",
                          F.when(held, nothing).otherwise(F.col("records") - F.col("failed")).alias("accepted"),
                          F.when(held, nothing).otherwise(F.col("failed")).alias("rejected"),
                          F.when(held, F.col("records")).otherwise(nothing).alias("held"))
    rows.repartitionByRange("batch_index").sortWithinPartitions("batch_index").write.parquet(new_part(f"{store.root}/{APPLIED}"))


def record_traffic(messages: DataFrame, store: TargetStore, write: str | None = None, counted: DataFrame | None = None) -> None:
    """Count what passed, copies and markers included, under the name of this write.

    ``counted`` are the messages' :func:`changeflow.operators.messages.message_records`, if known.
    """
    folder = f"{store.root}/{TRAFFIC}/{write or uuid.uuid4().hex}"
    if write and store.fs.complete_parts(folder):
        return
    rows = M.message_records(messages if counted is None else counted).groupBy("table_name").agg(
        F.count("*").alias("messages"), F.sum("records").cast("long").alias("records"), F.sum("bytes").alias("bytes"))
    rows.write.parquet(new_part(folder))


def traffic(store: TargetStore) -> DataFrame:
    """``(table_name, messages, records, bytes)`` over all writes. Of an unfinished write's attempts one counts."""
    base = f"{store.root}/{TRAFFIC}"
    parts = [found[0] for name in store.fs.list_names(base) if (found := store.fs.complete_parts(f"{base}/{name}"))]
    if not parts:
        return store.spark.createDataFrame([], TRAFFIC_SCHEMA)
    rows = store.spark.read.schema(TRAFFIC_SCHEMA).parquet(*parts)
    return rows.groupBy("table_name").agg(*(F.sum(c).alias(c) for c in ("messages", "records", "bytes")))

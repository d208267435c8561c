"""Structured Streaming replication, cleansing and metering.

Replication state lives in the target tables themselves (every key's last
change with its order columns and delete marker), so the stream needs no
state store and no watermark: each micro-batch is merged into the stored
state by send order, which makes late, replayed and duplicated messages
harmless. Batch loads, backfills and streams can follow each other on one target.
A failed write fails the micro-batch, and a restart merges it again.

A stream can put merging off: its micro-batches then only append their changes,
which readers merge, and a new table version is due after a given time.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from changeflow.operators import metering as MT
from changeflow.operators import replicate as REP
from changeflow.operators import replicate_all as RA
from changeflow.operators.decode import dealt_out, kept_on_disk
from changeflow.operators.messages import message_records
from changeflow.plans.spec import TableSpec
from changeflow.sources.applied import record_traffic, unapplied_among
from changeflow.sources.targets import TargetStore

STALENESS = dt.timedelta(minutes=15)  # how long changes wait for the next table version by default


def _run(writer, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


class MergeClock:
    """Tells when stored changes are due to be merged; with no interval, at once."""

    def __init__(self, every: dt.timedelta | None):
        self.every, self.last = every, dt.datetime.now(dt.UTC)

    def due(self) -> bool:
        return self.every is None or dt.datetime.now(dt.UTC) - self.last >= self.every

    def reset(self) -> None:
        self.last = dt.datetime.now(dt.UTC)


def replicate_stream(messages: DataFrame, spec: TableSpec, store: TargetStore, checkpoint: str,
                     quarantine: str | None = None, available_now: bool = True,
                     merge_every: dt.timedelta | None = None) -> StreamingQuery:
    """Continuously replicate one table from a message stream into ``store``.

    Each micro-batch is merged with the latest state, whoever wrote it, into the
    next version, or with ``merge_every`` only appended until that much time has
    passed. Merging a change twice changes nothing, so a repeated micro-batch is
    harmless. Markers and empty messages write nothing.
    """
    clock = MergeClock(merge_every)

    def apply(batch: DataFrame, epoch: int) -> None:
        mine = batch.where((F.col("table_name") == spec.table_name) & (F.col("kind") != "Element") & (F.col("body") != ""))
        if mine.isEmpty():
            return
        due = clock.due()
        mine = mine.persist()
        try:
            REP.replicate(mine, spec, store, quarantine=quarantine, merge=due)
        finally:
            mine.unpersist()
        if due:
            clock.reset()

    return _run(messages.writeStream.foreachBatch(apply), checkpoint, available_now)


def replicate_all_stream(messages: DataFrame, fields: DataFrame, dictionary: DataFrame,
                         settings: DataFrame, store: TargetStore, checkpoint: str,
                         quarantine: str, available_now: bool = True,
                         merge_every: dt.timedelta | None = STALENESS) -> StreamingQuery:
    """Continuously replicate every configured table from one message stream.

    Micro-batches append their changes; every ``merge_every`` the tables get new
    versions (None: with each micro-batch). What passes is counted on the way,
    see :func:`changeflow.sources.applied.traffic`; a micro-batch that is
    delivered again has the same name, made of the checkpoint's and its number,
    and counts once.
    """
    plans = RA.table_plans_for(fields, dictionary, settings)
    specs = RA.replicable_specs(fields, dictionary, settings)
    clock = MergeClock(merge_every)
    stream = stream_name(store, checkpoint)

    def append(spec: TableSpec, changes: DataFrame) -> None:
        store.append_changes(changes, spec)

    def apply(batch: DataFrame, epoch: int) -> None:
        if batch.isEmpty():
            return
        # Bodies are read once to count their records and once to decode them; all else is told from the counts,
        # which are dealt out anew, since they need far fewer tasks than the bodies.
        with dealt_out(batch) as landed, kept_on_disk(message_records(landed).repartition("table_name", "batch_index")) as counted:
            fresh = unapplied_among(counted, store)
            RA.apply_fresh(fresh(landed), plans, specs, store, quarantine, store.merge if merge_every is None else append, fresh(counted))
            record_traffic(landed, store, f"{stream}-{epoch}", counted)
        if merge_every is not None and clock.due():
            RA.run_concurrently(store.merge, specs.values())
            clock.reset()

    return _run(messages.writeStream.foreachBatch(apply), checkpoint, available_now)


def stream_name(store: TargetStore, checkpoint: str) -> str:
    """A name that a stream keeps over restarts, stored beside its progress; a new checkpoint gets a new one."""
    path = f"{checkpoint}/changeflow-stream"
    if not store.fs.exists(path):
        store.fs.write_text(path, uuid.uuid4().hex)
    return store.fs.read_text(path)


def cleanse_stream(messages: DataFrame, fields: DataFrame, dictionary: DataFrame, settings: DataFrame,
                   output: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Cleanse messages continuously into a Parquet folder (exactly once)."""
    cleansed = RA.cleanse_messages(messages, fields, dictionary, settings)
    return _run(cleansed.writeStream.format("parquet").option("path", output), checkpoint, available_now)


def running_throughput(messages: DataFrame, output: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Keep cumulative records, bytes and landing span up to date per micro-batch.

    The totals are a global streaming aggregation (state checkpointed); each
    micro-batch overwrites ``output`` with the current totals.
    """
    traffic = MT.measured(messages)
    totals = traffic.agg(F.sum("_records").alias("records"), F.sum("_bytes").alias("bytes"),
                         F.min("received_at").alias("first_at"), F.max("received_at").alias("last_at"))

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = totals.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, checkpoint, available_now)


def throughput_windows(messages: DataFrame, output: str, checkpoint: str, width: str = "1 minute",
                       available_now: bool = True) -> StreamingQuery:
    """Records and KiB per landing-time window; late rows still count.

    No watermark: a row landing late still updates its window. The window
    state is bounded by the landing span, one row per window.
    """
    windows = MT.windowed_traffic(MT.measured(messages), width)

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("overwrite").parquet(output)

    writer = windows.writeStream.outputMode("complete").foreachBatch(publish)
    return _run(writer, checkpoint, available_now)


def read_totals(spark: SparkSession, output: str) -> DataFrame:
    """Rates from the published running totals."""
    totals = spark.read.parquet(output)
    elapsed = (F.unix_micros("last_at") - F.unix_micros("first_at")) / 1_000_000.0
    kib = F.coalesce(F.col("bytes"), F.lit(0)) / MT.KIB
    return totals.select(
        F.coalesce("records", F.lit(0)).cast("long").alias("records"), kib.alias("kib"),
        elapsed.alias("elapsed_seconds"),
        F.when(elapsed > 0, F.col("records") / elapsed).alias("records_per_second"),
        F.when(elapsed > 0, kib / elapsed).alias("kib_per_second"))

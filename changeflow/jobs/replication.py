"""Replication jobs over a landing folder: one source table into its target.

Each job takes a session and the landing folder, writes its outputs (target
table, quarantine) into a fresh folder under the session's shared folder, and
returns the written table read back.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.operators import changes as CH
from changeflow.operators import project as PR
from changeflow.operators import replicate as REP
from changeflow.operators import replicate_all as RA
from changeflow.operators.decode import dealt_out
from changeflow.plans.spec import TableSpec, collect_spec
from changeflow.session import prepare, run_folder
from changeflow.sources.tables import Landing
from changeflow.sources.targets import TargetStore, append_changelog, read_changelog, read_quarantine, write_quarantine

TU_HEAD = "/NRD/TU_HEAD"
ORDER_HEADERS = "ZSD_ORD_HDR"
MATERIAL = "ZMM_MATERIAL"
EVENT_LOG = "/NRD/EVT_LOG"
BATCHES_PER_TASK = 200  # changelog partitions that a task writes

# Points in time used by the as-of, staleness and incremental jobs (UTC).
SNAPSHOT_CUT = "2026-03-05 00:00:00"
STALENESS_SNAPSHOT_AT = "2026-03-05 12:00:00"
STALENESS_READS = ("2026-03-05 12:10:00", "2026-03-05 18:00:00")
STALENESS_BOUND_MINUTES = 15
INCREMENTAL_CUT = "2026-03-05 00:00:00"


def utc(text: str) -> F.Column:
    """A UTC timestamp literal, whatever the session time zone."""
    return F.to_timestamp(F.lit(text + "Z"), "yyyy-MM-dd HH:mm:ssX")


def table_spec(landing: Landing, table: str) -> TableSpec:
    return collect_spec(landing.fields, landing.dictionary, landing.settings, table)


def replicate_one(spark: SparkSession, landing_dir: str, table: str, job: str) -> DataFrame:
    """Replicate ``table`` from the landing folder and return its live rows."""
    landing = Landing(prepare(spark), landing_dir)
    spec = table_spec(landing, table)
    run = run_folder(spark, job)
    store = TargetStore(spark, f"{run}/warehouse")
    REP.replicate(landing.messages, spec, store, quarantine=f"{run}/quarantine")
    return store.read_current(spec)


def replicate_tu_head(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current /NRD/TU_HEAD: initial load and deltas through one path."""
    return replicate_one(spark, landing_dir, TU_HEAD, "replicate_tu_head")


def replicate_order_headers(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current ZSD_ORD_HDR (Optimize mode, ALPHA on ORDER_NO)."""
    return replicate_one(spark, landing_dir, ORDER_HEADERS, "replicate_order_headers")


def replicate_material_passthrough(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current ZMM_MATERIAL (Passthrough mode, ALPHA on MATERIAL)."""
    return replicate_one(spark, landing_dir, MATERIAL, "replicate_material_passthrough")


def append_event_log(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every accepted change of the keyless /NRD/EVT_LOG, appended once."""
    return replicate_one(spark, landing_dir, EVENT_LOG, "append_event_log")


def clustered_write(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current /NRD/TU_HEAD written range-partitioned and sorted by its keys."""
    return replicate_one(spark, landing_dir, TU_HEAD, "clustered_write")


def _tu_head(spark: SparkSession, landing_dir: str) -> tuple[Landing, TableSpec]:
    landing = Landing(prepare(spark), landing_dir)
    return landing, table_spec(landing, TU_HEAD)


def _accepted_changes(messages: DataFrame, spec: TableSpec) -> DataFrame:
    return REP.change_rows(PR.table_changes(messages, spec), spec)


def latest_per_key(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Last accepted change of every /NRD/TU_HEAD key, deletes included."""
    landing, spec = _tu_head(spark, landing_dir)
    latest = CH.latest_per_key(_accepted_changes(landing.messages, spec), spec.keys)
    return latest.select(*spec.keys, "_batch", "_pos", "change_type")


def key_change_stats(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per /NRD/TU_HEAD key: changes, deletes, first and last batch, live."""
    landing, spec = _tu_head(spark, landing_dir)
    return CH.key_change_stats(_accepted_changes(landing.messages, spec), spec.keys)


def snapshot_as_of(spark: SparkSession, landing_dir: str, cut_received: str = SNAPSHOT_CUT) -> DataFrame:
    """/NRD/TU_HEAD as it stood before a point in the source's send order.

    The cut is the first batch index landed at or after ``cut_received``;
    every message sent before it counts, whenever it landed.
    """
    landing, spec = _tu_head(spark, landing_dir)
    messages = landing.messages
    cut = messages.where(F.col("received_at") >= utc(cut_received)).agg(F.min("batch_index").alias("_cut"))
    before = (messages.crossJoin(F.broadcast(cut))
              .where(F.col("batch_index") < F.col("_cut")).drop("_cut"))
    return REP.current_table(before, spec)


def changelog_append(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Typed, labelled /NRD/TU_HEAD changes appended by source batch, read back."""
    landing, spec = _tu_head(spark, landing_dir)
    run = run_folder(spark, "changelog_append")
    with dealt_out(landing.messages.where(F.col("table_name") == TU_HEAD)) as messages:
        typed = PR.table_changes(messages, spec)
        write_quarantine(REP.quarantined_rows(typed, spec), f"{run}/quarantine")
        append_changelog(REP.change_rows(typed, spec).drop("_received"), f"{run}/changelog",
                         tasks=-(-messages.count() // BATCHES_PER_TASK) or 1)
    log = read_changelog(spark, f"{run}/changelog")
    return log.select(*spec.target_names, "_batch", F.col("_pos").cast("int").alias("_pos"), "change_type")


def bounded_staleness_read(spark: SparkSession, landing_dir: str,
                           read_at: Sequence[str] = STALENESS_READS,
                           snapshot_at: str = STALENESS_SNAPSHOT_AT,
                           bound_minutes: int = STALENESS_BOUND_MINUTES) -> DataFrame:
    """What reads of /NRD/TU_HEAD at the times ``read_at``, in ascending order, are served.

    The stored snapshot holds everything landed up to ``snapshot_at``. A read
    within ``bound_minutes`` of it is served as stored; a later one first takes in
    what has landed since and moves the snapshot on.
    """
    landing, spec = _tu_head(spark, landing_dir)
    store = TargetStore(spark, f"{run_folder(spark, 'bounded_staleness_read')}/warehouse")
    messages, held = landing.messages, snapshot_at
    REP.replicate(messages.where(F.col("received_at") <= utc(held)), spec, store)
    served = []
    for moment in read_at:
        stale = dt.datetime.fromisoformat(moment) - dt.datetime.fromisoformat(held)
        fresh = stale <= dt.timedelta(minutes=bound_minutes)
        if not fresh:
            landed = messages.where((F.col("received_at") > utc(held)) & (F.col("received_at") <= utc(moment)))
            REP.replicate(landed, spec, store, merge=False)
            held = moment
        served.append(store.read_current(spec).select("*", utc(moment).alias("read_at"),
                                                      F.lit("snapshot" if fresh else "merged").alias("served_from")))
    return reduce(DataFrame.unionByName, served)


def incremental_merge(spark: SparkSession, landing_dir: str, cut: str = INCREMENTAL_CUT) -> DataFrame:
    """Build /NRD/TU_HEAD from messages landed before ``cut``, then apply the
    rest to the stored table; the result equals a full replay."""
    landing, spec = _tu_head(spark, landing_dir)
    store = TargetStore(spark, f"{run_folder(spark, 'incremental_merge')}/warehouse")
    messages = landing.messages
    REP.replicate(messages.where(F.col("received_at") < utc(cut)), spec, store)
    REP.replicate(messages.where(F.col("received_at") >= utc(cut)), spec, store)
    return store.read_current(spec)


def replicate_all_tables(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replicate every configured table into its own target; per-table outcome."""
    landing = Landing(prepare(spark), landing_dir)
    run = run_folder(spark, "replicate_all_tables")
    return RA.replicate_all(landing.messages, landing.fields, landing.dictionary, landing.settings,
                            TargetStore(spark, f"{run}/warehouse"), f"{run}/quarantine")


def quarantine_table(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The quarantine that replicating all tables leaves, after a second run over the same messages."""
    landing = Landing(prepare(spark), landing_dir)
    run = run_folder(spark, "quarantine_table")
    for _ in range(2):
        RA.replicate_all(landing.messages, landing.fields, landing.dictionary, landing.settings,
                         TargetStore(spark, f"{run}/warehouse"), f"{run}/quarantine")
    return read_quarantine(spark, f"{run}/quarantine")


def cleansed_feed(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Publish cleansed messages with their options and field lists, and read the feed back."""
    landing = Landing(prepare(spark), landing_dir)
    feed = f"{run_folder(spark, 'cleansed_feed')}/feed"
    RA.cleansed_feed(landing.messages, landing.fields, landing.dictionary, landing.settings).write.parquet(feed)
    return spark.read.parquet(feed)


def cleanse_messages(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every message of a configured table with its body cleansed and re-encoded."""
    landing = Landing(prepare(spark), landing_dir)
    return RA.cleanse_messages(landing.messages, landing.fields, landing.dictionary, landing.settings)

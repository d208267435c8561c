"""Jobs about running replication: handing over between batch and stream, restarts, accounting, readmission, new field lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.jobs.replication import utc
from changeflow.operators import history as H
from changeflow.operators import layouts as LAY
from changeflow.operators import merges as MG
from changeflow.operators import replicate_all as RA
from changeflow.operators.decode import spread_out
from changeflow.session import prepare, run_folder
from changeflow.sources.changelogs import Changelog
from changeflow.sources.applied import applied_messages, traffic
from changeflow.sources.tables import Landing, read_messages, read_table
from changeflow.sources.targets import TargetStore
from changeflow.streaming import replicate as ST

BATCH_UNTIL, STREAM_FROM, STREAM_STOPS = "2026-03-04 00:00:00", "2026-03-05 00:00:00", "2026-03-06 00:00:00"
RESTART_AT = "2026-03-05 00:00:00"
COMPACTED_BEFORE = "2026-03-05 00:00:00"
DELIVERY = ("ZLE_DELIVERY", "Optimize", True, "DELIV_NO", False, "erp", "le_delivery")
TOO_LONG = "too_long"


class AllTables:
    """All targets of one landing folder, written by batch loads and by one stream in turn."""

    def __init__(self, spark: SparkSession, landing_dir: str, job: str):
        self.spark, self.landing = spark, Landing(prepare(spark), landing_dir)
        self.metadata = self.landing.fields, self.landing.dictionary, self.landing.settings
        self.folder = run_folder(spark, job)
        self.quarantine, self.inbox = f"{self.folder}/quarantine", f"{self.folder}/inbox"
        self.store = TargetStore(spark, f"{self.folder}/warehouse")
        self.specs = RA.replicable_specs(*self.metadata)

    def between(self, start: str | None, end: str | None) -> DataFrame:
        """Messages landed from ``start`` to before ``end``."""
        landed = self.landing.messages
        if start:
            landed = landed.where(F.col("received_at") >= utc(start))
        return landed.where(F.col("received_at") < utc(end)) if end else landed

    def load(self, messages: DataFrame) -> None:
        RA.apply_batch(messages, RA.table_plans_for(*self.metadata), self.specs, self.store, self.quarantine)

    def stream(self, messages: DataFrame) -> None:
        """Let ``messages`` arrive in the stream's folder and run the stream, from where it stopped, until it has taken them."""
        spread_out(messages).write.mode("append").parquet(self.inbox)
        source = read_messages(self.spark, self.inbox, streaming=True)
        ST.replicate_all_stream(source, *self.metadata, self.store, f"{self.folder}/checkpoint", self.quarantine).awaitTermination()

    def report(self) -> DataFrame:
        return RA.outcome_report(self.landing.settings, self.specs, self.store, self.quarantine)


def initial_load_handover(spark: SparkSession, landing_dir: str) -> DataFrame:
    """A batch load, a new stream, a backfill of the gap between them, and the stream resumed; the change behind every row."""
    tables = AllTables(spark, landing_dir, "initial_load_handover")
    tables.load(tables.between(None, BATCH_UNTIL))
    tables.stream(tables.between(STREAM_FROM, STREAM_STOPS))
    tables.load(tables.between(BATCH_UNTIL, STREAM_FROM))
    tables.stream(tables.between(STREAM_STOPS, None))
    rows = []
    for name, spec in tables.specs.items():
        current = tables.store.read_current(spec, hidden=("_batch", "_pos") if spec.keys else ())
        rows.append(current.select(F.lit(name).alias("table_name"), F.col("_batch").alias("batch_index"), F.col("_pos").cast("int").alias("record_pos")))
    return H.union_all(rows)


def replicate_all_stream_restart(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The outcome per table when the all-tables stream stops, and again after its restart."""
    tables = AllTables(spark, landing_dir, "replicate_all_stream_restart")
    reports = []
    for phase, landed in (("stopped", tables.between(None, RESTART_AT)), ("finished", tables.between(RESTART_AT, None))):
        tables.stream(landed)
        reports.append(tables.report().select(F.lit(phase).alias("phase"), "*"))
    return H.union_all(reports)


def stream_reconciliation(spark: SparkSession, landing_dir: str) -> DataFrame:
    """What passed through the all-tables stream, per table, and what became of every record.

    All traffic is counted, copies and markers too. Of a message that lands
    several times the records count as repeated from the second time on.
    """
    tables = AllTables(spark, landing_dir, "stream_reconciliation")
    tables.stream(tables.between(None, RESTART_AT))
    tables.stream(tables.between(RESTART_AT, None))
    outcomes = applied_messages(tables.store).groupBy("table_name").agg(
        *(F.sum(c).alias(f"{c}_once") for c in ("records", "held", "rejected", "accepted")))
    return traffic(tables.store).join(outcomes, "table_name").select(
        "table_name", "messages", "records", (F.col("bytes") / 1024).alias("kib"),
        (F.col("records") - F.col("records_once")).alias("repeated_records"), F.col("held_once").alias("held_records"),
        F.col("rejected_once").alias("rejected_records"), F.col("accepted_once").alias("accepted_changes"))


def readmit_rejected(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Replicate every table, lift the length limits, and take the records rejected for their length back in."""
    tables = AllTables(spark, landing_dir, "readmit_rejected")
    tables.load(tables.landing.messages)
    fields, dictionary, settings = tables.metadata
    unlimited = RA.table_plans_for(fields, dictionary.withColumn("outputlen", F.lit("0")), settings)
    return RA.readmit(unlimited, tables.specs, tables.store, tables.quarantine, TOO_LONG)


def replicate_changing_layouts(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Current ZLE_DELIVERY, whose field list changes in mid-feed."""
    messages = read_table(prepare(spark), landing_dir, "layout_messages")
    settings = spark.createDataFrame([DELIVERY], "table_name string, mode string, alpha_conversion boolean, "
                                     "alpha_conversion_fields string, insert_timestamp boolean, target_dataset string, target_table string")
    layouts = LAY.layout_specs(read_table(spark, landing_dir, "layout_fields"), settings)
    run = run_folder(spark, "replicate_changing_layouts")
    store = TargetStore(spark, f"{run}/warehouse")
    target = LAY.replicate_layouts(messages, layouts, store, f"{run}/quarantine")
    return store.read_current(target)


def deferred_merges(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Merge every keyed target at each quarter hour; per table and merge, what the merge did."""
    tables = AllTables(spark, landing_dir, "deferred_merges")
    keyed = {name: spec for name, spec in tables.specs.items() if spec.keys}
    MG.merge_due(tables.landing.messages, RA.table_plans_for(*tables.metadata), keyed, tables.store, tables.quarantine)
    return MG.merge_log(tables.store)


def compact_changelogs(spark: SparkSession, landing_dir: str, since: str = COMPACTED_BEFORE) -> DataFrame:
    """Store every keyed target's changelog, compact it up to the first message landed from ``since`` on, and read it back."""
    tables = AllTables(spark, landing_dir, "compact_changelogs")
    logs = {name: Changelog(tables.store, spec) for name, spec in tables.specs.items() if spec.keys}
    RA.apply_batch(tables.landing.messages, RA.table_plans_for(*tables.metadata), {name: log.spec for name, log in logs.items()},
                   tables.store, tables.quarantine, write=lambda spec, changes: logs[spec.table_name].append(changes))
    cut = tables.between(since, None).agg(F.min("batch_index")).first()[0]
    if cut is not None:
        RA.run_concurrently(lambda log: log.compact(cut), logs.values())
    return H.union_all([log.read().select(F.lit(name).alias("table_name"), F.col("_batch").alias("batch_index"),
                                          F.col("_pos").alias("record_pos"), "change_type") for name, log in logs.items()])

"""Streaming jobs over the landed change feed read as a stream.

Each job starts a checkpointed stream over the landing folder's messages,
runs it until everything available is consumed (``availableNow``), and
returns what the stream wrote. Restarting a job on the same checkpoint
continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.operators import replicate_all as RA
from changeflow.plans.spec import collect_spec
from changeflow.session import prepare, run_folder
from changeflow.sources.tables import Landing, read_messages
from changeflow.sources.targets import TargetStore
from changeflow.streaming import replicate as ST

TU_HEAD = "/NRD/TU_HEAD"


def _stream(spark: SparkSession, landing_dir: str) -> tuple[Landing, DataFrame]:
    landing = Landing(prepare(spark), landing_dir)
    return landing, read_messages(spark, landing.messages_path, streaming=True)


def replicate_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """/NRD/TU_HEAD replicated continuously from the message stream."""
    landing, stream = _stream(spark, landing_dir)
    spec = collect_spec(landing.fields, landing.dictionary, landing.settings, TU_HEAD)
    run = run_folder(spark, "replicate_stream")
    store = TargetStore(spark, f"{run}/warehouse")
    ST.replicate_stream(stream, spec, store, f"{run}/checkpoint", f"{run}/quarantine").awaitTermination()
    return store.read_current(spec)


def cleanse_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The cleansing stage run continuously; markers forwarded."""
    landing, stream = _stream(spark, landing_dir)
    run = run_folder(spark, "cleanse_stream")
    ST.cleanse_stream(stream, landing.fields, landing.dictionary, landing.settings,
                      f"{run}/cleansed", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/cleansed")


def running_throughput(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Cumulative records, KiB and rates kept current while messages stream in."""
    _, stream = _stream(spark, landing_dir)
    run = run_folder(spark, "running_throughput")
    ST.running_throughput(stream, f"{run}/totals", f"{run}/checkpoint").awaitTermination()
    return ST.read_totals(spark, f"{run}/totals")


def throughput_windows(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Messages, records and KiB per one-minute landing window, as a stream."""
    _, stream = _stream(spark, landing_dir)
    run = run_folder(spark, "throughput_windows")
    ST.throughput_windows(stream, f"{run}/windows", f"{run}/checkpoint").awaitTermination()
    return spark.read.parquet(f"{run}/windows")


def replicate_all_stream(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Every configured table replicated continuously from one message stream."""
    landing, stream = _stream(spark, landing_dir)
    run = run_folder(spark, "replicate_all_stream")
    store = TargetStore(spark, f"{run}/warehouse")
    quarantine = f"{run}/quarantine"
    ST.replicate_all_stream(stream, landing.fields, landing.dictionary, landing.settings, store,
                            f"{run}/checkpoint", quarantine).awaitTermination()
    specs = RA.replicable_specs(landing.fields, landing.dictionary, landing.settings)
    return RA.outcome_report(landing.settings, specs, store, quarantine)

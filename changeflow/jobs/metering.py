"""Metering jobs: traffic totals, throughput answers, sizes and chunks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession

from changeflow.operators import chunks as CK
from changeflow.operators import metering as MT
from changeflow.session import prepare, run_folder
from changeflow.sources.tables import Landing

CHUNK_CAP_BYTES = 4096


def traffic_totals(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per table: landed message rows, CSV records and KiB."""
    land = Landing(prepare(spark), landing_dir)
    return MT.traffic_totals(land.messages)


def metered_passthrough(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Forward every message to the next stage, measuring while it passes.

    The forwarded messages are written to a stage folder; the measurements of
    that same pass are returned as one row.
    """
    land = Landing(prepare(spark), landing_dir)
    observation = Observation("meter")
    forwarded = MT.meter(land.messages, observation)
    forwarded.write.mode("overwrite").parquet(f"{run_folder(spark, 'metered_passthrough')}/forwarded")
    return MT.observation_row(spark, observation)


def throughput_report(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Each meter command answered with lines or KiB per second, hour or total."""
    land = Landing(prepare(spark), landing_dir)
    return MT.throughput_report(land.messages, land.meter_commands)


def message_size_quantiles(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Per table: data messages, largest body and body-size percentiles."""
    land = Landing(prepare(spark), landing_dir)
    return MT.size_quantiles(land.messages)


def size_capped_chunks(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Records of every source batch packed in order into chunks of 4 KiB."""
    land = Landing(prepare(spark), landing_dir)
    return CK.size_capped_chunks(land.messages, CHUNK_CAP_BYTES)

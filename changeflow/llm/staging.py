"""Cut lineage through tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from changeflow.session import run_folder


def staged(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` to a new folder of its own and return it as read back.

    What follows does not recompute ``df``, and a lost executor costs only the
    tasks it was running.
    """
    folder = run_folder(df.sparkSession, name)
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def staging_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder that the driver and every executor can reach."""
    return run_folder(spark, name)

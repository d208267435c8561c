"""Message-level operators: markers, copies, lateness, load status, tags.

Only narrow columns are ever shuffled here; message bodies stay where they
were read. Copies of a message (same ``batch_index``) are recognised by
grouping on ``batch_index`` over projected columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions import csv as CSV
from changeflow.operators.blocks import order_block
from changeflow.plans import catalog as CAT
from changeflow.plans.bounded import bounded_broadcast

MARKER_KIND = "Element"


def is_marker(kind) -> F.Column:
    """End-of-load markers have kind exactly ``Element``; all else is data."""
    return F.coalesce(kind == MARKER_KIND, F.lit(False))


def data_messages(messages: DataFrame) -> DataFrame:
    """Data messages, copies included; empty bodies yield no records later."""
    return messages.where(~is_marker(F.col("kind")))


def markers(messages: DataFrame) -> DataFrame:
    return messages.where(is_marker(F.col("kind")))


def replay_detection(messages: DataFrame) -> DataFrame:
    """Batch indexes landed more than once, and whether the copies agree."""
    signature = F.xxhash64(F.col("table_name"), F.col("kind"), F.col("body"),
                           F.col("table_name").isNull(), F.col("kind").isNull(),
                           F.col("body").isNull())
    return (messages.groupBy("batch_index")
            .agg(F.count("*").cast("int").alias("copies"),
                 (F.count_distinct(signature) == 1).alias("consistent"),
                 F.min("received_at").alias("first_received"),
                 F.max("received_at").alias("last_received"))
            .where("copies > 1"))


def late_arrivals(messages: DataFrame) -> DataFrame:
    """Rows that landed after a row of the same table sent later.

    The bound for a row is the earliest landing among rows of its table with
    a higher batch index: a suffix minimum in send order. Rows are first
    reduced to one per (table, batch_index); the suffix minimum then runs per
    (table, send-order block) and is completed from per-block minima, so a
    table holding most of the traffic is still spread over many tasks.
    """
    per_batch = (messages.groupBy("table_name", "batch_index")
                 .agg(F.min("received_at").alias("first_at"))
                 .withColumn("_block", order_block(messages)))
    in_block = (Window.partitionBy("table_name", "_block").orderBy(F.col("batch_index").desc())
                .rowsBetween(Window.unboundedPreceding, -1))
    local = per_batch.withColumn("_later_local", F.min("first_at").over(in_block))
    blocks = per_batch.groupBy("table_name", "_block").agg(F.min("first_at").alias("_block_min"))
    after = (Window.partitionBy("table_name").orderBy(F.col("_block").desc())
             .rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.withColumn("_later_blocks", F.min("_block_min").over(after))
    bounds = (local.join(blocks, ["table_name", "_block"])
              .select("table_name", "batch_index",
                      F.least("_later_local", "_later_blocks").alias("later_min")))
    joined = messages.select("batch_index", "table_name", "received_at").join(
        bounds, ["table_name", "batch_index"])
    lag = (F.unix_micros("received_at") - F.unix_micros("later_min")) / F.lit(1_000_000.0)
    return (joined.where(F.col("received_at") > F.col("later_min"))
            .select("batch_index", "table_name", "received_at", lag.alias("lag_seconds")))


def message_records(messages: DataFrame) -> DataFrame:
    """One row per message copy with its record count (narrow, no explode). Rows that were counted before stay as they are."""
    if "body" not in messages.columns:
        return messages
    return messages.select("batch_index", "table_name", "kind", "received_at",
                           CSV.count_records(F.col("body")).alias("records"),
                           F.coalesce(F.octet_length("body"), F.lit(0)).cast("long").alias("bytes"))


def unique_message_stats(messages: DataFrame) -> DataFrame:
    """One row per batch_index: table, kind, earliest landing, records, bytes."""
    first = F.min_by(F.struct("table_name", "kind", "received_at", "records", "bytes"),
                     F.struct("received_at", "table_name"))
    return message_records(messages).groupBy("batch_index").agg(first.alias("m")).select("batch_index", "m.*")


def initial_load_status(messages: DataFrame) -> DataFrame:
    """Per table: first data batch, end-of-load marker, records before it."""
    stats = unique_message_stats(messages)
    data = stats.where(~is_marker(F.col("kind")))
    first = (data.where("records > 0").groupBy("table_name")
             .agg(F.min("batch_index").alias("first_data_batch")))
    tables = messages.select("table_name").distinct()
    marks = stats.where(is_marker(F.col("kind"))).select("table_name", "batch_index")
    counted = tables.join(first, "table_name", "left")
    ends = (counted.join(marks, "table_name", "left")
            .groupBy("table_name", "first_data_batch")
            .agg(F.min(F.when(F.col("batch_index") > F.col("first_data_batch"), F.col("batch_index")))
                 .alias("end_batch"),
                 F.count_distinct("batch_index").cast("int").alias("markers")))
    loaded = (ends.join(data.select("table_name", F.col("batch_index").alias("b"), "records"),
                        "table_name", "left")
              .groupBy("table_name", "first_data_batch", "end_batch", "markers")
              .agg(F.coalesce(F.sum(F.when(F.col("end_batch").isNull() | (F.col("b") < F.col("end_batch")),
                                           F.col("records"))), F.lit(0)).cast("long").alias("load_records")))
    return loaded.select("table_name", "first_data_batch", "end_batch",
                         F.col("end_batch").isNotNull().alias("load_ended"),
                         "load_records", "markers")


def provenance_tags(messages: DataFrame, settings: DataFrame) -> DataFrame:
    """Each message of a configured table tagged with its cleansing options."""
    options = bounded_broadcast(settings.select(
        "table_name", "mode", "alpha_conversion", CAT.alpha_list(settings).alias("alpha_columns"),
        "insert_timestamp"))
    return messages.join(options, "table_name").select(
        "batch_index", "table_name", "kind", "received_at", "mode", "alpha_conversion",
        "alpha_columns", "insert_timestamp")

"""Reports over accepted and rejected change records of all tables.

Input is the annotated record stream (``operators.annotate``). Copies of a
message are collapsed on ``(batch_index, record_pos)`` over the few columns a
report needs, and per-key counts go through a first aggregation on
(key, batch, position) whose shuffle spreads a hot key over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.functions import cleansing as R
from changeflow.functions.sql import expr, lit
from changeflow.operators import messages as M
from changeflow.operators.annotate import keyed
from changeflow.operators.decode import once_per_record
from changeflow.plans.bounded import bounded_broadcast

UPSERT, DELETE = "UPSERT", "DELETE"


def _once(df: DataFrame, *columns: str) -> DataFrame:
    """One row per record over ``columns``, from the copy that landed first."""
    wanted = list(dict.fromkeys([*columns, "received_at", "table_name"]))
    return once_per_record(df.select("batch_index", "record_pos", *wanted)).select(
        "batch_index", "record_pos", *list(dict.fromkeys(columns)))


def reject_rows(annotated: DataFrame) -> DataFrame:
    """One row per rejected record and failing check, copies once, with the whole record and its landing time.

    Only rejected records have failures. They are told by what comes out of the
    generator: a filter on ``rejected`` or on the size of ``failures`` would be moved below the
    cleansing and cleanse the whole record again for each value that is checked.
    """
    rows = annotated.where("complete").select(
        "table_name", "batch_index", F.col("record_pos").cast("int").alias("record_pos"),
        F.explode_outer("failures").alias("f"), "record", "received_at").where("f IS NOT NULL")
    return (rows.select("table_name", "batch_index", "record_pos", F.col("f.column_name").alias("column_name"),
                        F.col("f.reason").alias("reason"), F.col("f.raw_value").alias("raw_value"), "record", "received_at")
            .dropDuplicates(["table_name", "batch_index", "record_pos", "column_name", "reason"]))


def table_record_totals(messages: DataFrame) -> DataFrame:
    """Records per table over data messages, copies once."""
    stats = M.unique_message_stats(messages).where(~M.is_marker(F.col("kind")))
    return stats.groupBy("table_name").agg(F.sum("records").alias("total_records"))


def reject_summary(rejects: DataFrame, messages: DataFrame) -> DataFrame:
    """Rejected records per table and reason, with the share of all records."""
    per_reason = rejects.groupBy("table_name", "reason").agg(
        F.count_distinct("batch_index", "record_pos").alias("records"),
        F.count_distinct("column_name").cast("int").alias("columns"))
    totals = table_record_totals(messages)
    return per_reason.join(totals, "table_name", "left").select(
        "table_name", "reason", "records", "columns",
        (F.col("records") / F.col("total_records")).cast("double").alias("share"))


def _accepted_once(records: DataFrame, *columns: str) -> DataFrame:
    """Accepted records, copies once: the copy that landed first decides."""
    once = _once(records.where("complete"), *columns, "rejected")
    return once.where(~F.col("rejected")).drop("rejected")


def alpha_key_collisions(annotated: DataFrame) -> DataFrame:
    """Cleansed keys reached from several raw spellings, or holding NULL."""
    once = _accepted_once(keyed(annotated), "table_name", "raw_key", "clean_key")
    per_key = once.groupBy("table_name", "clean_key").agg(
        F.count_distinct("raw_key").cast("int").alias("variants"),
        F.count("*").alias("records"))
    has_null = F.exists("clean_key", lambda x: x.isNull())
    return (per_key.withColumn("has_null", has_null)
            .where((F.col("variants") > 1) | F.col("has_null"))
            .select("table_name", "clean_key", "variants", "records", "has_null"))


def key_changes(annotated: DataFrame) -> DataFrame:
    """Accepted changes of keyed tables, copies once, with landing time."""
    once = _accepted_once(keyed(annotated), "table_name", "clean_key", "change_type", "received_at")
    return once.withColumnRenamed("batch_index", "_batch").withColumnRenamed("record_pos", "_pos")


def change_sequences(changes: DataFrame, keys: list[str], block: Column) -> DataFrame:
    """Per change: the previous change type of its key and whether it landed
    after some later change of its key landed (by (_batch, _pos) order).

    Skew-safe: windows run per key and ``block`` of send order, so no task holds a
    whole hot key; each block's first row and its suffix of later landings
    are completed from per-block summaries (one row per key and block).
    """
    blocked = changes.withColumn("_block", block)
    in_block = Window.partitionBy(*keys, "_block").orderBy("_batch", "_pos")
    later_in_block = in_block.rowsBetween(1, Window.unboundedFollowing)
    local = blocked.select(
        "*", F.lag("change_type").over(in_block).alias("_prev_local"),
        F.min("landed").over(later_in_block).alias("_later_local"))
    summary = blocked.groupBy(*keys, "_block").agg(
        F.max_by("change_type", F.struct("_batch", "_pos")).alias("_last_type"),
        F.min("landed").alias("_block_min"))
    across = Window.partitionBy(*keys).orderBy("_block")
    summary = summary.select(
        *keys, "_block",
        F.lag("_last_type").over(across).alias("_prev_block_type"),
        F.min("_block_min").over(across.rowsBetween(1, Window.unboundedFollowing)).alias("_later_blocks"))
    joined = local.join(summary, [*keys, "_block"])
    prev = F.coalesce(F.col("_prev_local"), F.col("_prev_block_type"))
    later = F.least(F.col("_later_local"), F.col("_later_blocks"))
    return joined.select(*changes.columns, prev.alias("prev_type"),
                         F.coalesce(F.col("landed") > later, F.lit(False)).alias("late"))


def change_anomalies(annotated: DataFrame, block: Column) -> DataFrame:
    """Per keyed table: deletes of absent keys, re-inserts, late older changes."""
    # After collapsing copies, a record's landing time is its message's
    # earliest one.
    changes = key_changes(annotated).withColumnRenamed("received_at", "landed")
    seq = change_sequences(changes, ["table_name", "clean_key"], block)
    prev = F.col("prev_type")
    flagged = seq.select(
        "table_name",
        ((F.col("change_type") == DELETE) & (prev.isNull() | (prev == DELETE))).alias("absent_delete"),
        ((F.col("change_type") == UPSERT) & (prev == DELETE)).alias("reinsert"),
        "late")
    return flagged.groupBy("table_name").agg(
        F.count("*").alias("changes"),
        F.sum(F.col("absent_delete").cast("long")).alias("absent_deletes"),
        F.sum(F.col("reinsert").cast("long")).alias("reinserts"),
        F.sum(F.col("late").cast("long")).alias("late_changes"))


def changes_per_key(annotated: DataFrame) -> DataFrame:
    """Accepted changes per cleansed key of every keyed table."""
    return key_changes(annotated).groupBy("table_name", "clean_key").agg(F.count("*").alias("changes"))


def top_changed_keys(annotated: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` keys with most accepted changes per keyed table."""
    ranked = Window.partitionBy("table_name").orderBy(F.col("changes").desc(), F.col("clean_key").asc())
    return (changes_per_key(annotated).withColumn("rank", F.row_number().over(ranked))
            .where(F.col("rank") <= top)
            .select("table_name", F.col("rank").cast("int").alias("rank"), "clean_key", "changes"))


def hourly_operation_mix(annotated: DataFrame) -> DataFrame:
    """Accepted changes per table, landing hour (UTC) and change type."""
    once = _accepted_once(annotated, "table_name", "change_type", "received_at")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds("received_at") / 3600) * 3600)
    return (once.groupBy("table_name", hour.alias("hour"), "change_type")
            .agg(F.count("*").alias("records")))


def distinct_keys_estimate(annotated: DataFrame) -> DataFrame:
    """Accepted records and distinct changed keys per keyed table.

    The per-key aggregation already yields one row per key (with a map-side
    partial stage), so counting its rows gives the exact number of keys at
    no extra cost; no sketch is needed.
    """
    per_key = changes_per_key(annotated)
    return per_key.groupBy("table_name").agg(
        F.sum("changes").alias("records"), F.count("*").alias("keys_estimate"))


def batch_counts(annotated: DataFrame, messages: DataFrame, settings: DataFrame,
                 field_counts: DataFrame, complete: DataFrame) -> DataFrame:
    """Per data message of a configured table: records, columns, accepted.

    Nothing is written of tables that are not in ``complete``: their accepted is NULL.
    """
    stats = M.unique_message_stats(messages).where(~M.is_marker(F.col("kind")))
    configured = (settings.select("table_name", "insert_timestamp").join(field_counts, "table_name", "left")
                  .join(complete.select("table_name", F.lit(True).alias("complete")), "table_name", "left"))
    good = (annotated.where(F.col("complete") & ~F.col("rejected"))
            .groupBy("batch_index").agg(F.count_distinct("record_pos").alias("accepted")))
    return (stats.join(bounded_broadcast(configured), "table_name")
            .join(good, "batch_index", "left")
            .select("batch_index", "table_name", F.col("records").cast("int").alias("records"),
                    (F.coalesce(F.col("expected"), F.lit(0))
                     + F.col("insert_timestamp").cast("int")).cast("int").alias("columns"),
                    F.when(F.col("complete"), F.coalesce("accepted", F.lit(0))).cast("int").alias("accepted")))


def lag_percentiles(annotated: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Landing delay after the source change time, per table: n and percentiles.

    The change time is the first packed-timestamp column of the table, read
    as UTC. Percentiles are approximate with relative rank error 1/accuracy.
    """
    first_packed = (f"filter(zip_with(fields, cols, (v, c) -> named_struct('v', v, 'rule', c.rule)), "
                    f"x -> x.rule = {lit(R.PACKED_TIMESTAMP)})")
    withtime = annotated.where("complete").select(
        "batch_index", "record_pos", "table_name", "received_at", "complete", "rejected",
        expr(f"get({first_packed}, 0).v", "change_text"),
        expr(f"size({first_packed}) > 0", "has_packed"))
    once = _accepted_once(withtime.where("has_packed"), "table_name", "change_text", "received_at")
    lag = expr(f"(unix_micros(received_at) - {R.packed_timestamp_micros('change_text')}) / 1e6D")
    lags = once.select("table_name", lag.alias("lag")).where(F.col("lag").isNotNull())
    q = F.percentile_approx("lag", [0.5, 0.95, 0.99], accuracy)
    return (lags.groupBy("table_name").agg(F.count("*").alias("n"), q.alias("q"))
            .select("table_name", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"),
                    F.col("q")[2].alias("p99")))

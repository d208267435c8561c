"""Decoding message bodies into records and fields.

Decoding is narrow: each message row becomes its records in the same task,
with ``batch_index`` and the 1-based record position as the change order. Bodies
are shuffled only where costly work on their records follows (:func:`spread_out`);
copies of a message decode to identical records and are collapsed later on
``(batch_index, record_pos)`` over projected columns.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions import csv as CSV
from changeflow.functions.cleansing import change_type
from changeflow.operators import messages as M
from changeflow.plans.bounded import bounded_broadcast

MESSAGES_PER_TASK = 1_000


def spread_out(messages: DataFrame, per_task: int = MESSAGES_PER_TASK) -> DataFrame:
    """``messages`` dealt out over as many tasks as their number calls for.

    Cleansing and checking records takes far longer than reading them. Landed files
    are few and of any size, so with one task for each of them most of a cluster
    would wait for the largest. Moving the bodies once costs little beside that.
    """
    if messages.isStreaming:
        return messages
    tasks = max(1, -(-messages.count() // per_task))
    return messages.repartition(tasks, "batch_index", "table_name", "received_at")


@contextmanager
def dealt_out(messages: DataFrame) -> Iterator[DataFrame]:
    """``messages`` spread out and kept on the executors' disks while several steps read them.

    Without this each step would read the landed files again, with one task for
    each of them, and a micro-batch with all its bodies even for a few narrow columns.
    """
    with kept_on_disk(spread_out(messages)) as kept:
        yield kept


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """``rows``, worked out at their first use and then read from the executors' disks."""
    kept = rows.persist(StorageLevel.DISK_ONLY)
    try:
        yield kept
    finally:
        kept.unpersist()


def decode_records(messages: DataFrame) -> DataFrame:
    """One row per record of every data message copy.

    Columns: batch_index, table_name, received_at, record_pos (1-based),
    record (the record text), fields (decoded values), field_count.

    Fields are split inside the generator's input, so ``fields`` is a
    generator output: filters on values derived from it (reject checks) can
    not be pushed below it and re-run the split for every reference.
    """
    data = M.data_messages(messages)
    parsed = F.transform(CSV.split_records(F.col("body")),
                         lambda r: F.struct(r.alias("record"), CSV.split_fields(r).alias("fields")))
    exploded = data.select("batch_index", "table_name", "received_at",
                           F.posexplode(parsed).alias("pos", "rec"))
    return exploded.select("batch_index", "table_name", "received_at",
                           (F.col("pos") + 1).alias("record_pos"), F.col("rec.record").alias("record"),
                           F.col("rec.fields").alias("fields"),
                           F.size("rec.fields").alias("field_count"))


def landing_order() -> F.Column:
    """Which copy of a message counts: the one that landed first (then by
    table name), so that every job keeps the same copy when copies differ."""
    return F.struct(F.col("received_at"), F.col("table_name"))


def once_per_record(records: DataFrame, keys: tuple[str, ...] = ("batch_index", "record_pos")) -> DataFrame:
    """Collapse copies of a message: one row per (batch_index, record_pos).

    Keeps the values of the copy that landed first and its landing time.
    Call it after projecting the columns a job needs, so that only those are
    shuffled.
    """
    others = [c for c in records.columns if c not in keys]
    first = F.min_by(F.struct(*others), landing_order())
    return records.groupBy(*keys).agg(first.alias("_first")).select(*keys, "_first.*")


def field_counts(fields: DataFrame) -> DataFrame:
    """Number of fields per source table."""
    return fields.groupBy("table_name").agg(F.count("*").cast("int").alias("expected"))


def decode_values(messages: DataFrame, fields: DataFrame) -> DataFrame:
    """One row per field of every record, copies once, named by the field list."""
    records = decode_records(messages).select("batch_index", "table_name", "record_pos", "fields", "received_at")
    unique = once_per_record(records)
    values = unique.select("batch_index", "table_name", "record_pos",
                           F.posexplode("fields").alias("pos", "value"))
    names = bounded_broadcast(fields.select("table_name", F.col("position").alias("field_pos"),
                                            "field_name"))
    return (values.select("batch_index", "table_name", "record_pos",
                          (F.col("pos") + 1).cast("int").alias("field_pos"), "value")
            .join(names, ["table_name", "field_pos"], "left")
            .select("batch_index", "table_name", F.col("record_pos").cast("int").alias("record_pos"),
                    "field_pos", "field_name", "value"))


def field_count_audit(messages: DataFrame, fields: DataFrame) -> DataFrame:
    """Records per (table, field count) against the expected field count."""
    records = decode_records(messages).select("batch_index", "table_name", "record_pos", "field_count",
                                              "received_at")
    unique = once_per_record(records)
    counts = unique.groupBy("table_name", "field_count").agg(F.count("*").alias("records"))
    expected = bounded_broadcast(field_counts(fields))
    return counts.join(expected, "table_name", "left").select(
        "table_name", F.col("field_count").cast("int").alias("field_count"), "expected", "records")


def change_type_counts(messages: DataFrame, fields: DataFrame) -> DataFrame:
    """Records per (table, operation code) with the change type it implies."""
    op_pos = fields.where(F.col("field_name") == "IUUC_OPERATION").select(
        "table_name", F.col("position").alias("op_pos"))
    meta = bounded_broadcast(field_counts(fields).join(op_pos, "table_name"))
    records = decode_records(messages).join(meta, "table_name") \
        .where(F.col("field_count") == F.col("expected")) \
        .select("batch_index", "table_name", "record_pos", "received_at",
                F.get(F.col("fields"), F.col("op_pos") - 1).alias("operation"))
    unique = once_per_record(records)
    return (unique.groupBy("table_name", "operation").agg(F.count("*").alias("records"))
            .select("table_name", "operation", F.expr(change_type("operation")).alias("change_type"),
                    "records"))

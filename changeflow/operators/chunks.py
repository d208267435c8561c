"""Packing records into size-capped chunks for a size-limited sink.

Greedy packing is sequential within a source batch: a record joins the open
chunk if the chunk stays within the cap, else it opens the next chunk; a
record larger than the cap gets a chunk of its own. A batch's records are one
row's array after decoding, so the whole pass is one ``aggregate`` per
message row: no shuffle, no Python, and the work of one task is bounded by
one message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.functions import csv as CSV
from changeflow.functions.sql import expr
from changeflow.operators import messages as M

SINK_DEFAULT_BYTES = 9 * 1024 * 1024


def chunk_ids(sizes: str, cap: int) -> str:
    """SQL: array of chunk numbers for an array of record sizes.

    The pass over the records collects only the positions where a chunk opens,
    so its work is linear in the number of records.
    """
    opens = f"acc.n = 0 OR s > {cap} OR acc.total > {cap} OR acc.total + s > {cap}"
    step = (f"CASE WHEN {opens} THEN named_struct('total', s, 'n', acc.n + 1, 'opens', concat(acc.opens, array(acc.n))) "
            "ELSE named_struct('total', acc.total + s, 'n', acc.n + 1, 'opens', acc.opens) END")
    init = "named_struct('total', CAST(0 AS BIGINT), 'n', 0, 'opens', CAST(array() AS ARRAY<INT>))"
    ids = "flatten(transform(acc.opens, (a, i) -> array_repeat(i, coalesce(get(acc.opens, i + 1), acc.n) - a)))"
    return f"aggregate({sizes}, {init}, (acc, s) -> {step}, acc -> {ids})"


def size_capped_chunks(messages: DataFrame, cap: int = SINK_DEFAULT_BYTES) -> DataFrame:
    """One row per record: batch, position, UTF-8 size, chunk and oversize flag."""
    data = M.data_messages(messages).select(
        "batch_index", "received_at", "table_name",
        F.transform(CSV.split_records(F.col("body")), lambda r: F.octet_length(r).cast("long")).alias("sizes"))
    first = F.min_by("sizes", F.struct("received_at", "table_name"))
    once = data.groupBy("batch_index").agg(first.alias("sizes"))
    chunked = once.select("batch_index", "sizes", expr(chunk_ids("sizes", cap), "chunks"))
    rows = chunked.select("batch_index", F.posexplode(F.arrays_zip("sizes", "chunks")).alias("pos", "z"))
    return rows.select("batch_index", (F.col("pos") + 1).cast("int").alias("record_pos"),
                       F.col("z.sizes").cast("int").alias("size"), F.col("z.chunks").cast("int").alias("chunk"),
                       (F.col("z.sizes") > cap).alias("oversized"))

"""Near duplicates by SimHash: fingerprints that differ in few bits belong together.

A fingerprint is embedded as its number of set bits in each of 32 two-bit
segments. Two fingerprints are never closer in bits than their embeddings are
in Manhattan distance, so a grid over the embeddings finds every pair worth
comparing: cut into blocks, embeddings within reach of each other are at most
one step apart in one block at least. Those pairs are then compared bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from changeflow.llm.components import connected_components
from changeflow.llm.staging import staged

HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
SEGMENTS = 32
LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int) -> int:
    """Signed 64-bit SimHash of the text's word shingles; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(size)), strict=False))
    total = len(words) - size + 1
    ones = np.zeros(64, np.int64)
    for begin in range(0, total, HASHES_AT_ONCE):
        some = min(HASHES_AT_ONCE, total - begin)
        hashes = np.fromiter((xxhash.xxh64_intdigest(next(shingles), HASH_SEED) for _ in range(some)), "<u8", some)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > total, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``(id_col, fingerprint)`` for each row."""
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.int64())], names=[id_col, "fingerprint"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(of, f"`{id_col}` {kind}, fingerprint long")


def _segment_counts() -> Column:
    """The number of set bits of each segment, two bits wide like the segment itself."""
    high, low = F.shiftrightunsigned("fingerprint", 1).bitwiseAND(LOW_BITS), F.col("fingerprint").bitwiseAND(LOW_BITS)
    return F.shiftleft(high.bitwiseAND(low), 1).bitwiseOR(high.bitwiseXOR(low))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _one_step_away(cell: Column, segments: range) -> Column:
    """The cells whose Manhattan distance from ``cell`` is one; null where a count would leave 0 to 2."""
    steps = []
    for s in segments:
        low, high = F.lit(_signed(1 << 2 * s)), F.lit(_signed(2 << 2 * s))
        steps.append(F.when(cell.bitwiseAND(high) == 0, cell.bitwiseXOR(low)))
        steps.append(F.when(cell.bitwiseAND(low.bitwiseOR(high)) != 0, cell.bitwiseXOR(low.bitwiseOR(high))))
    return F.array(*steps)


def close_fingerprints(distinct: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(src, dst)`` between the ``node`` of fingerprints that differ in at most ``max_bits`` bits."""
    blocks = max_bits // 2 + 1  # so many that one block at least takes no more than one step
    bounds = [SEGMENTS * i // blocks for i in range(blocks + 1)]
    own, around = [], []
    embedded = distinct.withColumn("counts", _segment_counts())
    for block in range(blocks):
        segments = range(bounds[block], bounds[block + 1])
        cell = F.col("counts").bitwiseAND(F.lit(_signed(sum(3 << 2 * s for s in segments))))
        # Of two cells one step apart one has an even sum: only that one looks around.
        even = F.bit_count(cell.bitwiseAND(LOW_BITS)) % 2 == 0
        own.append(F.struct(F.lit(block).alias("block"), cell.alias("cell")))
        steps = F.when(even, F.filter(_one_step_away(cell, segments), lambda c: c.isNotNull()))
        around.append(F.struct(F.lit(block).alias("block"), steps.alias("cells")))
    index = embedded.select("fingerprint", "node", F.explode(F.array(*own)).alias("at")).select("fingerprint", "node", "at.*")
    probes = (embedded.select("fingerprint", "node", F.explode(F.array(*around)).alias("at"))
              .select("fingerprint", "node", "at.block", F.explode("at.cells").alias("cell"), F.lit(True).alias("step")))
    probes = probes.unionByName(index.withColumn("step", F.lit(False)))
    a, b = index.alias("a"), probes.alias("b")
    near = F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= max_bits
    once = F.col("b.step") | (F.col("a.fingerprint") < F.col("b.fingerprint"))
    same = (F.col("a.block") == F.col("b.block")) & (F.col("a.cell") == F.col("b.cell"))
    return a.join(b, same & near & once).select(F.col("a.node").alias("src"), F.col("b.node").alias("dst"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Return ``(id_col, fingerprint, component_id)`` for each row of ``docs``.

    ``component_id`` is the smallest id that can be reached over fingerprints
    differing in at most ``max_bits`` bits. Only distinct fingerprints are
    compared, so copies add no pairs. Null and empty texts have fingerprint 0
    and are linked like any other; rows with a null id get the component of
    their fingerprint (null if no other row has it).
    """
    prints = staged(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min(id_col).alias("node"))
    groups = connected_components(close_fingerprints(distinct.where("node is not null"), max_bits))
    component = (distinct.join(groups, "node", "left")
                 .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return prints.join(component, "fingerprint").select(id_col, "fingerprint", "component_id")

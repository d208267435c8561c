"""Near duplicates among embeddings by cross-polytope hashing.

Vectors are rotated at random by fast Hadamard transforms with flipped signs; the
nearest of the 2d signed axes is their hash. Two such hashes make a bucket, and
several independent tables of buckets catch what one misses. Each vector also
probes the buckets that it nearly fell into. Vectors that meet are compared by
their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.components import connected_components
from changeflow.llm.staging import staged

TABLES = 6
ROTATIONS = 3
SEED = 7


def hadamard(rows: np.ndarray) -> np.ndarray:
    """Fast Walsh-Hadamard transform of each row; the width is a power of two."""
    count, width = rows.shape
    half = 1
    while half < width:
        pairs = rows.reshape(count, -1, 2, half)
        rows = np.stack([pairs[:, :, 0] + pairs[:, :, 1], pairs[:, :, 0] - pairs[:, :, 1]], axis=2).reshape(count, width)
        half *= 2
    return rows


def buckets(vectors: np.ndarray, tables: int = TABLES) -> np.ndarray:
    """``(vectors, tables, 3)``: each vector's own bucket and the two it nearly fell into."""
    count, dims = vectors.shape
    width = max(2, 1 << (dims - 1).bit_length())
    padded = np.zeros((count, width))
    padded[:, :dims] = vectors
    random = np.random.default_rng([SEED, width])
    found = np.empty((count, tables, 3), np.int64)
    for table in range(tables):
        axes = []
        for _ in range(2):
            turned = padded
            for _ in range(ROTATIONS):
                turned = hadamard(turned * random.choice([-1.0, 1.0], width)) / np.sqrt(width)
            best = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
            size = np.take_along_axis(turned, best, 1)
            order = np.argsort(-np.abs(size), axis=1, kind="stable")
            axes.append(np.take_along_axis(2 * best + (size > 0), order, 1))
        (a, a2), (b, b2) = axes[0].T, axes[1].T
        found[:, table] = np.stack([a, a2, a], 1) * 2 * width + np.stack([b, b, b2], 1)
    return found


def _entries(tables: int):
    def of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column(2)
            lengths = units.value_lengths().to_numpy()
            for dims in np.unique(lengths):
                some = batch.filter(pa.array(lengths == dims))
                vectors = some.column(2).flatten().to_numpy().reshape(-1, dims)
                codes = buckets(vectors, tables)
                row = np.repeat(np.arange(len(vectors)), tables * 3)
                table, probe = np.divmod(np.tile(np.arange(tables * 3), len(vectors)), 3)
                yield pa.RecordBatch.from_arrays(
                    [*(c.take(pa.array(row)) for c in some.columns), pa.array(table.astype(np.int32)),
                     pa.array(codes.reshape(-1)), pa.array(probe > 0)],
                    names=[*batch.schema.names, "table", "bucket", "probe"])
    return of


def similar_pairs(vectors: DataFrame, cosine: float, tables: int = TABLES) -> DataFrame:
    """Pairs ``(src, dst)`` of ``vectors(node, label, unit)`` with equal labels and at least this cosine."""
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema)
    entries = staged(vectors.mapInArrow(_entries(tables), f"{kinds}, table int, bucket long, probe boolean"), "buckets")
    a, b = entries.where("not probe").alias("a"), entries.alias("b")
    meet = [F.col(f"a.{c}") == F.col(f"b.{c}") for c in ("label", "table", "bucket")]
    once = F.when(F.col("b.probe"), F.col("a.node") != F.col("b.node")).otherwise(F.col("a.node") < F.col("b.node"))
    same_size = F.size("a.unit") == F.size("b.unit")
    product = F.aggregate(F.zip_with("a.unit", "b.unit", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    return (a.join(b, meet[0] & meet[1] & meet[2] & once & same_size & (product >= cosine))
            .select(F.greatest("a.node", "b.node").alias("src"), F.least("a.node", "b.node").alias("dst")).distinct())


def linked_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                   cosine: float = 0.93, tables: int = TABLES) -> DataFrame:
    """Return ``(id_col, n_links, component_id, kept)`` for each vector.

    Vectors link if their labels are equal and not null and their cosine, in
    double precision, is at least ``cosine``. ``n_links`` counts the other
    vectors linked directly, copies included; ``component_id`` is the smallest
    id reachable by links, and ``kept`` marks the vector that has it. Vectors
    that are null, empty or zero, or hold null or non-finite components, link
    with nothing, and neither do vectors of different sizes. Equal vectors are
    compared once. Rows with a null id take part but name no component.
    """
    wide = F.transform(vector_col, lambda x: x.cast("double"))
    norm = F.sqrt(F.aggregate("wide", F.lit(0.0), lambda s, x: s + x * x))
    usable = F.coalesce((F.col("norm") > 0) & (F.col("norm") < float("inf")) & F.col("label").isNotNull(), F.lit(False))
    rows = (vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), wide.alias("wide"))
            .withColumn("norm", norm).withColumn("usable", usable))
    units = rows.where("usable").select("id", "label", F.transform("wide", lambda x: x / F.col("norm")).alias("unit"))
    distinct = staged(units.groupBy("label", "unit").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    pairs = staged(similar_pairs(distinct.where("node is not null").select("node", "label", "unit"), cosine, tables), "pairs")
    copies = distinct.select("node", "copies")
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = both.join(copies, F.col("dst") == F.col("node")).groupBy("src").agg(F.sum("copies").alias("others"))
    groups = connected_components(pairs)
    found = (distinct.join(links, F.col("node") == F.col("src"), "left").join(groups, "node", "left")
             .select("label", "unit", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    alone = rows.where("not usable").select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return (units.join(found, ["label", "unit"]).select("id", "n_links", "component_id").unionByName(alone)
            .select(F.col("id").alias(id_col), "n_links", "component_id",
                    F.coalesce(F.col("id") == F.col("component_id"), F.lit(False)).alias("kept")))

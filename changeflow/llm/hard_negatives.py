"""Hard negatives: rows of another label that score close to an anchor's positives.

Scores are exact inner products of whole-number vectors. The rows are dealt into
blocks. Inside a block, buckets of similar length hold the sorted values of every
coordinate. A score of at least t means a cosine of at least t / (|anchor| |row|),
and that confines each coordinate of the row to a range around the anchor's.
The rows inside the ranges of the anchor's largest coordinates are the
candidates; only they are scored. The better the rows found so far, the narrower
the ranges get. What the blocks find is merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.staging import staged

BUCKET_ROWS = 1024
BLOCK_ROWS = (4_096, 65_536)  # least and most rows of a block; in between, every core gets some blocks
BLOCK_ANCHORS = 2_048
FOCUS = 3  # coordinates whose ranges are intersected
SLACK = 1e-7  # widens the ranges by more than rounding can move a cosine
EXACT = 2.0 ** 53


class Rows:
    """Some rows of one block: ids, labels and vectors (float64, whole numbers) in equal width."""

    def __init__(self, table: pa.Table, width: int):
        self.ids = table["id"].to_numpy()
        self.labels = table["label"].to_numpy()
        values = table["vector"].combine_chunks()
        sizes = values.value_lengths().to_numpy()
        self.exact = np.zeros((len(sizes), width), np.int64)
        self.exact[np.arange(width) < sizes[:, None]] = values.flatten().to_numpy()
        self.vectors = self.exact.astype(np.float64)
        self.lengths = np.sqrt((self.vectors ** 2).sum(1))


class Bucket:
    """Rows of similar length with the sorted values of each coordinate of their unit vectors."""

    def __init__(self, rows: Rows, members: np.ndarray):
        self.ids, self.labels = rows.ids[members], rows.labels[members]
        self.exact, self.vectors = rows.exact[members], rows.vectors[members]
        self.longest = rows.lengths[members].max()
        units = self.vectors / np.maximum(rows.lengths[members], 1e-300)[:, None]
        self.order = np.argsort(units, axis=0).T
        self.values = np.take_along_axis(units.T, self.order, 1)

    def candidates(self, unit: np.ndarray, focus: np.ndarray, cosine: float) -> np.ndarray:
        """Rows whose focus coordinates allow a cosine of at least ``cosine`` (above 0) with ``unit``."""
        inside = np.zeros(len(self.ids), np.int8)
        for axis in focus:
            middle = unit[axis] * cosine
            reach = math.sqrt(max(0.0, 1 - cosine * cosine) * max(0.0, 1 - unit[axis] ** 2)) + SLACK
            # A coordinate beyond the cosine itself can be matched by a row that points along its axis.
            least = -2.0 if unit[axis] <= -cosine else middle - reach
            most = 2.0 if unit[axis] >= cosine else middle + reach
            low, high = np.searchsorted(self.values[axis], [least, most])
            inside[self.order[axis, low:high]] += 1
        return np.flatnonzero(inside == len(focus))

    def scores(self, members: np.ndarray, exact: np.ndarray, vector: np.ndarray, length: float) -> np.ndarray:
        if length * self.longest < EXACT:
            return (self.vectors[members] @ vector).astype(np.int64)
        return self.exact[members] @ exact


def buckets_of(rows: Rows) -> list[Bucket]:
    order = np.argsort(-rows.lengths, kind="stable")
    return [Bucket(rows, order[i:i + BUCKET_ROWS]) for i in range(0, len(order), BUCKET_ROWS)]


def best_in_bands(buckets: list[Bucket], exact: np.ndarray, wanted, lows: list[float], highs: list[float], count: int):
    """For each band of scores the ``count`` best rows that ``wanted(ids, labels)`` admits: scores and ids, best first.

    Equal scores are in the order of their ids.
    """
    vector = exact.astype(np.float64)
    length = float(np.sqrt(vector @ vector))
    unit = vector / length if length else vector
    focus = np.argsort(-np.abs(unit))[:FOCUS]
    found = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in lows]
    needed = [low if low <= high else math.inf for low, high in zip(lows, highs, strict=True)]
    for bucket in buckets:
        least = min(needed)
        if least == math.inf:
            break
        cosine = least / (length * bucket.longest) if length * bucket.longest else 0.0
        if least > 0 and cosine > 1 + SLACK:
            break  # the rows that follow are shorter still
        if least > 0:
            members = bucket.candidates(unit, focus, min(cosine, 1.0))
            members = members[wanted(bucket.ids[members], bucket.labels[members])]
        else:
            members = np.flatnonzero(wanted(bucket.ids, bucket.labels))
        if not len(members):
            continue
        scores, ids = bucket.scores(members, exact, vector, length), bucket.ids[members]
        for band, (low, high) in enumerate(zip(needed, highs, strict=True)):
            fit = (scores >= low) & (scores <= high)
            if fit.any():
                all_scores, all_ids = np.append(found[band][0], scores[fit]), np.append(found[band][1], ids[fit])
                best = np.lexsort((all_ids, -all_scores))[:count]
                found[band] = all_scores[best], all_ids[best]
                if len(best) == count:
                    needed[band] = float(all_scores[best[-1]])
    return found


def whole_numbers(vector_col: str, scale: int) -> Column:
    """``floor(scale * x)`` of each component, or null if one of them is null or not finite."""
    wide = F.transform(vector_col, lambda x: x.cast("double"))
    sound = F.forall(wide, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.when(sound, F.transform(wide, lambda x: F.floor(x * scale)))


def _by_blocks(rows: DataFrame, anchors: DataFrame, search, schema: str) -> DataFrame:
    """``search(rows, anchors)`` for each pair of a block of rows and a block of anchors, all of bounded size."""
    total = rows.count()
    block_rows = min(max(total // (2 * rows.sparkSession.sparkContext.defaultParallelism), BLOCK_ROWS[0]), BLOCK_ROWS[1])
    row_blocks = max(1, -(-total // block_rows))
    anchor_blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks).cast("long")))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))))

    left = dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("row_block", "anchor_block")
    right = dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("row_block", "anchor_block")
    return left.cogroup(right).applyInArrow(search, schema)


def _searcher(schema: pa.Schema, per_anchor):
    """A function of two Arrow tables that yields ``per_anchor(buckets, anchor, exact)`` for every anchor."""
    def search(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found: list[list] = [[] for _ in schema]
        if rows.num_rows and anchors.num_rows:
            width = max(int(t["vector"].combine_chunks().value_lengths().to_numpy().max()) for t in (rows, anchors))
            buckets, queries = buckets_of(Rows(rows, width)), Rows(anchors, width)
            rest = anchors.drop_columns(["vector"]).to_pylist()
            for anchor, exact in zip(rest, queries.exact, strict=True):
                for line in per_anchor(buckets, anchor, exact):
                    for column, values in zip(found, line, strict=True):
                        column.extend(values)
        return pa.table([pa.array(c, f.type) for c, f in zip(found, schema, strict=True)], schema=schema)
    return search


def _first(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    """The best ``count`` rows for each of ``keys``, over all blocks, with their ``rank``."""
    order = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, anchors: Column, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """Return ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    Components count as ``floor(scale * x)``, scores are exact inner products.
    Each row for which ``anchors`` holds is an anchor; its positives are the
    ``positives`` best other rows of its label. For each positive the
    ``negatives`` best rows of other labels follow whose score is from
    ``least_percent`` to ``most_percent`` of the positive's. Equal scores are in
    the order of their ids; where fewer rows fit, all of them are returned.

    Rows with a null id, label or vector, or with a null or non-finite component
    take no part. A shorter vector counts as filled up with zeros. Scores must
    stay within 64 bits. Rows that repeat an id count each, but never as the
    positive of an anchor with the same id.
    """
    ready = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                           whole_numbers(vector_col, scale).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))
    rows = staged(ready.where("id is not null and label is not null and vector is not null"), "vectors")
    chosen = rows.where("is_anchor").drop("is_anchor")
    rows = rows.drop("is_anchor")
    integer = pa.int64()

    def nearest(buckets: list[Bucket], anchor: dict, exact: np.ndarray) -> Iterator[tuple]:
        own, label = anchor["id"], anchor["label"]
        scores, ids = best_in_bands(buckets, exact, lambda i, other: (other == label) & (i != own), [-math.inf], [math.inf], positives)[0]
        yield [own] * len(ids), ids, scores

    schema = pa.schema([("anchor_id", integer), ("found_id", integer), ("score", integer)])
    close = _first(_by_blocks(rows, chosen, _searcher(schema, nearest), "anchor_id long, found_id long, score long"), ["anchor_id"], positives)
    known = close.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "found_id", "score"))).alias("found"))
    known = known.select(F.col("anchor_id").alias("id"), F.col("found.found_id").alias("positive_ids"), F.col("found.score").alias("positive_scores"))
    paired = staged(chosen.join(known, "id"), "positives")

    def in_bands(buckets: list[Bucket], anchor: dict, exact: np.ndarray) -> Iterator[tuple]:
        label, scores = anchor["label"], anchor["positive_scores"]
        lows = [-(-least_percent * s // 100) for s in scores]
        highs = [most_percent * s // 100 for s in scores]
        found = best_in_bands(buckets, exact, lambda _, other: other != label, lows, highs, negatives)
        for positive, score, (best, ids) in zip(anchor["positive_ids"], scores, found, strict=True):
            size = len(ids)
            yield [anchor["id"]] * size, [positive] * size, [score] * size, ids, best

    schema = pa.schema([(n, integer) for n in ("anchor_id", "positive_id", "positive_score", "found_id", "score")])
    banded = _by_blocks(rows, paired, _searcher(schema, in_bands), ", ".join(f"{n} long" for n in schema.names))
    return _first(banded, ["anchor_id", "positive_id", "positive_score"], negatives).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))

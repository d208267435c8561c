"""Toxicity scores from two class-conditional Kneser-Ney models of expressions.

One model reads toxic documents, one ordinary ones. Each gives the probability of
a word after the one before it: pairs of words are discounted, and what the
discount frees goes to the word by itself. That one is spelled letter by letter,
discounted again, and backs off to continuation counts that both models share:
how many different words over all documents begin like this. So a rare expression
is judged by what it has in common with more frequent ones, and one that neither
class has evidence on costs both models the same.

All counts are Spark tables. The shared one covers the whole corpus and grows with
it; only differences of log-likelihoods for expressions of the labelled sample, which
is bounded, go to the tasks that score.

The two log-likelihoods are compared per word: over the whole text, over its
most telling passage and for its most telling word, for words alone and after the
word before. A logistic curve, fitted on labelled rows that the counts for it leave
out, turns these six into a score.
"""

from __future__ import annotations

import math
import uuid
from array import array
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from changeflow.llm.staging import staged

DISCOUNT = 4.0  # documents; more than one, since near copies count as evidence several times
LEAST_DOCUMENTS = 3  # rarer beginnings and pairs of words are left to what they back off to
SAMPLE_PER_CLASS = 10_000  # labelled documents of each class that are read at most
PASSAGE_WORDS = 10
COLLECTED_WORDS = 600_000  # different words that a task holds before it passes them on
REMEMBERED_WORDS = 200_000  # looked-up words that each process keeps beside the models
PIECE_WORDS = 30_000  # words of one text that are looked up at once
NEAR = 1 << 22
EDGE = ".,;:!?\"'()[]"
END = "\x03"
HASH_SEED = 42
CLASSES = ("toxic", "ordinary")
COMPARED = [f"{what}_{how}" for how in ("alone", "after") for what in ("whole", "passage", "word")]


def _words(text: str) -> Column:
    """Lower-case words without punctuation around them."""
    bare = F.transform(F.split(F.lower(F.coalesce(text, F.lit(""))), r"\s+"), lambda w: F.trim(w, F.lit(EDGE)))
    return F.filter(bare, lambda w: w != "")


def _beginnings(word: str) -> Column:
    """All beginnings of a word, the empty one and the marked whole word included."""
    marked = F.concat(word, F.lit(END))
    return F.transform(F.sequence(F.lit(0), F.length(marked)), lambda end: F.substring(marked, F.lit(1), end))


def labelled_sample(labels: DataFrame, id_col: str, label_col: str, per_class: int) -> tuple[DataFrame, float]:
    """At most ``per_class`` ids of each class, in hash order, every fourth for calibration; and the toxic share of all labels."""
    known = labels.where(F.col(id_col).isNotNull()).groupBy(F.col(id_col).alias("id")).agg(
        F.max(F.col(label_col)).cast("int").alias("toxic")).where("toxic in (0, 1)")
    order = F.xxhash64("id")
    parts = [known.where(F.col("toxic") == c).orderBy(order, "id").limit(per_class) for c in (0, 1)]
    return (parts[0].unionByName(parts[1]).withColumn("calibrate", F.pmod(F.xxhash64("id", F.lit("fold")), F.lit(4)) == 0),
            known.agg(F.avg("toxic")).first()[0] or 0.0)


def _different_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each task's texts, nearly all of them once."""
    seen: set[str] = set()

    def found() -> pa.RecordBatch:
        words = {word.strip(EDGE) for word in seen} - {""}
        seen.clear()
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string())], names=["word"])

    for batch in batches:
        for text in batch.column(0):
            seen.update((text.as_py() or "").lower().split())
            if len(seen) > COLLECTED_WORDS:
                yield found()
    yield found()


def continuations(docs: DataFrame) -> DataFrame:
    """``(part, shared)``: how many different words over all of ``docs(text)`` begin with ``part``."""
    every = docs.select("text").mapInArrow(_different_words, "word string").distinct()
    return every.select(F.explode(_beginnings("word")).alias("part")).groupBy("part").agg(F.count("*").alias("shared"))


def spelled_words(words: DataFrame, shared: DataFrame) -> DataFrame:
    """``(part, toxic, ordinary)``: log-likelihood of each beginning of a word in either class.

    ``words(word, toxic, ordinary)`` counts the documents that hold a word.
    """
    counts = (words.select(F.explode(_beginnings("word")).alias("part"), *CLASSES).groupBy("part").agg(*(F.sum(c).alias(c) for c in CLASSES))
              .where(F.col("toxic") + F.col("ordinary") >= LEAST_DOCUMENTS))
    counts = staged(counts.join(shared, "part", "left").withColumn("parent", F.expr("substring(part, 1, length(part) - 1)")), "beginnings")
    taken = {c: F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) for c in CLASSES}
    freed = counts.where("part <> ''").groupBy("parent").agg(*(F.sum(taken[c]).alias(f"taken_{c}") for c in CLASSES))
    above = counts.select(F.col("part").alias("parent"), *(F.col(c).alias(f"all_{c}") for c in CLASSES), F.col("shared").alias("all_shared"))
    lower = (F.coalesce("shared", F.lit(0)) + 1) / (F.coalesce("all_shared", F.lit(0)) + 2)

    def step(c: str) -> Column:
        known = F.greatest(F.col(f"all_{c}"), F.lit(1))
        return F.log(taken[c] / known + (1 - F.col(f"taken_{c}") / known) * lower)

    steps = counts.where("part <> ''").join(above, "parent").join(freed, "parent").select(
        F.col("part").alias("beginning"), *(step(c).alias(c) for c in CLASSES))
    chain = F.expr("transform(sequence(1, length(part)), i -> substring(part, 1, i))")
    return (counts.where("part <> ''").select("part", F.explode(chain).alias("beginning")).join(steps, "beginning")
            .groupBy("part").agg(*(F.sum(c).alias(c) for c in CLASSES)))


def _name(word: str) -> Column:
    return F.xxhash64(word)


def _pair_name(first: Column, second: Column) -> Column:
    return F.shiftleft(first, 1).bitwiseOR(F.shiftrightunsigned(first, 63)).bitwiseXOR(second)


def paired_words(pairs: DataFrame, spelled: DataFrame) -> tuple[DataFrame, DataFrame]:
    """What the word before adds to the difference of log-likelihoods: ``(pair, adds)``, and ``(word, adds)`` before any other word.

    ``pairs(both, toxic, ordinary)`` counts the documents that hold two words side by side.
    """
    pairs = pairs.withColumn("first", F.substring_index("both", " ", 1)).withColumn("second", F.substring_index("both", " ", -1))
    kept = F.col("toxic") + F.col("ordinary") >= LEAST_DOCUMENTS
    taken = {c: F.when(kept, F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))).otherwise(0.0) for c in CLASSES}
    before = staged(pairs.groupBy("first").agg(*(F.sum(c).alias(f"all_{c}") for c in CLASSES), *(F.sum(taken[c]).alias(f"taken_{c}") for c in CLASSES))
                    .where(F.col("all_toxic") + F.col("all_ordinary") >= LEAST_DOCUMENTS), "contexts")
    left = {c: 1 - F.col(f"taken_{c}") / F.greatest(F.col(f"all_{c}"), F.lit(1)) for c in CLASSES}
    alone = spelled.select(F.col("part").alias("marked"), *(F.exp(c).alias(f"alone_{c}") for c in CLASSES))
    chance = {c: taken[c] / F.greatest(F.col(f"all_{c}"), F.lit(1)) + left[c] * F.col(f"alone_{c}") for c in CLASSES}
    known = pairs.where(kept).join(before, "first").join(alone, F.concat("second", F.lit(END)) == F.col("marked"))
    difference = F.log(chance["toxic"] / chance["ordinary"]) - F.log(F.col("alone_toxic") / F.col("alone_ordinary"))
    return (known.select(_pair_name(_name("first"), _name("second")).alias("pair"), difference.alias("adds")),
            before.select(F.col("first").alias("word"), F.log(left["toxic"] / left["ordinary"]).alias("adds")))


@dataclass
class Differences:
    """Log-likelihood in toxic less that in ordinary text: of beginnings of words, and what pairs and first words add."""

    parts: pa.Table
    contexts: pa.Table
    pairs: np.ndarray
    adds: np.ndarray


def differences(counted: tuple[DataFrame, DataFrame], shared: DataFrame, held: bool) -> Differences:
    """The models' comparison from the labelled sample's counts, with or without its calibration rows."""
    words, pairs = (df.select(*keys, *((F.col(c) + F.col(f"{c}_held") if held else F.col(c)).alias(c) for c in CLASSES)).where("toxic + ordinary > 0")
                    for df, keys in zip(counted, (["word"], ["both"]), strict=True))
    spelled = staged(spelled_words(words, shared), "spelled-words")
    known, contexts = paired_words(pairs, spelled)
    table = known.groupBy("pair").agg(F.first("adds").alias("adds")).orderBy("pair").toArrow()
    return Differences(spelled.select("part", (F.col("toxic") - F.col("ordinary")).alias("adds")).toArrow(), contexts.toArrow(),
                       table["pair"].to_numpy(), table["adds"].to_numpy())


class Comparison(dict):
    """Compares the two models on texts. Maps words it has seen lately to rows of its arrays."""

    def __init__(self, known: Differences):
        self.parts = {"": 0.0, **dict(zip(known.parts["part"].to_pylist(), known.parts["adds"].to_pylist(), strict=True))}
        self.contexts = dict(zip(known.contexts["word"].to_pylist(), known.contexts["adds"].to_pylist(), strict=True))
        self.pairs, self.adds = known.pairs, known.adds
        self.near = np.zeros(NEAR, bool)  # spares most pairs the search
        self.near[self.pairs & (NEAR - 1)] = True
        self.forget()

    def forget(self) -> None:
        """Make room for other words. Single values are set through the arrays, many are read at once through numpy."""
        self.clear()
        self.cells = array("Q", bytes(8 * REMEMBERED_WORDS)), *(array("d", bytes(8 * REMEMBERED_WORDS)) for _ in range(3))
        self.names, *values = (np.frombuffer(cells, cells.typecode) for cells in self.cells)
        self.alone, self.before, self.real = values

    def __missing__(self, raw: str) -> int:
        word = raw.strip(EDGE)
        marked = word + END
        known, beyond = 0, len(marked) + 1  # each beginning of a known part is known too
        while beyond - known > 1:
            middle = (known + beyond) // 2
            if marked[:middle] in self.parts:
                known = middle
            else:
                beyond = middle
        row = self[raw] = len(self)
        names, alone, before, real = self.cells
        names[row] = xxhash.xxh64_intdigest(word, HASH_SEED)
        alone[row], before[row], real[row] = self.parts[marked[:known]], self.contexts.get(word, 0.0), word != ""
        return row

    def _looked_up(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Names and values of the words, without those that are punctuation only."""
        names, values = [], []
        for begin in range(0, len(words), PIECE_WORDS):
            if len(self) >= REMEMBERED_WORDS - PIECE_WORDS:
                self.forget()
            rows = np.fromiter(map(self.__getitem__, words[begin:begin + PIECE_WORDS]), int)
            rows = rows[self.real[rows] > 0]
            names.append(self.names[rows])
            values.append(np.stack([self.alone[rows], self.before[rows]]))
        return (np.concatenate(names), np.concatenate(values, 1)) if names else (np.empty(0), np.empty((2, 0)))

    def features(self, text: str | None) -> list[float]:
        names, (alone, before) = self._looked_up((text or "").lower().split())
        if not len(names):
            return [0.0] * len(COMPARED)
        after = alone.copy()
        if len(self.pairs):
            pairs = ((names[:-1] << np.uint64(1) | names[:-1] >> np.uint64(63)) ^ names[1:]).view(np.int64)
            adds = before[:-1].copy()
            near = np.flatnonzero(self.near[pairs & (NEAR - 1)])
            place = np.minimum(np.searchsorted(self.pairs, pairs[near]), len(self.pairs) - 1)
            same = self.pairs[place] == pairs[near]
            adds[near[same]] = self.adds[place[same]]
            after[1:] += adds
        sums = np.concatenate([np.zeros((2, 1)), np.cumsum([alone, after], 1)], 1)
        width = min(PASSAGE_WORDS, len(names))
        found = sums[:, -1] / len(names), (sums[:, width:] - sums[:, :-width]).max(1) / PASSAGE_WORDS, (alone.max(), after.max())
        return np.stack(found, 1).reshape(-1).tolist()


_loaded: dict[str, Comparison] = {}


def _comparison(name: str, known: Broadcast) -> Comparison:
    """The comparison called ``name``; built once in each Python process, not in each task."""
    if name not in _loaded:
        _loaded.clear()
        _loaded[name] = Comparison(known.value)
    return _loaded[name]


def compared(texts: DataFrame, known: Differences) -> DataFrame:
    """``texts(row, text)`` as ``row`` with the comparisons of each text."""
    shared, name = texts.sparkSession.sparkContext.broadcast(known), uuid.uuid4().hex

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        models = _comparison(name, shared)
        for batch in batches:
            found = np.array([models.features(t.as_py()) for t in batch.column(1)]).reshape(-1, len(COMPARED))
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(found[:, i]) for i in range(len(COMPARED)))], names=["row", *COMPARED])

    schema = T.StructType([texts.schema["row"], *(T.StructField(c, T.DoubleType()) for c in COMPARED)])
    return texts.select("row", "text").mapInArrow(score, schema)


def with_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  label_col: str = "toxic", per_class: int = SAMPLE_PER_CLASS, score_col: str = "toxicity") -> DataFrame:
    """``docs`` with ``score_col``, from 0 to 1: the higher, the likelier the text is toxic.

    ``labels(id_col, label_col)`` gives 1 for toxic and 0 for ordinary rows; at
    most ``per_class`` of each are learned from, which bounds the models. The
    score allows for how common toxic rows are among all labels. Other
    labels, null ids and labels without a text are ignored; an id with several
    labels takes the largest. The shared backoff counts cover all documents.
    Null and empty texts get the score of a text that says nothing. Without
    labels of both classes every score is 0. Each row of ``docs`` is kept, and so
    are its other columns, whatever their names; one named like ``score_col`` is
    replaced.
    """
    columns = [c for c in docs.columns if c != score_col]
    sample, share = labelled_sample(labels, id_col, label_col, per_class)
    read = staged(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).join(F.broadcast(sample), "id"), "labelled-texts")
    ones = {f"{name}{part}": ((F.col("toxic") == c) & (F.col("calibrate") == held)).cast("long")
            for name, c in (("toxic", 1), ("ordinary", 0)) for part, held in (("", False), ("_held", True))}
    lists = read.select(_words("text").alias("words"), *(v.alias(k) for k, v in ones.items()))
    present = lists.agg(F.max("toxic"), F.max("ordinary")).first()
    if not (present[0] and present[1]):
        return docs.select(*columns, F.lit(0.0).alias(score_col))
    sums = [F.sum(k).alias(k) for k in ones]
    words = lists.select(F.explode(F.array_distinct("words")).alias("word"), *ones).groupBy("word").agg(*sums)
    rest = F.greatest(F.size("words") - 1, F.lit(0))
    beside = F.zip_with(F.slice("words", F.lit(1), rest), F.slice("words", F.lit(2), rest), lambda a, b: F.concat_ws(" ", a, b))
    pairs = lists.select(F.explode(F.array_distinct(beside)).alias("both"), *ones).groupBy("both").agg(*sums)
    counted = staged(words, "words"), staged(pairs, "pairs")
    shared = staged(continuations(docs.select(F.col(text_col).alias("text"))), "continuations")

    fit = differences(counted, shared, held=False)
    held = compared(read.where("calibrate").select(F.col("toxic").alias("row"), "text"), fit).collect()
    intercept, weights = -4.0, [1.0] * len(COMPARED)  # for want of calibration rows of both classes
    if {r["row"] for r in held} == {0, 1}:
        frame = docs.sparkSession.createDataFrame(
            [(float(r["row"]), Vectors.dense([r[c] for c in COMPARED])) for r in held], ["label", "features"])
        model = LogisticRegression(regParam=1e-3).fit(frame.coalesce(1))
        drawn = sum(r["row"] for r in held) / len(held)
        intercept = model.intercept + math.log(share / (1 - share)) - math.log(drawn / (1 - drawn))
        weights = model.coefficients.toArray()
    line = F.lit(float(intercept)) + sum(F.col(c) * float(w) for c, w in zip(COMPARED, weights, strict=True))
    rows = docs.select(F.struct(*columns).alias("row"), F.col(text_col).alias("text"))
    return compared(rows, differences(counted, shared, held=True)).select(
        *(F.col("row")[c].alias(c) for c in columns), (1 / (1 + F.exp(-line))).alias(score_col))

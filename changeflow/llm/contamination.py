"""Find benchmark items inside documents by containment, however long the document is.

Items are sketched by their smallest shingle hashes. How many an item needs
depends on its size: to hold at least the wanted share of an item's shingles, a
document must hold one of its smallest ones, if only as many are left out as it
may lack. So items are partitioned by size, each size keeps its own number of
minima, and no document that qualifies is missed. What the sketches find is
verified on the shingles themselves.

Only built-in DataFrame functions are used.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from changeflow.llm.staging import staged
from changeflow.plans.bounded import bounded_broadcast

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
UNSPACED = r"[\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}]"  # scripts without spaces between words


def _words(text_col: str) -> Column:
    """Lower-case words; what is neither letter nor digit separates them. A letter of a script without spaces is a word."""
    text = F.lower(text_col)
    apart = F.when(text.rlike(UNSPACED), F.regexp_replace(text, f"({UNSPACED}\\p{{M}}*)", " $1 ")).otherwise(text)
    return F.filter(F.split(apart, r"[^\p{L}\p{M}\p{N}]+"), lambda w: w != "")


def _shingles(words: str, size: int, join: Callable[..., Column]) -> Column:
    """``join`` of each run of ``size`` words; an empty array where there are fewer."""
    last = F.size(words) - size
    return F.when(last >= 0, F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))), lambda i: join(
        *(F.get(words, i + k) for k in range(size))))).otherwise(F.array())


def _all_shingles(words: str, sizes: Iterable[int], join: Callable[..., Column]) -> Column:
    return F.concat(*(_shingles(words, size, join) for size in sizes))


def _text_shingle(*words: Column) -> Column:
    return F.concat_ws(" ", *words)


def item_shingles(items: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """Distinct shingles of each item with their number ``total``; an item of fewer than ``size`` words is one shingle."""
    texts = items.where(F.col(item_col).isNotNull()).select(F.col(item_col).alias("item"), _words(text_col).alias("words")).where("size(words) > 0")
    parts = F.when(F.size("words") < size, F.array(F.array_join("words", " "))).otherwise(_shingles("words", size, _text_shingle))
    return (texts.select("item", F.explode(parts).alias("shingle")).distinct()
            .withColumn("total", F.count("*").over(Window.partitionBy("item"))))


def contained_items(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    item_col: str = "item_id", item_text_col: str = "text",
                    size: int = SHINGLE_WORDS, containment: float = CONTAINMENT) -> DataFrame:
    """Return ``(id_col, item_col, containment)`` where a document holds enough of an item.

    ``containment`` is the share of the item's distinct ``size``-word shingles
    that the document holds, at least the given one. An item of fewer words must
    stand in the document as a whole. Case, punctuation and white space do not
    matter; each letter of a script without spaces counts as a word. Null texts,
    items without a letter or digit and rows with a null id match nothing. Texts
    that share an id, and rows of one item, count as one.
    """
    wanted = staged(item_shingles(items, item_col, item_text_col, size), "item-shingles")
    words_of = F.split("shingle", " ")
    short = [r[0] for r in wanted.select(F.size(words_of).alias("words")).distinct().where(F.col("words") < size).collect()]
    sizes = [size, *sorted(short)]
    by_hash = Window.partitionBy("item").orderBy("hash", "shingle")
    hashed = F.lit(None).cast("long")
    for n in sizes:
        hashed = F.when(F.size(words_of) == n, F.xxhash64(*(F.get(words_of, k) for k in range(n)))).otherwise(hashed)
    sketches = (wanted.withColumn("hash", hashed)
                .withColumn("place", F.row_number().over(by_hash))
                .where(F.col("place") <= F.col("total") - F.ceil(F.col("total") * containment - 1e-9) + 1)
                .select("hash", "item").distinct())

    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), _words(text_col).alias("words"))
    hashes = texts.select("doc", F.explode(_all_shingles("words", sizes, F.xxhash64)).alias("hash"))
    found = staged(hashes.join(bounded_broadcast(sketches), "hash").select("doc", "item").distinct(), "suspects")

    held = (texts.join(bounded_broadcast(found.select("doc").distinct()), "doc", "left_semi")
            .select("doc", F.explode(_all_shingles("words", sizes, _text_shingle)).alias("shingle")))
    exact = (held.join(bounded_broadcast(wanted), "shingle").select("doc", "item", "total", "shingle").distinct()
             .groupBy("doc", "item", "total").agg(F.count("*").alias("held")))
    return (exact.join(found, ["doc", "item"], "left_semi")
            .where(F.col("held") >= F.col("total") * containment - 1e-9)
            .select(F.col("doc").alias(id_col), F.col("item").alias(item_col), (F.col("held") / F.col("total")).alias("containment")))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", **how) -> DataFrame:
    """``docs`` without those that :func:`contained_items` reports; whatever other columns it has stay."""
    leaked = contained_items(docs, items, id_col, **how).select(id_col).distinct()
    return docs.join(leaked, id_col, "left_anti").select(*docs.columns)

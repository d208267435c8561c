"""Each operator of this package over its table in full, as a function of a session and a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from changeflow.llm import (
    contamination,
    embeddings,
    hard_negatives,
    language,
    line_runs,
    manifest,
    packing,
    repeats,
    simhash,
    toxicity,
    url_rules,
    warc,
)
from changeflow.llm.staging import staging_folder

TOXIC_FROM = 0.3


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], packing.TOKENIZER_FILE)


def held_out(id_col: str) -> Column:
    """A quarter of all ids, by their checksum, whose labels are never learned from."""
    return F.crc32(F.col(id_col).cast("string")) % 4 == 2


def training_labels(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "labels").where(~held_out("doc_id"))


def simhash_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of every document."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_line_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the line runs that an earlier one holds too."""
    return line_runs.without_repeated_runs(table(spark, folder, "documents"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels that are not held out."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.with_toxicity(docs, training_labels(spark, folder), score_col="score")
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the share of it that they hold."""
    return contamination.contained_items(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's token pieces with their places in training sequences."""
    return packing.packed_documents(table(spark, folder, "documents"), tokenizer_path())


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of near-equal embeddings."""
    return embeddings.linked_vectors(table(spark, folder, "embeddings"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as stored in WARC archives and read back from them."""
    archives = staging_folder(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), archives)
    return warc.stored_pages(warc.read_archives(spark, archives, payloads=False))


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats an earlier 100-byte string, and a digest of the rest."""
    cut = repeats.without_repeats(table(spark, folder, "documents"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, s: n + s["stop"] - s["start"])
    return cut.select("doc_id", (F.length("kept") + removed).alias("n_bytes"), removed.alias("n_removed"),
                      F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


URL_RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]


def judged_urls(spark: SparkSession, folder: str) -> DataFrame:
    """The verdict on every page's URL by :data:`URL_RULES` and its aliases."""
    rules = spark.createDataFrame(URL_RULES, "rule string, action string")
    return url_rules.judged_urls(table(spark, folder, "pages"), rules)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = table(spark, folder, "documents")
    unseen = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    found = language.with_language(docs.select("doc_id", "text"), docs.where(~unseen).select("doc_id", "text", "lang"))
    return found.select("doc_id", unseen.alias("held_out"), "lang_pred", "score")


def mined_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives for every hundredth embedding, after every seventh has been given a wrong label."""
    vectors = table(spark, folder, "embeddings")
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    found = hard_negatives.hard_negatives(vectors.withColumn("label", label), F.col("vec_id") % 100 == 0)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def proven_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The manifest of all documents, checked against documents of which a fifth have had their capitals lowered."""
    docs = table(spark, folder, "documents")
    lowered = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    text = F.when(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, lowered).otherwise(F.col("text"))
    kept = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    found = manifest.manifest(docs, "doc_id", "source", manifest.row_digest([*kept, F.col("text")]), manifest.row_digest([*kept, text]))
    return found.select("doc_id", "leaf", "subroot", "root", manifest.path_digest("path").alias("proof_sha256"),
                        manifest.folded("presented", "path").alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))

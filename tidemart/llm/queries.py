"""The corpus operators applied to the tables of a folder, with production settings.

Each function takes ``(spark, folder)``, reads whole tables and returns one compact row per
document, page or match; the operators themselves return texts, spans and files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import (
    decontamination, license_scan, line_templates, near_duplicates, neighbours, packing, page_text, quality, source_divergence,
    token_scan, token_store, toxicity,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def indexed_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to an indexed token store and read each back through the index."""
    store = token_store.write_store(table(spark, folder, "documents"))
    return store.read(store.find(store.entries), "ids_crc32 bigint", token_store.checksum)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's pieces lie in packed training sequences of 4096 tokens."""
    return packing.pack(table(spark, folder, "documents"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document occurs in benchmark items, and in which."""
    hits = decontamination.benchmark_hits(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), decontamination.contaminated().alias("contaminated"),
    )


def near_duplicates_found(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of each document, and the document of it that is kept."""
    return near_duplicates.near_duplicate_groups(table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens per document, counted by separators in flat token files."""
    written = token_scan.write_flat(table(spark, folder, "documents"))
    return written.join(token_scan.count_tokens(written), ["file", "position"]).select("doc_id", "n_tokens")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs, held_out = table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = toxicity.train(docs, table(spark, folder, "labels").where(~held_out))
    return model.score(docs).select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every page."""
    return page_text.extract(table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("bigint"))


def boilerplate_dropped(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without boilerplate lines, and how many lines were dropped."""
    return line_templates.drop_boilerplate(table(spark, folder, "documents")).select("doc_id", "text", "lines_dropped")


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in all documents, with their family."""
    return license_scan.find_licenses(table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors found for every twentieth vector."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of every document's words, symbols and repetitions, and whether it is normal for its language and source."""
    return quality.judge(table(spark, folder, "documents"), ["doc_id"])


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their word use, and the terms that stand out."""
    return source_divergence.divergence(table(spark, folder, "documents"))

"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, folder)``, works on all documents that the stage before it
kept, and returns a DataFrame that is written as Parquet before the next one reads it. All
but the last keep the columns of documents. ``folder`` holds the tables documents, labels and
benchmark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import decontamination, line_templates, near_duplicates, packing, toxicity
from tidemart.llm.queries import table
from tidemart.session import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the toxicity model, trained on the folder's labels, does not reject.

    Rows are judged by id and text together; null texts count as empty and stay.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    scores = toxicity.train(docs, table(spark, folder, "labels")).score(texts)
    toxic = scores.where(F.col("score") >= 0.5).select(F.col("doc_id").alias("key")).distinct()
    return docs.join(toxic, F.xxhash64(docs["doc_id"], docs["text"]) == toxic["key"], "left_anti")


def remove_boilerplate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that recur across them; n_chars follows the text."""
    cleaned = line_templates.drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("bigint"))
    return cleaned.select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group linked by 80 % of their five-word shingles or more."""
    return near_duplicates.drop_near_duplicates(docs, similarity=80)


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that hold no noteworthy share of benchmark text."""
    return decontamination.drop_contaminated(docs, table(spark, folder, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document's token ids, and where they lie in sequences of 4096 tokens."""
    return packing.pack(docs, keep_ids=True)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near-duplicates", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages, one after the other, over the folder's documents."""
    docs = table(spark, folder, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, folder))
    return docs

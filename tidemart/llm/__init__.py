"""Preparing text corpora for language-model training: scoring, cleaning, deduplication,
tokenisation and packing of documents, as Spark jobs."""

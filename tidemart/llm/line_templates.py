"""Dropping boilerplate lines by a template tree, with DataFrame functions only.

As a log parser does, each line is put under its number of words and its first words, with
words that hold digits as variables. Under such a leaf the most frequent line is the
template; lines that agree with it in most places belong to it, so fields that vary do not
hide a template. Templates that recur across documents are boilerplate, unless the text around
them recurs as often: then whole documents or passages were copied. Finding copies is the
near-duplicate operator's job, so their own lines stay, while boilerplate goes from them too.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.bitmap import may_hold
from tidemart.session import materialize

#: Leading words that choose a leaf, after the number of words.
LEADING = 3
#: Share of places in which a line must equal the leaf's template to belong to it.
ALIKE = 0.7
#: A line recurs clearly more often than another if it is in more than so many times its documents.
CLEARLY = 1.5
#: Short lines recur by chance, so they must be in this share of all documents, and in so many times the usual least number.
SHORT_SHARE, SHORT_TIMES = 0.005, 5


def _lines(docs: DataFrame, min_words: int) -> DataFrame:
    """Lines with their leaf: doc_id, key (stands for doc_id and text), length, at, size, n_words, leaf, masked.

    length and size are the bytes of text and line, each with one line end. Words that hold digits are masked. Only the first words are cut off here; splitting whole
    lines would cost more than all the rest.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"), (F.octet_length("text") + 1).alias("length")).where("text is not null")

    def mask(line):
        masked = F.when(line.rlike("[0-9]"), F.regexp_replace(line, "[^ ]*[0-9][^ ]*", "<*>")).otherwise(line)
        return F.struct((F.octet_length(line) + 1).alias("size"), masked.alias("masked"))

    # Masked inside the generator, and without the filters an inner one adds, so it is done once per line.
    lines = keyed.select("doc_id", "key", "length", F.posexplode_outer(F.transform(F.split("text", "\n"), mask)).alias("at", "line"))
    lines = lines.select("doc_id", "key", "length", "at", "line.size", "line.masked")
    spaces = F.octet_length("masked") - F.octet_length(F.replace("masked", F.lit(" "), F.lit("")))
    lines = lines.withColumn("n_words", spaces + 1).where((F.col("n_words") >= min_words) | F.col("masked").rlike(r"\p{L}"))
    return lines.withColumn("leaf", F.xxhash64("n_words", F.substring_index("masked", " ", LEADING)))


def recurring_lines(docs: DataFrame, min_docs: int = 3, min_words: int = 5) -> DataFrame:
    """Lines of ``docs`` whose template occurs in at least ``min_docs`` documents.

    Rows: key (xxhash64 of doc_id and text), length (of the text), at (line number from 0), size
    (of the line), n_words, template (a hash), docs (how many documents have the template).
    Lines of fewer than ``min_words`` words and without letters, such as brackets and numbers, are
    left out.
    """
    lines = _lines(docs, min_words).withColumn("line", F.xxhash64("masked"))
    places = materialize(lines.select("doc_id", "key", "length", "at", "size", "n_words", "line", "leaf"))
    in_docs = places.select("leaf", "line", "doc_id").distinct().groupBy("leaf", "line").agg(F.count("*").alias("docs"))
    leaves = in_docs.groupBy("leaf").agg(F.sum("docs").alias("leaf_docs"), F.max(F.struct("docs", "line")).alias("top"))
    leaves = materialize(leaves.where(F.col("leaf_docs") >= min_docs).select("leaf", F.col("top.line").alias("top")))
    # Only lines under these leaves can recur; the words of the others are never moved.
    in_leaves = may_hold(leaves.select("leaf"))
    kinds = lines.where(in_leaves("leaf")).groupBy("leaf", "line").agg(F.any_value("masked").alias("masked"))
    kinds = materialize(kinds.join(leaves, "leaf").select("leaf", "line", "top", F.split("masked", " ").alias("words")))
    tops = kinds.where("line = top").select("leaf", F.col("words").alias("template"))
    same = F.aggregate(F.zip_with("words", "template", lambda a, b: (a == b).cast("int")), F.lit(0), lambda total, x: total + x)
    belongs = (F.col("line") == F.col("top")) | (same >= ALIKE * F.size("words"))
    templates = kinds.join(tops, "leaf").select("line", F.when(belongs, F.col("top")).otherwise(F.col("line")).alias("template"))
    # Equal lines have equal leaves, so the line alone is the key.
    assigned = places.where(in_leaves("leaf")).join(templates, "line").select("doc_id", "key", "length", "at", "size", "n_words", "template")
    common = assigned.select("template", "doc_id").distinct().groupBy("template").agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs)
    common = materialize(common)  # read from a table, so that Spark can split the join at a very frequent template
    return assigned.join(common, "template").select("key", "length", "at", "size", "n_words", "template", "docs")


def boilerplate_lines(docs: DataFrame, min_docs: int = 3, min_words: int = 5) -> DataFrame:
    """Recurring lines of ``docs`` that stand in text which recurs clearly less: key, at.

    Each document that has a template tells which share of its other text recurs about as often
    as the template, or more. If that is half or more on average, the template is copied text.
    Lines of fewer than ``min_words`` words must be in more documents than others.
    """
    # Lines that recur too little to be boilerplate still tell that the text around them was copied.
    least = max(2, math.ceil(min_docs / CLEARLY))
    lines = recurring_lines(docs, least, min_words).repartition("key").distinct()  # equal rows have one key
    as_often = Window.partitionBy("key").orderBy((1000 * F.ln("docs")).cast("bigint")).rangeBetween(-math.ceil(1000 * math.log(CLEARLY)), Window.unboundedFollowing)
    own = Window.partitionBy("key", "template")
    lines = lines.withColumn("often", F.sum("size").over(as_often)).withColumn("own", F.sum("size").over(own)).withColumn("times", F.count("*").over(own))
    rest = F.col("length") - F.col("own")
    share = F.when(rest > 0, (F.col("often") - F.col("own")) / rest).otherwise(1.0)
    short = max(SHORT_TIMES * min_docs, math.ceil(SHORT_SHARE * docs.count()))
    enough = F.col("docs") >= F.when(F.col("n_words") < min_words, short).otherwise(min_docs)
    lines = materialize(lines.where(enough).select("key", "at", "template", "times", share.alias("share")))
    around = F.sum(F.col("share") / F.col("times")) / F.sum(1 / F.col("times"))
    boilerplate = materialize(lines.groupBy("template").agg(around.alias("around")).where("around < 0.5").select("template"))
    return lines.join(boilerplate, "template").select("key", "at")


def drop_boilerplate(docs: DataFrame, min_docs: int = 3, min_words: int = 5) -> DataFrame:
    """``docs`` with boilerplate lines taken out of text, and the column lines_dropped.

    Lines that recur only because the text around them was copied with them stay. Null and empty texts stay as they are; all rows and columns stay.
    If ``docs`` has a column lines_dropped of its own, it is replaced.
    """
    found = boilerplate_lines(docs, min_docs, min_words)
    per_doc = materialize(found.groupBy(F.col("key").alias("lines_dropped")).agg(F.collect_list("at").alias("places")))
    keys, has_some = docs.withColumn("lines_dropped", F.xxhash64("doc_id", "text")), may_hold(per_doc.select("lines_dropped"))("lines_dropped")
    columns = [c for c in docs.columns if c != "lines_dropped"]
    drop = per_doc["places"]
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~F.array_contains(drop, at)), "\n")
    text = F.when(drop.isNotNull(), kept).otherwise(F.col("text")).alias("text")
    changed = keys.where(has_some).join(per_doc, "lines_dropped", "left")
    changed = changed.select(*[text if c == "text" else keys[c] for c in columns], F.coalesce(F.size(drop), F.lit(0)).alias("lines_dropped"))
    return changed.union(keys.where(~has_some).select(*columns, F.lit(0).alias("lines_dropped")))

"""How much the word use of sources differs, per language.

Texts are factored into white-space chunks, which repeat far more often than texts do. Each
task writes, for blocks of documents, in which of the block's documents a chunk occurs, and how
often in each source. Every distinct chunk is cut into terms once, and its terms are joined
back. Counting by chunk decides for nearly every term whether enough documents have it; only
for the others are the documents of their chunks told apart.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.bitmap import may_hold
from tidemart.llm.tokens import small_batches
from tidemart.session import materialize

#: Runs of ASCII letters and of all characters beyond ASCII; none spans white space.
TERM = r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Chunks of texts that a task gathers before it writes a block (some 300 MB).
BLOCK = 9_000_000
#: Shares that one task compares at once, about: terms times sources.
CELLS = 200_000
#: Shares are in parts of this, and every count is raised by SMOOTH.
PARTS, SMOOTH = 1_000_000_000, 5

_BLOCKS = "block bigint, lang string, chunk string, docs array<int>, sources array<string>, times array<bigint>"


class _Block:
    """Chunks of some documents of one language, as numbers in the order in which they turn up."""

    def __init__(self):
        self.chunks: dict[bytes, int] = defaultdict(count().__next__)
        self.names: dict[str, int] = {}
        self.texts: list[np.ndarray] = []
        self.sources: list[int] = []

    def add(self, source: str, chunks: list[bytes]) -> int:
        self.texts.append(np.fromiter(map(self.chunks.__getitem__, chunks), np.int32, len(chunks)))
        self.sources.append(self.names.setdefault(source, len(self.names)))
        return len(chunks)

    def batch(self, number: int, lang: str) -> pa.RecordBatch:
        n, in_order = len(self.texts), np.argsort(self.sources, kind="stable")
        place = np.empty(n, np.int64)
        place[in_order] = np.arange(n)  # documents of one source get numbers in a row
        words = np.concatenate(self.texts) * np.int64(n) + np.repeat(place, [len(text) for text in self.texts])
        words.sort()
        starts = np.flatnonzero(np.diff(words, prepend=-1))
        chunk, doc = np.divmod(words[starts], n)
        source = np.array(self.sources)[in_order][doc]
        groups = np.flatnonzero(np.diff(chunk, prepend=-1) | np.diff(source, prepend=-1))
        times = np.diff(starts[groups], append=len(words))

        def lists(keys: np.ndarray, values: pa.Array) -> pa.ListArray:
            ends = np.cumsum(np.bincount(keys, minlength=len(self.chunks)))
            return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)

        names = pa.DictionaryArray.from_arrays(source[groups].astype(np.int32), list(self.names)).cast(pa.string())
        columns = [pa.repeat(number, len(self.chunks)), pa.repeat(lang, len(self.chunks)), pa.array(list(self.chunks), pa.string())]
        columns += [lists(chunk, pa.array(doc, pa.int32())), lists(chunk[groups], names), lists(chunk[groups], pa.array(times))]
        return pa.RecordBatch.from_arrays(columns, names=["block", "lang", "chunk", "docs", "sources", "times"])


def _factored(batches):
    number, size, blocks = TaskContext.get().partitionId() << 32, 0, defaultdict(_Block)

    def written():
        for lang, block in blocks.items():
            if block.chunks:
                whole = block.batch(number, lang)
                yield from (whole.slice(at, 20_000) for at in range(0, len(whole), 20_000))

    for batch in small_batches(batches):
        for text, lang, source in zip(*(batch.column(c).to_pylist() for c in ("text", "lang", "source"))):
            size += blocks[lang].add(source, text.split())  # bytes are split at ASCII white space only
            if size > BLOCK:
                yield from written()
                number, size, blocks = number + 1, 0, defaultdict(_Block)
    yield from written()


def _having(blocks: DataFrame, chunks: DataFrame, *columns: str) -> DataFrame:
    """``blocks`` joined to ``chunks`` (lang, chunk, ...); a bitmap keeps most other rows out of the shuffle."""
    key = lambda rows: rows.withColumn("key", F.xxhash64("lang", "chunk"))
    wanted = may_hold(key(chunks).select("key"))
    return key(blocks).where(wanted("key")).select("lang", "chunk", *columns).join(chunks, ["lang", "chunk"])


def _kept_terms(blocks: DataFrame, min_docs: int) -> DataFrame:
    """Terms in at least ``min_docs`` documents of a language, with their chunks: lang, chunk, term, repeats (in the chunk)."""
    chunks = blocks.groupBy("lang", "chunk").agg(F.sum(F.size("docs")).alias("docs"))
    chunks = chunks.groupBy("chunk").agg(F.collect_list(F.struct("lang", "docs")).alias("langs"))
    cut = chunks.select("chunk", "langs", F.regexp_extract_all(F.translate("chunk", UPPER, LOWER), F.lit(TERM), F.lit(0)).alias("found"))
    cut = cut.select("chunk", "langs", "found", F.explode(F.array_distinct("found")).alias("term"))
    repeats = F.when(F.size("found") == 1, 1).otherwise(F.size(F.filter("found", lambda other: other == F.col("term"))))
    holds = materialize(cut.select("chunk", "term", repeats.alias("repeats"), F.inline("langs")))
    bounds = holds.groupBy("lang", "term").agg(F.max("docs").alias("least"), F.sum("docs").alias("most")).where(F.col("most") >= min_docs)
    bounds = materialize(bounds)
    # No chunk of these terms has enough documents by itself, so only few documents have to be told apart.
    open_chunks = materialize(holds.join(bounds.where(F.col("least") < min_docs), ["lang", "term"]).select("lang", "chunk", "term"))
    told = _having(blocks, open_chunks, "block", "docs")
    told = told.select("lang", "term", "block", F.explode("docs").alias("doc")).distinct().groupBy("lang", "term").count()
    kept = bounds.where(F.col("least") >= min_docs).select("lang", "term").union(told.where(F.col("count") >= min_docs).select("lang", "term"))
    return holds.join(kept, ["lang", "term"]).select("lang", "chunk", "term", "repeats")


def term_counts(docs: DataFrame, min_docs: int = 30) -> DataFrame:
    """Occurrences of the kept terms of each language in its sources: lang, source, term, n (above 0).

    ``docs`` has text, lang and source; null counts as empty in all three, and every row as a
    document. A term is kept if at least ``min_docs`` documents of the language have it.
    """
    texts = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("text", "lang", "source")]).withColumn("text", F.col("text").cast("binary"))
    blocks = materialize(texts.mapInArrow(_factored, _BLOCKS))
    terms = materialize(_kept_terms(blocks, min_docs))
    counts = _having(blocks, terms, "sources", "times").select("lang", "term", "repeats", F.explode(F.arrays_zip("sources", "times")).alias("_in"))
    return counts.groupBy("lang", F.col("_in.sources").alias("source"), "term").agg(F.sum(F.col("_in.times") * F.col("repeats")).alias("n"))


def _share(n: Column, total: str, terms: str) -> Column:
    """The smoothed share of ``n`` in ``total`` occurrences of ``terms`` terms, in exact arithmetic; 0 without terms."""
    raised = F.lit(PARTS).cast("decimal(10, 0)") * (n + SMOOTH).cast("decimal(20, 0)")
    whole = (F.col(total) + SMOOTH * F.col(terms)).cast("decimal(20, 0)")
    return F.when(F.col(terms) > 0, 1 + F.call_function("div", raised, whole)).otherwise(0).cast("bigint")


def _distances(group: pd.DataFrame) -> pd.DataFrame:
    """Summed differences of shares between every two sources, over the terms of one group."""
    zero = group[group["term"].isna()]
    sources, start = zero["source"].to_numpy(), zero["p"].to_numpy(np.int64)
    rows = group[group["term"].notna()]
    term, terms = pd.factorize(rows["term"])
    shares = np.repeat(start[:, None], len(terms), axis=1)
    shares[pd.Index(sources).get_indexer(rows["source"]), term] = rows["p"]
    lang, parts = group["lang"].iloc[0], []
    for i, source in enumerate(sources):
        value = np.abs(shares - shares[i]).sum(axis=1)
        parts.append(pd.DataFrame({"lang": lang, "source": source, "item": sources, "value": value})[np.arange(len(sources)) != i])
    return pd.concat(parts)


def divergence(docs: DataFrame, min_docs: int = 30, top: int = 50) -> DataFrame:
    """Per language and source: how far every other source is, and the terms that stand out most.

    Rows: lang, source, part, item, value, rank. For part 'pair', item is another source of the
    language and value the summed difference of their smoothed shares of all kept terms; for part
    'term', item is a term more frequent here than in the whole language, value is by how much,
    and only ranks up to ``top`` are given. Ranks go by value, then by item. What counts as a
    term, a null or a repeated row is told at :func:`term_counts`. A source without terms is
    compared like others, a single source has no pairs, and an empty table gives no rows.
    """
    counts = materialize(term_counts(docs, min_docs))
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"))
    langs = in_lang.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    sources = docs.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")]).distinct()
    langs = sources.groupBy("lang").agg(F.count("*").alias("n_sources")).join(langs, "lang", "left")
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = materialize(sources.join(totals, ["lang", "source"], "left").join(langs, "lang").fillna(0))

    shares = counts.join(groups, ["lang", "source"]).withColumn("p", _share(F.col("n"), "total", "terms"))
    above = F.col("p") - _share(F.col("in_lang"), "lang_total", "terms")
    standing_out = shares.join(in_lang, ["lang", "term"]).select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value"))

    # Terms are dealt out so that one task compares a bounded number of shares; every source takes part everywhere.
    deals = F.greatest(F.lit(1), F.ceil(F.col("terms") * F.col("n_sources") / CELLS)).cast("int")
    dealt = shares.select("lang", "source", "term", "p", F.pmod(F.xxhash64("term"), deals).cast("int").alias("deal"))
    absent = groups.select("lang", "source", F.lit(None).cast("string").alias("term"), _share(F.lit(0), "total", "terms").alias("p"), F.explode(F.sequence(F.lit(0), deals - 1)).alias("deal"))
    apart = dealt.unionByName(absent).groupBy("lang", "deal").applyInPandas(_distances, "lang string, source string, item string, value bigint")
    apart = apart.groupBy("lang", "source", F.lit("pair").alias("part"), "item").agg(F.sum("value").alias("value"))

    order = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    return apart.select("*", order).unionByName(standing_out.where("value > 0").select("*", order).where(F.col("rank") <= top))

"""Near-duplicate documents by prefixes of MinHash labels.

Every distinct word sequence gets one MinHash label per tree. Texts that share a short prefix
of their labels in any tree are candidates; a region where many share it asks for a long one. Candidates only gather texts into clusters: inside a
cluster every pair is then compared by its full shingle sets, so no link is lost to chance
between texts that any tree brought near. Large clusters are compared block against block.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.tokens import small_batches
from tidemart.session import materialize

#: Trees, and label values of the short and the long prefix. A pair at similarity 0.8 shares
#: a long prefix in at least one tree with probability 0.9994, a short one with 0.9999.
TREES, SHORT, LONG = 32, 6, 7
#: Texts sharing a short prefix beyond which a region asks for the long one.
CROWDED = 64
#: Texts of a cluster that are compared in one task; larger clusters are split into such blocks.
BLOCK = 512

_random = np.random.default_rng(20240115)
_BYTES = _random.integers(1, 1 << 63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
_FLIPS = _random.integers(0, 1 << 32, (TREES * LONG, 1), np.uint32)
_FACTORS = _random.integers(0, 1 << 32, (TREES * LONG, 1), np.uint32) | np.uint32(1)
_MIX = _random.integers(0, 1 << 63, LONG, np.uint64) | np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The base's powers and their inverses (modulo 2**64) up to ``n``."""
    if len(_powers[0]) < n:
        for i, base in enumerate((int(_BASE), pow(int(_BASE), -1, 1 << 64))):
            steps = np.full(2 * n, base, np.uint64)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def shingles(text: str | None, size: int = 5) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``size`` words of ``text``.

    Words are separated by ASCII white space; A-Z count as lower case. A text of fewer words
    is one shingle, one without words has none.
    """
    data = np.frombuffer(b" ".join((text or "").encode().lower().split()), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    powers, inverse = _powers_to(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * powers[: len(data)], out=sums[1:])
    spaces = np.flatnonzero(data == 32)
    starts, ends = np.concatenate(([0], spaces + 1)), np.append(spaces, len(data))
    size = min(size, len(starts))
    starts = starts[: len(starts) - size + 1]
    hashes = (sums[ends[size - 1 :]] - sums[starts]) * inverse[starts]
    return np.unique((hashes ^ (hashes >> np.uint64(29))) * _BASE)


def labels(hashes: np.ndarray) -> tuple[list[int], list[int]]:
    """Per tree, the hashed short and long prefix of the MinHash label."""
    small = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(TREES * LONG, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(small), 4096):
        np.minimum(least, ((small[at : at + 4096] ^ _FLIPS) * _FACTORS).min(axis=1), out=least)
    mixed = least.reshape(TREES, LONG).astype(np.uint64) * _MIX
    mixed ^= mixed >> np.uint64(31)
    prefix = np.cumsum(mixed, axis=1).view(np.int64)
    return prefix[:, SHORT - 1].tolist(), prefix[:, LONG - 1].tolist()


def _signed(batches):
    for batch in small_batches(batches):
        rows = []
        for text in batch.column("text").to_pylist():
            if len(found := shingles(text)):
                rows.append((len(found), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), *labels(found)))
            else:
                rows.append((0, None, None, None))
        kinds = [pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.list_(pa.int64())]
        columns = [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 4, kinds)]
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=["doc_id", "n_shingles", "same", "short", "long"])


def _candidates(texts: DataFrame) -> DataFrame:
    """Pairs (a, b), a > b: each text and the first one of its region, for every tree."""
    rows = texts.select("id", F.posexplode(F.arrays_zip("short", "long")).alias("tree", "at")).select("id", "tree", "at.short", "at.long")
    deep = rows.groupBy("tree", "short", "long").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    regions = deep.groupBy("tree", "short").agg(F.min("first").alias("region_first"), F.sum("n").alias("region_n")).where("region_n > 1")
    near = rows.join(regions, ["tree", "short"])
    calm = near.where(F.col("region_n") <= CROWDED).select(F.col("id").alias("a"), F.col("region_first").alias("b"))
    crowded = near.where(F.col("region_n") > CROWDED).select("id", "tree", "short", "long")
    crowded = crowded.join(deep.where("n > 1"), ["tree", "short", "long"]).select(F.col("id").alias("a"), F.col("first").alias("b"))
    return calm.union(crowded).where("a > b").distinct()


def components(pairs: DataFrame) -> DataFrame:
    """Connected components of the graph with edges (a, b), a > b: rows (id, root), root < id.

    Alternates two steps until nothing changes: every node's larger neighbours, then its
    smaller ones, are linked to the smallest node near it. Both only need minima per node, so
    a node with very many links is no burden to one task.
    """
    def to_least(edges: DataFrame) -> DataFrame:
        least = edges.groupBy("a").agg(F.min("b").alias("root"))
        return edges.join(least, "a")

    pairs, state = materialize(pairs.select("a", "b")), None
    while True:
        both = pairs.union(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = to_least(both).select("b", "a", F.least("a", "root").alias("root")).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        small = to_least(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("root").alias("b")).where("a > b").distinct()
        pairs = materialize(small)
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 40)), F.countDistinct("a")).first()
        if now == state and now[0] == now[2]:
            return pairs.select(F.col("a").alias("id"), F.col("b").alias("root"))
        state = now


def _linked(sets: list[np.ndarray], similarity: int) -> np.ndarray:
    """For every set the first one it is linked with, directly or through others."""
    root = np.arange(len(sets))
    sizes = np.array([len(s) for s in sets])
    starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))
    universe, at = np.unique(np.concatenate(sets), return_inverse=True)
    mark = np.zeros(len(universe), np.int32)
    for i in range(len(sets) - 1):
        own = at[starts[i] : starts[i] + sizes[i]]
        mark[own] = 1
        shared = np.add.reduceat(mark[at[starts[i + 1] :]], starts[i + 1 :] - starts[i + 1])
        mark[own] = 0
        near = np.flatnonzero(100 * shared >= similarity * (sizes[i] + sizes[i + 1 :] - shared)) + i + 1
        if len(near):
            roots = np.unique(np.append(root[near], root[i]))
            root[np.isin(root, roots)] = roots[0]
    return root


def _compare(similarity: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("id")
        ids = group["id"].to_numpy()
        root = ids[_linked([shingles(t) for t in group["text"]], similarity)]
        return pd.DataFrame({"a": ids, "b": root})[ids > root]

    return compare


def near_duplicate_groups(docs: DataFrame, similarity: int = 85) -> DataFrame:
    """Per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are linked if their sets of five-word shingles have a Jaccard similarity of at
    least ``similarity`` percent; component_id is the smallest doc_id reachable by links, and
    kept marks that document. Texts without words are linked with nothing. Repeated rows are
    returned each; rows with one id and different texts are linked by either text. A row with
    a null doc_id is linked with nothing: component_id is null, and it is kept.
    """
    signed = materialize(docs.select("doc_id", "text").mapInArrow(_signed, "doc_id bigint, n_shingles bigint, same binary, short array<bigint>, long array<bigint>"))
    usable = signed.where("doc_id is not null and same is not null")
    texts = materialize(usable.groupBy("same").agg(F.min("doc_id").alias("id"), F.any_value("short").alias("short"), F.any_value("long").alias("long")))
    clusters = components(_candidates(texts))
    clusters = materialize(clusters.union(clusters.select(F.col("root").alias("id"), "root").distinct()))
    sizes = clusters.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = clusters.join(sizes, "root").withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    members = members.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    members = members.select("id", "root", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    whole = docs.select(F.col("doc_id").alias("id"), "text").join(members.hint("shuffle_hash"), "id")
    links = whole.groupBy("root", "low", "high").applyInPandas(_compare(similarity), "a bigint, b bigint")
    groups = components(links)
    roots = texts.select("same", "id").join(groups, "id", "left").select("same", F.coalesce("root", "id").alias("component_id"))
    return (
        signed.select("doc_id", "n_shingles", "same").join(roots, "same", "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(docs: DataFrame, similarity: int = 85) -> DataFrame:
    """``docs`` with one document of each near-duplicate group; all columns stay as they are."""
    gone = near_duplicate_groups(docs, similarity).where(~F.col("kept")).select("doc_id").distinct()
    return docs.join(gone, docs["doc_id"].eqNullSafe(gone["doc_id"]), "left_anti")

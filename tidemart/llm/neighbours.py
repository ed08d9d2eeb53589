"""Approximate nearest neighbours by inner product, with a forest of hash prefixes.

Every tree gives each vector a long string of bits, one per random direction, and keeps the
vectors sorted by it. A query looks at the vectors that share the longest prefixes with it,
and ascends to shorter ones, in all trees at once, to find more candidates. How far it must
ascend depends on the data: a sample of vectors whose true neighbours are known says at which
prefix length the trees together hold the wanted share of them. All candidates are then
compared exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.session import materialize

TREES, BITS = 12, 24
#: Vectors whose true neighbours set the prefix length; they are picked by a hash of their id.
SAMPLE = 100
#: Share of the sample's true neighbours that the trees must hold together.
RECALL = 0.96
#: Vectors of one prefix that a task compares at once; larger ones are split.
BLOCK = 16_384


def directions(size: int) -> np.ndarray:
    """Random directions (trees x bits, size), orthogonal within a tree as far as they can be."""
    random = np.random.default_rng(7)
    blocks = []
    for _ in range(TREES):
        parts = [np.linalg.qr(random.standard_normal((size, size)))[0] for _ in range(-(-BITS // size))]
        blocks.append(np.concatenate(parts)[:BITS])
    return np.concatenate(blocks)


def codes(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """Each vector's bit string per tree, as a number (vectors, trees)."""
    bits = (vectors @ planes.T > 0).reshape(len(vectors), -1, BITS)
    return bits @ (1 << np.arange(BITS - 1, -1, -1, dtype=np.int64))


def _matrix(column: pd.Series) -> np.ndarray:
    return np.array(column.tolist(), np.float64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, ties to smaller ids, in that order."""
    if len(scores) > 4 * k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))[:k]]
    return np.lexsort((ids, -scores))[:k]


def _usable(vectors: DataFrame) -> DataFrame:
    """Distinct vectors that take part: first (smallest id), embedding."""
    whole = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    return rows.where(F.col("vec_id").isNotNull() & whole & F.exists("vector", lambda x: x != 0))


def _prefix_length(points: DataFrame, planes: np.ndarray, k: int) -> int:
    """The longest prefix at which the trees hold ``RECALL`` of a sample's true neighbours."""
    sample = points.orderBy(F.xxhash64("first")).limit(SAMPLE).toPandas()
    asked, own = _matrix(sample["vector"]), sample["first"].to_numpy()

    def nearest(frames):
        for frame in frames:
            found, ids = _matrix(frame["vector"]), frame["first"].to_numpy()
            scores = asked @ found.T
            for i in range(len(own)):
                best = _best(np.where(ids == own[i], -np.inf, scores[i]), ids, k)
                yield pd.DataFrame({"query": i, "id": ids[best], "score": scores[i][best], "code": list(codes(found[best], planes))})

    best = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    true = points.mapInPandas(nearest, "query int, id bigint, score double, code array<bigint>")
    true = true.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).toPandas()
    same = np.stack(true["code"].to_numpy()) ^ codes(asked, planes)[true["query"].to_numpy()]
    for length in range(BITS, 0, -1):
        if ((same >> (BITS - length)) == 0).any(axis=1).mean() >= RECALL:
            return length
    return 0


def nearest_neighbours(vectors: DataFrame, is_query, k: int = 20) -> DataFrame:
    """The ``k`` nearest other rows found for each row of ``vectors`` that ``is_query`` selects.

    ``vectors`` has vec_id and embedding. Rows: query_id, rank (from 1), vec_id, score; the score
    is the inner product in double precision, and ties go to the smaller vec_id. Null, zero and
    non-finite vectors, and null ids, take no part. Equal vectors are searched once: of each, the
    ``k`` + 1 smallest ids suffice for any answer. Vectors of another length than the most
    common one take no part either.
    """
    usable = _usable(vectors)
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").head(1)
    if not sizes:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score")).limit(0)
    usable = materialize(usable.where(F.size("vector") == sizes[0]["n"]).withColumn("same", F.xxhash64("vector")))
    few = usable.withColumn("at", F.row_number().over(Window.partitionBy("same", "vector").orderBy("vec_id"))).where(F.col("at") <= k + 1)
    points = materialize(few.groupBy("same", "vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")).withColumn("first", F.col("ids")[0]))
    planes = directions(sizes[0]["n"])
    length = _prefix_length(points, planes, k)
    trees = TREES if length else 1
    blocks = math.ceil(points.count() / 2**length / BLOCK)

    def hashed(frames):
        for frame in frames:
            if len(frame):
                prefix = codes(_matrix(frame["vector"]), planes)[:, :trees] >> (BITS - length)
                yield frame.assign(prefix=list(prefix))

    asked = usable.where(is_query).select("same", "vector", "vec_id")
    asked_points = points.join(asked.select("same", "vector").distinct(), ["same", "vector"], "left_semi")
    place = ["tree", "prefix", "block"]
    schema = "first bigint, vector array<double>, prefix array<bigint>"
    spread = lambda df, block: df.select("first", "vector").mapInPandas(hashed, schema).select("first", "vector", F.posexplode("prefix").alias("tree", "prefix"), block.alias("block"))
    index = spread(points, F.pmod(F.xxhash64("first"), F.lit(blocks)).cast("int"))
    queries = spread(asked_points, F.lit(0)).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))

    def compare(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("first")
        found, ids, out = _matrix(rows["vector"]), rows["first"].to_numpy(), []
        for at in range(0, len(queries) if len(rows) else 0, 256):
            part = queries.iloc[at : at + 256]
            for query, scores in zip(part["first"], _matrix(part["vector"]) @ found.T):
                best = _best(scores, ids, k + 1)
                out.append((query, ids[best], scores[best]))
        return pd.DataFrame(out, columns=["query", "found", "scores"])

    def merge(lists: pd.DataFrame) -> pd.DataFrame:
        ids, at = np.unique(np.concatenate(lists["found"].tolist()), return_index=True)
        scores = np.concatenate(lists["scores"].tolist())[at]
        best = _best(scores, ids, k + 1)
        return pd.DataFrame({"query": lists["query"].iloc[0], "found": ids[best]})

    lists = queries.groupBy(place).cogroup(index.groupBy(place)).applyInPandas(compare, "query bigint, found array<bigint>, scores array<double>")
    pairs = lists.groupBy("query").applyInPandas(merge, "query bigint, found bigint")
    return _ranked(pairs, points, asked, k)


def _ranked(pairs: DataFrame, points: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """From pairs of distinct vectors to ranked rows, scored on the original vectors."""
    sides = points.select(F.col("first").alias("found"), F.col("vector").alias("other"), "ids")
    own = points.select("same", "vector", F.col("first").alias("query"))
    products = F.zip_with("vector", "other", lambda a, b: a * b)
    scored = pairs.join(sides, "found").join(own, "query").select("query", "ids", F.aggregate(products, F.lit(0.0), lambda total, x: total + x).alias("score"))
    near = scored.groupBy("query").agg(F.collect_list(F.struct("score", "ids")).alias("near"))
    rows = asked.join(own, ["same", "vector"]).select("vec_id", "query").join(near, "query")
    each = F.flatten(F.transform("near", lambda n: F.transform(n["ids"], lambda i: F.struct((-n["score"]).alias("minus"), i.alias("id")))))
    others = F.slice(F.array_sort(F.filter(each, lambda x: x["id"] != F.col("vec_id"))), 1, k)
    found = rows.select(F.col("vec_id").alias("query_id"), F.posexplode(others).alias("rank", "x"))
    return found.select("query_id", (F.col("rank") + 1).alias("rank"), F.col("x.id").alias("vec_id"), (-F.col("x.minus")).alias("score"))

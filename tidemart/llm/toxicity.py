"""Scoring texts for toxicity with gradient-boosted trees over a few dense features.

The features are rates per word or character: words of an insult lexicon, such words near a
second-person pronoun, capitals, punctuation, and words written to get past filters. The
lexicon is a short general list and the words and word beginnings that the labelled texts
show to be typical of toxic ones, in any language. Isotonic regression on texts the trees
were not fitted to turns their output into calibrated scores.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.tokens import small_batches
from tidemart.session import materialize

#: Insults that count without any training.
INSULTS = frozenset(
    "asshole bastard bitch clown crap cretin disgusting dumb filth freak fool garbage idiot imbecile jerk loser lunatic moron "
    "pathetic pig retard scum scumbag shit shut slut stupid trash ugly vermin whore worthless".split()
)
SECOND_PERSON = frozenset("you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos usted ustedes tú ti vosotros".split())
#: Lengths of word beginnings that the learned lexicon may hold, beside whole words.
STEMS = (4, 5, 6)
#: Labelled texts that are used for training at most; they are picked by a hash of their id.
TRAINING_ROWS = 20_000
#: Words on either side of an insult in which a pronoun counts as near.
NEAR = 5
FEATURES = ["learned", "listed", "hits", "second_person", "capitals", "exclamations", "punctuation", "obfuscated", "length"]

_UPPER, _MARKS = bytes(range(65, 91)), b".,;:!?*#$%&@'\"()-"
_EDGE = ".,;:!?\"'()[]{}*_-#$%&"
_HIDDEN = re.compile(r"[^\W\d_]+[\d@$*!+|_.-]+[^\W\d_]+|(.)\1\1")


def terms(word: str) -> set[str]:
    """A word and its beginnings, as the lexicon holds them."""
    return {word} | {f"{word[:n]}~" for n in STEMS if len(word) > n}


class Features:
    """Dense features of a text, given a learned lexicon."""

    def __init__(self, lexicon: set[str]):
        self.lexicon = lexicon
        self.seen: dict[str, int] = {}

    def _kind(self, raw: str) -> int:
        """1 learned, 2 listed, 4 second person, 8 obfuscated, added up."""
        word = raw.strip(_EDGE)
        kind = (not self.lexicon.isdisjoint(terms(word))) + 2 * (word in INSULTS) + 4 * (word in SECOND_PERSON) + 8 * bool(_HIDDEN.search(word))
        if len(self.seen) > 500_000:
            self.seen.clear()
        self.seen[raw] = kind
        return kind

    def __call__(self, text: str | None) -> list[float]:
        text = text or ""
        data, get, kind = text.encode(), self.seen.get, self._kind
        kinds = [k if (k := get(w)) is not None else kind(w) for w in text.lower().split()]
        marked = [i for i, k in enumerate(kinds) if k] if any(kinds) else []
        insults = [i for i in marked if kinds[i] & 3]
        near = sum(any(k & 4 for k in kinds[max(0, i - NEAR) : i + NEAR + 1]) for i in insults)
        words, size = max(1, len(kinds)), max(1, len(data))
        return [
            sum(kinds[i] & 1 for i in insults) / words,
            sum(kinds[i] & 2 for i in insults) / 2 / words,
            math.log1p(len(insults)),
            near / words,
            (size - len(data.translate(None, _UPPER))) / size,
            data.count(b"!") / size,
            (size - len(data.translate(None, _MARKS))) / size,
            sum(kinds[i] & 8 for i in marked) / 8 / words,
            math.log1p(len(kinds)),
        ]


def _count_terms(batches):
    """Texts of either label that hold a term, summed per task."""
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist()):
            found = {w.strip(_EDGE) for w in text.lower().split()}
            counts[label].update(set().union(*map(terms, found)))
    names = [t for t in counts[1] if counts[1][t] > 0]
    names += [t for t in counts[0] if t not in counts[1]]
    for at in range(0, len(names), 50_000):
        part = names[at : at + 50_000]
        columns = [pa.array(part), pa.array([counts[1][t] for t in part], pa.int64()), pa.array([counts[0][t] for t in part], pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=["term", "toxic", "clean"])


def learn_lexicon(labelled: DataFrame) -> set[str]:
    """Terms of ``labelled`` (text, label) that are typical of toxic texts beyond chance."""
    total = labelled.agg(F.sum("label"), F.sum(1 - F.col("label"))).first()
    share = total[0] / (total[0] + total[1])
    counts = labelled.select("text", "label").mapInArrow(_count_terms, "term string, toxic bigint, clean bigint")
    counts = counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    # Twice the log-likelihood ratio of the term's share of toxic texts against the share of all.
    n, rate = F.col("toxic") + F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    gain = 2 * (F.col("toxic") * F.log(rate / share) + F.when(F.col("clean") > 0, F.col("clean") * F.log((1 - rate) / (1 - share))).otherwise(0))
    typical = counts.where((F.col("toxic") >= 3) & (rate >= 0.9)).select("term", gain.alias("gain"), n.alias("n")).where("gain > 12")
    return {r["term"] for r in typical.orderBy(F.desc("gain"), "term").limit(20_000).collect()}


def _with_features(docs: DataFrame, lexicon: set[str], keep: list[str]) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(lexicon)
    kinds = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in keep)

    def features(batches):
        of = Features(shared.value)
        for batch in small_batches(batches):
            values = pa.array([of(text) for text in batch.column("text").to_pylist()], pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), values], names=[*keep, "dense"])

    return docs.select("text", *keep).mapInArrow(features, f"{kinds}, dense array<double>").withColumn("features", array_to_vector("dense"))


class ToxicityModel:
    """A fitted scorer; ``score`` adds nothing to a table but gives doc_id and score."""

    def __init__(self, lexicon, trees, calibration, constant: float = 0.0):
        self.lexicon, self.trees, self.calibration, self.constant = lexicon, trees, calibration, constant

    def score(self, docs: DataFrame) -> DataFrame:
        """doc_id and score (0 to 1) for every row of ``docs`` (doc_id, text); null counts as empty."""
        if self.trees is None:
            return docs.select("doc_id", F.lit(self.constant).alias("score"))
        raw = _margin(self.trees.transform(_with_features(docs, self.lexicon, ["doc_id"])))
        # A hundredth of the score is the trees' own probability: it orders texts within a step.
        calibrated = 0.99 * F.col("calibrated") + 0.01 * vector_to_array("probability")[1]
        return self.calibration.transform(raw).select("doc_id", F.greatest(F.lit(0.0), F.least(F.lit(1.0), calibrated)).alias("score"))


def _margin(predicted: DataFrame) -> DataFrame:
    return predicted.withColumn("margin", vector_to_array("rawPrediction")[1])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Fit a model to ``labels`` (doc_id, toxic 0 or 1) of ``docs`` (doc_id, text).

    At most about ``rows`` labelled texts are used, picked by a hash of their id. Null labels,
    ids and texts are left out. Without labels, or with one label only, every text gets that
    label's constant score.
    """
    usable = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("label"))
    share = rows / max(rows, usable.count())
    picked = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < share * (1 << 20))
    texts = docs.select(F.col("doc_id").alias("id"), "text").where("text is not null")
    labelled = materialize(texts.join(F.broadcast(picked), F.col("id") == F.col("doc_id")).select("doc_id", "text", "label").coalesce(16))
    found = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    if len(found) < 2:
        return ToxicityModel(set(), None, None, float(max(found, default=0)))
    lexicon = learn_lexicon(labelled)
    fold = F.pmod(F.xxhash64(F.lit(1), "doc_id"), F.lit(4))
    data = materialize(_with_features(labelled, lexicon, ["doc_id", "label"]).select("label", "features", fold.alias("fold")).coalesce(2))
    trees = GBTClassifier(labelCol="label", maxIter=10, maxDepth=3, stepSize=0.3, seed=1).fit(data.where("fold > 0"))
    held = _margin(trees.transform(data.where("fold = 0")))
    if held.select("label").distinct().count() < 2:
        held = _margin(trees.transform(data))
    calibration = IsotonicRegression(labelCol="label", featuresCol="margin", predictionCol="calibrated").fit(held.select(F.col("label").cast("double").alias("label"), "margin"))
    return ToxicityModel(lexicon, trees, calibration)

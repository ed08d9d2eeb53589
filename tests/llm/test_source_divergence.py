"""The source audit against a plain recount, on small made-up texts and on sample documents."""

import os
import re
from collections import Counter, defaultdict

import pytest

from tidemart.llm import source_divergence
from tidemart.llm.source_divergence import divergence

LOWER = str.maketrans(source_divergence.UPPER, source_divergence.LOWER)


def recount(rows, min_docs, top=50):
    """The same result with dictionaries, for rows (text, lang, source)."""
    rows = [tuple(v or "" for v in r) for r in rows]
    found = [(re.findall(source_divergence.TERM, text.translate(LOWER)), lang, source) for text, lang, source in rows]
    result = set()
    for lang in {r[1] for r in rows}:
        docs = Counter(t for terms, at, _ in found if at == lang for t in set(terms))
        kept = {t for t, n in docs.items() if n >= min_docs}
        counts = defaultdict(Counter, {source: Counter() for _, at, source in rows if at == lang})
        for terms, at, source in found:
            if at == lang:
                counts[source].update(t for t in terms if t in kept)

        def shares(n):
            return {t: 1 + 1_000_000_000 * (n[t] + 5) // (sum(n.values()) + 5 * len(kept)) for t in kept}

        q, p = shares(sum(counts.values(), Counter())), {s: shares(n) for s, n in counts.items()}
        for s in counts:
            pairs = [(-sum(abs(p[s][t] - p[r][t]) for t in kept), r) for r in counts if r != s]
            terms = [(q[t] - p[s][t], t) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items in (("pair", sorted(pairs, key=lambda x: (x[0], x[1].encode()))), ("term", sorted(terms, key=lambda x: (x[0], x[1].encode()))[:top])):
                result |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return result


def audited(spark, rows, **kw):
    found = [tuple(r) for r in divergence(spark.createDataFrame(rows, "text string, lang string, source string, n long"), **kw).select("lang", "source", "part", "item", "value", "rank").collect()]
    assert len(found) == len(set(found))
    return set(found)


def test_odd_rows(spark, monkeypatch):
    """Terms spread over several chunks, white space beyond ASCII, nulls, repeats and a group without terms."""
    monkeypatch.setattr(source_divergence, "CELLS", 3)
    texts = ["The cat's The-the", "the. (cat) dog", "Ünter the ünter", None, "", "12 34", "cat, cat, cat", "the cat's The-the", "dog\x1cthe\tdog"]
    rows = [(t, lang, source, 1) for i, t in enumerate(texts) for lang, source in (("en", f"s{i % 3}"), (None, "a"), ("xx", "only12" if t == "12 34" else "b"))]
    for least in (1, 2, 3, 99):
        assert audited(spark, rows, min_docs=least) == recount([r[:3] for r in rows], least)
    assert audited(spark, [], min_docs=1) == set()


def test_sample_documents(spark, small):
    docs = spark.read.parquet(os.path.join(small, "documents.parquet")).repartition(3)
    rows = [tuple(r) for r in docs.select("text", "lang", "source").collect()]
    found = {tuple(r) for r in divergence(docs, min_docs=5).select("lang", "source", "part", "item", "value", "rank").collect()}
    assert found == recount(rows, 5)


@pytest.mark.parametrize("block", [1, 50])
def test_blocks_do_not_change_counts(spark, monkeypatch, block):
    rows = [("a b a", "en", "s"), ("a, b", "en", "t"), ("c a! a?", "en", "s")]
    source = spark.createDataFrame(rows, "text string, lang string, source string")
    batches = source.selectExpr("cast(text as binary) text", "lang", "source").toArrow().to_batches()
    monkeypatch.setattr(source_divergence, "BLOCK", block)
    monkeypatch.setattr(source_divergence.TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda self: 7})())
    counts = Counter()
    for batch in source_divergence._factored(batches):
        for row in batch.to_pylist():
            counts.update({(s, row["chunk"]): n for s, n in zip(row["sources"], row["times"])})
    assert counts == Counter({("s", "a"): 2, ("s", "b"): 1, ("t", "a,"): 1, ("t", "b"): 1, ("s", "c"): 1, ("s", "a!"): 1, ("s", "a?"): 1})

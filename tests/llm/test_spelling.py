"""Spelling variants against a plain search over all pairs of words; all words are made up."""

import random
import re
from collections import Counter

import pytest

from tidemart.llm import spelling

LETTERS = r"[A-Za-zÀ-ÿ]+"


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def search(texts, min_length, min_count):
    """The same result with every word compared to every other."""
    lower = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w for t in texts for w in re.findall(LETTERS, (t or "").translate(lower)))
    n = {w: c for w, c in counts.items() if c >= min_count and len(w) >= min_length}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(vs, key=lambda v: (-n[v], v.encode())) for w, vs in near.items() if vs}
    form = {w: v for w, v in form.items() if n[v] >= 2 * n[w]}

    def root(w):
        return root(form[w]) if w in form else w

    return {(w, form.get(w), root(w), n[w], len(near[w]), n.get(form.get(w))) for w in n}


def found(spark, texts, **kw):
    rows = [tuple(r) for r in spelling.variants(spark.createDataFrame([(t, 1) for t in texts], "text string, n int"), **kw).collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.mark.parametrize("partition", [5, 200_000])
def test_random_words(spark, monkeypatch, partition):
    monkeypatch.setattr(spelling, "PARTITION", partition)
    pick = random.Random(partition)
    words = ["".join(pick.choice("abé") for _ in range(pick.randint(1, 8))) for _ in range(150)]
    texts = [" ".join(pick.choices(words, [1 / (i + 1) for i in range(150)], k=400)) for _ in range(4)]
    assert found(spark, texts, min_length=2, min_count=1) == search(texts, 2, 1)


def test_odd_rows(spark):
    long = "z" * 5000
    texts = [None, "", "Naïve naïve naive, NAIVE naives' naïve naïve", "naïve×naïve ābcdef 12345", f"{long} {long[1:]} {long[1:]}", "ÀBCDE àbcde Àbcde", "ÀBCDE àbcde Àbcde"]
    assert found(spark, texts, min_count=1) == search(texts, 5, 1)
    assert found(spark, [None, ""]) == set()
    assert found(spark, []) == set()


def test_chains_lead_to_the_last_form(spark):
    counts = {"aaaaa": 1, "aaaab": 2, "aaabb": 4, "aabbb": 8, "abbbb": 16, "bbbbb": 32}
    rows = found(spark, [f"{w} " * n for w, n in counts.items()], min_count=1)
    assert {r[0]: r[2] for r in rows} == dict.fromkeys(counts, "bbbbb")

"""Grouping spelling variants of a corpus's words by composing finite-state machines.

The vocabulary is held by a minimised acceptor. Composed with a transducer that makes exactly
one edit, and with the acceptor again, it accepts the pairs of words one edit apart. Such a
pair agrees in its first or in its last half, so the work is dealt out by halves of words,
read forwards and backwards: each half is an initial state, and every partition enumerates the
accepted pairs of its own initial states.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import materialize

#: Letters of words: A-Z, a-z and U+00C0 to U+00FF, as Latin-1 bytes; A-Z become lower case, all else separates words.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Words a task counts before it hands its counts on (some 100 MB).
COUNTED = 1_000_000
#: Words, in all their roles, that one partition enumerates, about.
PARTITION = 200_000

_Pairs = tuple[np.ndarray, np.ndarray]


def _counted(batches):
    counts: Counter = Counter()

    def written():
        words = list(counts)
        for at in range(0, len(words), 100_000):
            part = words[at : at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array([w.decode("latin-1") for w in part]), pa.array([counts[w] for w in part], pa.int64())], names=["word", "n"])

    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update((text or "").encode("latin-1", "replace").translate(LETTERS).split())
            if len(counts) > COUNTED:
                yield from written()
                counts.clear()
    yield from written()


def vocabulary(docs: DataFrame, min_length: int = 5, min_count: int = 3) -> DataFrame:
    """Words of ``docs`` (text) with at least so many letters and occurrences: word, n."""
    counts = docs.select("text").mapInArrow(_counted, "word string, n bigint").where(F.length("word") >= min_length)
    return counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


class Acceptor:
    """The minimised acceptor of sorted, distinct words, with one initial state per beginning of ``start`` letters.

    A zero byte ends each word. Every transition knows how many words its state accepts before
    those behind it, so that the way through the machine adds up to a word's place in the list.
    """

    def __init__(self, words: np.ndarray, start: int):
        letters = words.view(np.uint8).reshape(len(words), -1)
        new = np.append(-1, (letters[1:] != letters[:-1]).argmax(axis=1))  # the first letter that differs from the word before
        edges, language, below = [], np.zeros(len(words), np.uint64), np.arange(len(words))
        for depth in range(letters.shape[1] - 1, start - 1, -1):
            at = np.flatnonzero(new < depth)  # the first word with each beginning of this length
            symbol, parent = letters[below, depth], np.searchsorted(at, below, "right") - 1
            # States that accept the same endings are one state; it goes by a hash of these endings.
            mixed = (language + symbol.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            mixed ^= mixed >> np.uint64(32)
            states = np.add.reduceat(mixed, np.searchsorted(below, at))
            real = letters[at, depth - 1] > 0 if depth else np.ones(len(at), bool)
            inner = real[parent]
            edges.append((states[parent][inner], symbol[inner], language[inner], (below - at[parent])[inner]))
            language, below = np.where(real, states, np.uint64(0)), at
        source, symbol, target, skipped = map(np.concatenate, zip(*edges))
        names, numbers = np.unique(np.concatenate((source, target, language)), return_inverse=True)
        source, target, self.initial = np.split(numbers, [len(source), 2 * len(source)])
        self.first_words = below
        self.keys, once = np.unique(source * 256 + symbol, return_index=True)
        self.symbol, self.target, self.skipped = symbol[once], target[once], skipped[once]
        self.begin = np.searchsorted(self.keys, np.arange(len(names) + 1) * 256)

    def leaving(self, states: np.ndarray) -> _Pairs:
        """All transitions that leave ``states``: positions in ``states``, and transitions."""
        return _ranges(self.begin[states], self.begin[states + 1])

    def same(self, one: _Pairs, other: _Pairs, unlike: np.ndarray | None = None) -> Iterator[_Pairs]:
        """Words that end alike from pairs of (states, words so far) on; the next letter differs from ``unlike``."""
        (p, i), (q, j) = one, other
        while len(p):
            at, edge = self.leaving(p)
            wanted = q[at] * 256 + self.symbol[edge]
            match = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            both = self.keys[match] == wanted
            if unlike is not None:
                both, unlike = both & (self.symbol[edge] != unlike[at]), None
            at, edge, match = at[both], edge[both], match[both]
            i, j, ends = i[at] + self.skipped[edge], j[at] + self.skipped[match], self.symbol[edge] == 0
            yield i[ends], j[ends]
            p, q, i, j = self.target[edge][~ends], self.target[match][~ends], i[~ends], j[~ends]

    def one_edit_apart(self) -> _Pairs:
        """Places of all pairs of words that one replaced or deleted letter behind their initial state tells apart."""
        found, state, word = [], self.initial, self.first_words
        while len(state):
            at, edge = self.leaving(state)
            letter = self.symbol[edge] > 0
            at, edge = at[letter], edge[letter]
            target, reached = self.target[edge], word[at] + self.skipped[edge]
            x, y = _ranges(np.arange(len(at)) + 1, np.searchsorted(at, at, "right"))  # two letters in one place
            found += self.same((target[x], reached[x]), (target[y], reached[y]))
            # A letter too much. Of several equal ones it is the last, so that each pair is found once.
            found += self.same((target, reached), (state[at], word[at]), self.symbol[edge])
            state, word = target, reached
        pairs = np.concatenate([np.stack(pair) for pair in found], axis=1) if found else np.empty((2, 0), np.int64)
        return pairs[0], pairs[1]


def _ranges(begin: np.ndarray, end: np.ndarray) -> _Pairs:
    """The numbers of all ranges, one after the other, and for each number the range it is from: (range, number)."""
    size = end - begin
    owner = np.repeat(np.arange(len(begin)), size)
    return owner, np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + begin[owner]


def _near(group: pd.DataFrame) -> pd.DataFrame:
    parts = []
    for (length, forwards), rows in group.groupby(["length", "forwards"]):
        words = np.array([w.encode("latin-1") for w in rows["word"]], f"S{length + 2}")
        read = words if forwards else np.array([w[::-1] for w in words.tolist()], words.dtype)
        order, half = np.argsort(read), length // 2
        i, j = Acceptor(read[order], half if forwards else length - half).one_edit_apart()
        i, j = order[i], order[j]
        size = np.char.str_len(words)
        keep = np.minimum(size[i], size[j]) == length  # two longer words meet under their own length
        if not forwards:
            beginning = words.astype(f"S{max(1, half)}")
            keep &= (beginning[i] != beginning[j]) & (half > 0)  # else they meet forwards, too
        i, j = np.concatenate((i[keep], j[keep])), np.concatenate((j[keep], i[keep]))
        word, n = rows["word"].to_numpy(), rows["n"].to_numpy()
        parts.append(pd.DataFrame({"word": word[i], "n": n[i], "near": word[j], "near_n": n[j]}))
    return pd.concat(parts)


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of ``words`` (word, n; each word once) that differ by one inserted, deleted or replaced letter.

    Rows: word, n, near, near_n; each pair comes both ways.
    """
    size = F.length("word")
    roles = words.select("word", "n", F.explode(F.array(size, size - 1)).alias("length")).where("length > 0")
    roles = roles.select("*", F.explode(F.array(F.lit(True), F.lit(False))).alias("forwards"))
    half = F.floor(F.col("length") / 2).cast("int")
    half = F.when(F.col("forwards"), F.left("word", half)).otherwise(F.right("word", F.col("length") - half))
    partitions = max(1, words.count() * 4 // PARTITION)
    dealt = roles.withColumn("part", F.pmod(F.xxhash64("length", "forwards", half), F.lit(partitions)))
    return dealt.groupBy("part").applyInPandas(_near, "word string, n bigint, near string, near_n bigint")


def _roots(forms: DataFrame) -> DataFrame:
    """The last form that each word of ``forms`` (word, form) leads to: word, root.

    Every step doubles how far a word looks ahead. A form is at least twice as frequent as its
    word, so chains are short and without circles.
    """
    reached = materialize(forms.select("word", F.col("form").alias("root")))
    while True:
        further = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = materialize(reached.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return reached


def variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Each word of ``docs`` (text) with the spelling it is a variant of.

    Rows: word, form, root, n, n_near, form_n. form is the most frequent word one edit away (of
    equals the first in code-point order) if it is at least ``times`` (2 or more) as frequent, else null; root
    is where forms lead to in the end, the word itself without a form. n and form_n are
    occurrences, n_near is the number of words one edit away. Words have at least ``min_length``
    letters and ``min_count`` occurrences. Null and empty texts have no words, repeated rows
    count each, and an empty table gives no rows.
    """
    words = materialize(vocabulary(docs, min_length, min_count))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = words.join(near, "word", "left").select("word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"), F.col("best.near").alias("form"), (-F.col("best.less")).alias("form_n"))
    often = F.col("form_n") >= times * F.col("n")
    found = materialize(found.withColumns({"form": F.when(often, F.col("form")), "form_n": F.when(often, F.col("form_n"))}))
    roots = _roots(found.where("form is not null"))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

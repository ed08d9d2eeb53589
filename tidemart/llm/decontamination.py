"""Finding and removing benchmark passages in training documents.

The benchmark's word windows (runs of ``window`` words) go to every task as a hash set; each
document's words are scanned once, and a window counts only if all its words are equal, so
there are no false hits. Words are runs of letters, digits and non-ASCII characters, with
A-Z in lower case.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters of benchmark text that one hash set may hold; a larger benchmark is scanned in parts.
PART_CHARS = 50_000_000

_TO_WORDS = bytes(
    c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


def words(text: str | None) -> list[bytes]:
    """The normalised words of ``text``; none for null."""
    return (text or "").encode().translate(_TO_WORDS).split()


class Windows:
    """The windows of benchmark items, as number sequences over the benchmark's own words."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        self.numbers: dict[bytes, int] = {}
        self.sizes: dict[int, dict[bytes, list[str]]] = defaultdict(lambda: defaultdict(list))
        for item, text in items:
            ids = np.array([self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)], np.int32)
            size = min(window, len(ids))
            for i in range(len(ids) - size + 1 if size else 0):
                self.sizes[size][ids[i : i + size].tobytes()].append(item)
        self.sizes = {size: dict(found) for size, found in self.sizes.items()}

    def scan(self, text: str | None) -> tuple[int, np.ndarray, set[str]]:
        """Number of words, which words are hit, and the items whose windows occur."""
        ids = np.array(list(map(self.numbers.get, found := words(text), repeat(0))), np.int32)
        hit, items = np.zeros(len(found), bool), set()
        sums = np.concatenate(([0], np.cumsum(ids > 0)))
        for size, windows in self.sizes.items():
            for i in np.flatnonzero(sums[size:] - sums[:-size] == size).tolist():
                if (matched := windows.get(ids[i : i + size].tobytes())) is not None:
                    hit[i : i + size] = True
                    items.update(matched)
        return len(found), hit, items


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_hit and items (ids as text, sorted).

    ``docs`` has doc_id and text, ``benchmark`` item_id and text; other columns are ignored.
    Null or empty texts have no words and no hits; an item with fewer words than ``window``
    is one window; an item without an id counts for hits but is not named; repeated rows are
    scanned and returned each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = chars // PART_CHARS + 1
    kind = docs.schema["doc_id"].dataType.simpleString()
    found = docs.select("doc_id", "text", F.lit(None).cast("binary").alias("hit"), F.array().cast("array<string>").alias("items"))
    for part in range(parts):
        rows = items.where(F.pmod(F.xxhash64("item_id"), F.lit(parts)) == part).collect()
        shared = spark.sparkContext.broadcast(Windows([tuple(r) for r in rows], window))
        last = part == parts - 1
        state = "n_words bigint, n_hit bigint" if last else "text string, hit binary"
        found = found.mapInArrow(_scanner(shared, last), f"doc_id {kind}, {state}, items array<string>")
    return found


def _scanner(shared, last: bool):
    """Adds one part's hits to each row; the last part's rows hold the numbers of words."""

    def scan(batches):
        windows = shared.value
        for batch in batches:
            columns = batch.to_pydict()
            n_words, hits, items = [], [], []
            for text, before, known in zip(columns["text"], columns["hit"], columns["items"]):
                n, hit, found = windows.scan(text)
                if before:
                    hit |= np.frombuffer(before, bool)
                n_words.append(n)
                hits.append(int(hit.sum()) if last else hit.tobytes())
                items.append(sorted(found.union(known) - {None}))
            if last:
                state = {"n_words": pa.array(n_words, pa.int64()), "n_hit": pa.array(hits, pa.int64())}
            else:
                state = {"text": batch.column("text"), "hit": pa.array(hits, pa.binary())}
            columns = {"doc_id": batch.column("doc_id"), **state, "items": pa.array(items, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_pydict(columns)

    return scan


def contaminated(n_hit: str = "n_hit", n_words: str = "n_words"):
    """Whether at least a twentieth of a document's words, and at least one, are hit."""
    return (F.col(n_hit) > 0) & (F.col(n_hit) * 20 >= F.col(n_words))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """``docs`` without contaminated documents; all columns and other rows stay as they are.

    Rows are judged by id and text together, so rows without an id are told apart by their texts.
    """
    texts = docs.select(F.xxhash64("doc_id", "text").alias("doc_id"), "text")
    hits = benchmark_hits(texts, benchmark, window).where(contaminated()).select(F.col("doc_id").alias("key")).distinct()
    return docs.join(hits, F.xxhash64(docs["doc_id"], docs["text"]) == hits["key"], "left_anti")

"""Packing tokenised documents into as few fixed-length training sequences as possible.

Best-fit in bulk: documents and the gaps left in sequences are ordered by size; in each
round all documents of the next length, longest first, go to the smallest gaps that hold
them, rank by rank, and the gaps shrink. Documents of one length are interchangeable, so a
round matches runs of ranks, not rows: the matching works on counts per length (at most
``length`` of them, however large the corpus), while tokenising, ranking and placing the
documents run on the cluster.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.tokens import encoder, share_vocabulary, small_batches
from tidemart.session import materialize


def match_runs(counts: dict[int, int], length: int) -> list[tuple[int, int, int, int]]:
    """Best-fit matching of documents, given as counts by size, to sequences of ``length``.

    Returns runs (size, first rank, first sequence, offset): from its first rank to the next
    run's, the documents of that size take consecutive sequences at that offset.
    """
    gaps: dict[int, list[tuple[int, int]]] = defaultdict(list)  # room: (first sequence, sequences)
    rooms: list[int] = []
    runs, opened = [], 0
    for size in sorted(counts, reverse=True):
        rank, left = 0, counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at == len(rooms):  # no gap holds this size: open what the rest of it needs
                fresh = -(-left // (length // size))
                room, first, free = length, opened, fresh
                opened += fresh
            else:
                room = rooms[at]
                first, free = gaps[room].pop()
                if not gaps[room]:
                    rooms.pop(at)
            taken = min(left, free)
            runs.append((size, rank, first, length - room))
            for rest, start, n in ((room - size, first, taken), (room, first + taken, free - taken)):
                if n and rest:
                    if not gaps[rest]:
                        insort(rooms, rest)
                    gaps[rest].append((start, n))
            rank, left = rank + taken, left - taken
    return runs


def pack(docs: DataFrame, vocabulary: str | None = None, length: int = 4096, end_id: int = 1, keep_ids: bool = False) -> DataFrame:
    """Pack ``docs`` (doc_id, text) into sequences of at most ``length`` tokens.

    Per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset, and with
    ``keep_ids`` the ids themselves (little-endian, four bytes each). A document is its text's
    ids and ``end_id``; null and empty texts are that id alone. Only documents longer than a
    sequence are cut. Repeated rows are packed each. An empty table gives no rows.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)
    kind = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {kind}, piece int, start bigint, length bigint, ids_crc32 bigint" + ", ids binary" * keep_ids
    pieces = materialize(docs.select("doc_id", "text").mapInArrow(_cutter(shared, length, end_id, keep_ids), f"{columns}, task int, nth bigint"))
    per_task = pieces.groupBy("length", "task").count()
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    ranks = per_task.select("length", "task", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    runs = docs.sparkSession.sparkContext.broadcast(np.array(match_runs(counts, length), np.int64).reshape(-1, 4))
    ranked = pieces.join(ranks, ["length", "task"]).selectExpr(*[c.split()[0] for c in columns.split(", ")], "before + nth as rank")
    return ranked.mapInArrow(_placer(runs), f"{columns}, sequence_id bigint, offset bigint")


def _cutter(shared, length: int, end_id: int, keep_ids: bool):
    def cut(batches):
        encode, task = encoder(shared, 4).encode, TaskContext.get().partitionId()
        end, seen = int(end_id).to_bytes(4, "little"), Counter()
        for batch in small_batches(batches):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = encode(text) + end
                for piece, at in enumerate(range(0, len(ids), 4 * length)):
                    part = ids[at : at + 4 * length]
                    size = len(part) // 4
                    rows.append((doc, piece, at // 4, size, zlib.crc32(part), *[part] * keep_ids, task, seen[size]))
                    seen[size] += 1
            kinds = [batch.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.binary()] * keep_ids, pa.int32(), pa.int64()]
            names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids, "task", "nth"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * len(kinds), kinds)], names=names)

    return cut


def _placer(shared):
    """Finds the run that holds a piece's rank within its length."""

    def place(batches):
        size, first_rank, first_sequence, offset = shared.value.T
        order = np.lexsort((first_rank, size))
        keys = (size * (1 << 48) + first_rank)[order]
        for batch in batches:
            rank = batch.column("rank").to_numpy(zero_copy_only=False)
            run = order[np.searchsorted(keys, batch.column("length").to_numpy(zero_copy_only=False) * (1 << 48) + rank, "right") - 1]
            placed = [pa.array(first_sequence[run] + rank - first_rank[run]), pa.array(offset[run])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *placed], names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    return place

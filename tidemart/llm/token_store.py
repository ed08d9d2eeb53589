"""Token-id files with a minimal perfect hash index over document ids.

Shards are raw little-endian ids, documents in ascending doc_id order, each with an end id.
The index gives every document a slot of its own in one array per bucket of ids: a few bit
tests find the slot, whose stored fingerprint tells whether the id is in the store at all,
and whose entry says where the document's ids lie. A lookup takes the same time however many
documents there are.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.files import new_file, open_file
from tidemart.llm.tokens import encoder, share_vocabulary
from tidemart.session import materialize, new_run_dir

#: Documents per bucket of the index, on average.
BUCKET = 1000
#: Bits per remaining key on each level of the hash; more makes it larger and shallower.
SPARSITY = 2
_M1, _M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A hash of 64-bit keys that differs for every seed; different keys never collide."""
    x = keys.astype(np.uint64) + np.uint64(seed * 0x9E3779B97F4A7C15 % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * _M1
    x = (x ^ (x >> np.uint64(27))) * _M2
    return x ^ (x >> np.uint64(31))


def build_levels(keys: np.ndarray) -> list[np.ndarray]:
    """Bit arrays of a minimal perfect hash: on each level, the keys alone at their place stay."""
    levels = []
    while len(keys):
        place = mixed(keys, len(levels)) % np.uint64(SPARSITY * len(keys))
        alone = np.bincount(place.astype(np.int64), minlength=SPARSITY * len(keys)) == 1
        levels.append(alone)
        keys = keys[~alone[place]]
    return levels


def slots(keys: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """Each key's slot from 0 to the number of keys; -1 for some keys that are not in the hash."""
    slot, before = np.full(len(keys), -1), 0
    for level, bits in enumerate(levels):
        place = mixed(keys, level) % np.uint64(len(bits))
        found = (slot < 0) & bits[place]
        slot[found] = before + np.cumsum(bits)[place[found]] - 1
        before += int(bits.sum())
    return slot


class TokenStore:
    """A written store: ``entries`` says where each document lies, ``index`` finds it by id."""

    def __init__(self, entries: DataFrame, index: DataFrame, buckets: int, width: int):
        self.entries, self.index, self.buckets, self.width = entries, index, buckets, width

    def find(self, keys: DataFrame) -> DataFrame:
        """For each row of ``keys`` (doc_id) that the store holds: doc_id, start, file, place, n_tokens.

        place counts ids within the file, start within the whole store. Ids the store lacks,
        and null, give no row.
        """
        asked = keys.select("doc_id", _bucket(self.buckets).alias("bucket")).where("doc_id is not null")
        found = asked.groupBy("bucket").cogroup(self.index.groupBy("bucket")).applyInPandas(_look_up, "doc_id bigint, shard int, place bigint, n_tokens bigint")
        return found.join(_shards(self.entries), "shard").select("doc_id", (F.col("first") + F.col("place")).alias("start"), "file", "place", "n_tokens")

    def read(self, places: DataFrame, schema: str, use) -> DataFrame:
        """Read the ids of the documents in ``places`` (rows of ``find``), file by file.

        ``use(ids)`` turns a document's ids into the values of ``schema``'s columns.
        """
        width = self.width

        def read_file(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("place")
            with open_file(rows["file"].iloc[0]) as file:
                values = [use(np.frombuffer(file.read_at(n * width, at * width), f"<u{width}")) for at, n in zip(rows["place"].tolist(), rows["n_tokens"].tolist())]
            return pd.concat([rows.reset_index(drop=True)[["doc_id", "start", "n_tokens"]], pd.DataFrame(values)], axis=1)

        return places.groupBy("file").applyInPandas(read_file, f"doc_id bigint, start bigint, n_tokens bigint, {schema}")


def write_store(docs: DataFrame, vocabulary: str | None = None, end_id: int = 2, width: int = 2) -> TokenStore:
    """Encode ``docs`` (doc_id, text) and write them in ascending doc_id order, with an index.

    Null and empty texts are the end id alone. Rows that repeat an id are all written, one
    after the other; the index leads to the first. Rows with a null doc_id come first and are
    not in the index. ``width`` is the bytes of an id: 2 for vocabularies of up to 65,536.
    """
    spark = docs.sparkSession
    shared, folder = share_vocabulary(spark, vocabulary), new_run_dir(spark, "token_files")
    ordered = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    entries = materialize(ordered.mapInArrow(_writer(shared, folder, end_id, width), "doc_id bigint, shard int, file string, place bigint, n_tokens bigint"))
    buckets = max(1, entries.count() // BUCKET)
    first = entries.where("doc_id is not null").groupBy("doc_id").agg(F.min(F.struct("shard", "place", "n_tokens")).alias("at")).select("doc_id", "at.*")
    index = materialize(first.withColumn("bucket", _bucket(buckets)).groupBy("bucket").applyInPandas(_build, "bucket bigint, levels array<binary>, sizes array<int>, prints binary, entries binary"))
    return TokenStore(entries, index, buckets, width)


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("doc_id"), F.lit(buckets))


def _shards(entries: DataFrame) -> DataFrame:
    """Per file its shard number and the ids in the files before it; one row per file."""
    sums = entries.groupBy("shard", "file").agg(F.sum("n_tokens").alias("n")).orderBy("shard").collect()
    starts = np.concatenate(([0], np.cumsum([r["n"] for r in sums]))).tolist()
    return entries.sparkSession.createDataFrame([(r["shard"], r["file"], s) for r, s in zip(sums, starts)], "shard int, file string, first bigint")


def _writer(shared, folder: str, end_id: int, width: int):
    def write(batches):
        encode, shard = encoder(shared, width).encode, TaskContext.get().partitionId()
        end, place, file = int(end_id).to_bytes(width, "little"), 0, None
        for batch in batches:
            places, sizes = [], []
            for text in batch.column("text").to_pylist():
                if file is None:
                    file, path = new_file(folder, f"{shard:06d}")
                ids = encode(text) + end
                file.write(ids)
                places.append(place)
                sizes.append(len(ids) // width)
                place += sizes[-1]
            n = len(places)
            if n:
                columns = [batch.column("doc_id"), pa.array([shard] * n, pa.int32()), pa.array([path] * n), pa.array(places, pa.int64()), pa.array(sizes, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "shard", "file", "place", "n_tokens"])
        if file:
            file.close()

    return write


_ENTRY = np.dtype([("shard", "<i4"), ("place", "<i8"), ("n_tokens", "<i8")])


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    keys = rows["doc_id"].to_numpy()
    levels = build_levels(keys)
    order = np.argsort(slots(keys, levels))
    entries = np.zeros(len(keys), _ENTRY)
    for name in _ENTRY.names:
        entries[name] = rows[name].to_numpy()[order]
    prints = mixed(keys[order], 1 << 20).astype("<u4")
    bits = [np.packbits(level).tobytes() for level in levels]
    row = (rows["bucket"].iloc[0], bits, [len(level) for level in levels], prints.tobytes(), entries.tobytes())
    return pd.DataFrame([row], columns=["bucket", "levels", "sizes", "prints", "entries"])


def _look_up(asked: pd.DataFrame, index: pd.DataFrame) -> pd.DataFrame:
    columns = ["doc_id", "shard", "place", "n_tokens"]
    if asked.empty or index.empty:
        return pd.DataFrame(columns=columns)
    bucket, keys = index.iloc[0], asked["doc_id"].to_numpy()
    levels = [np.unpackbits(np.frombuffer(b, np.uint8), count=n).astype(bool) for b, n in zip(bucket["levels"], bucket["sizes"])]
    slot = slots(keys, levels)
    known = (slot >= 0) & (np.frombuffer(bucket["prints"], "<u4")[slot] == mixed(keys, 1 << 20).astype("<u4"))
    entries = np.frombuffer(bucket["entries"], _ENTRY)[slot[known]]
    return pd.DataFrame({"doc_id": keys[known]} | {name: entries[name] for name in _ENTRY.names})


def checksum(ids: np.ndarray) -> dict[str, int]:
    """The crc32 of ids as little-endian 32-bit integers."""
    return {"ids_crc32": zlib.crc32(ids.astype("<u4").tobytes())}

"""Counting tokens per document in flat token files that have no index.

A file is nothing but ids, with a separator id after each document. It is read in blocks,
each block looks for separators with one vectorised comparison, and a running maximum over
the blocks' last separators says where a document that began in an earlier block starts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.files import new_file, open_file
from tidemart.llm.tokens import encoder, share_vocabulary
from tidemart.session import materialize, new_run_dir

#: The vocabulary's own end-of-text id; its name in a text is encoded as ordinary text.
SEPARATOR = 49407
#: Ids of a file that one task reads at once.
BLOCK = 4_000_000


def write_flat(docs: DataFrame, vocabulary: str | None = None, separator: int = SEPARATOR, width: int = 2) -> DataFrame:
    """Write ``docs`` (doc_id, text) to flat files, one per task, in the table's own order.

    Returns the written order: doc_id, file, position (from 0 within the file). Null and empty
    texts are the separator alone.
    """
    spark = docs.sparkSession
    shared, folder = share_vocabulary(spark, vocabulary), new_run_dir(spark, "flat_tokens")

    def write(batches):
        encode, end = encoder(shared, width, plain_specials=True).encode, int(separator).to_bytes(width, "little")
        file, position = None, 0
        for batch in batches:
            for text in batch.column("text").to_pylist():
                if file is None:
                    file, path = new_file(folder, f"{TaskContext.get().partitionId():06d}")
                file.write(encode(text) + end)
            if n := batch.num_rows:
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([path] * n), pa.array(range(position, position + n), pa.int64())], names=["doc_id", "file", "position"])
            position += n
        if file:
            file.close()

    return materialize(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(write, "doc_id bigint, file string, position bigint"))


def count_tokens(files: DataFrame, separator: int = SEPARATOR, width: int = 2, block: int = BLOCK) -> DataFrame:
    """Documents of flat token files (column file): file, position, start, n_tokens.

    start is the document's first id in the file and n_tokens leaves out the separator. Ids
    after a file's last separator are a document cut short, and are not returned.
    """
    def blocks(frames):
        for frame in frames:
            for path in frame["file"]:
                with open_file(path) as file:
                    n = -(-file.size() // (block * width))
                yield pd.DataFrame({"file": path, "block": range(n)})

    def scan(frames):
        for frame in frames:
            for path, number in zip(frame["file"], frame["block"]):
                with open_file(path) as file:
                    ids = np.frombuffer(file.read_at(block * width, number * block * width), f"<u{width}")
                ends = np.flatnonzero(ids == separator) + number * block
                yield pd.DataFrame({"file": [path], "block": [number], "n": [len(ends)], "last": [ends[-1] if len(ends) else -1], "ends": [ends]})

    spread = files.select("file").distinct().mapInPandas(blocks, "file string, block bigint").repartition("file", "block")
    found = materialize(spread.mapInPandas(scan, "file string, block bigint, n bigint, last bigint, ends array<bigint>"))
    earlier = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    stitched = found.select("file", "block", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"), F.coalesce(F.max("last").over(earlier), F.lit(-1)).alias("previous"))
    ends = found.join(stitched, ["file", "block"]).select("file", "before", "previous", "ends", F.posexplode("ends").alias("i", "end"))
    start = F.when(F.col("i") == 0, F.col("previous")).otherwise(F.get("ends", F.col("i") - 1)) + 1
    return ends.select("file", (F.col("before") + F.col("i")).alias("position"), start.alias("start"), (F.col("end") - start).alias("n_tokens"))

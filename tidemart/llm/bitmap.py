"""A bitmap of fixed size that tells which rows a join may need, with DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.session import materialize

#: 64-bit words of a bitmap (2 MB).
BITMAP_WORDS = 1 << 18


def may_hold(hashes: DataFrame):
    """A test whether a 64-bit hash may be in the one column of ``hashes``; it never misses one.

    The test is a bitmap of fixed size that every task gets. It keeps most rows out of the
    shuffle of a join that follows; the more hashes there are, the fewer rows it keeps out.
    """
    slot = F.pmod(F.col(hashes.columns[0]), F.lit(64 * BITMAP_WORDS))
    rows = hashes.select(slot.alias("slot")).selectExpr("slot div 64 as word", "shiftleft(1L, cast(slot % 64 as int)) as bits")
    rows = rows.groupBy("word").agg(F.bit_or("bits").alias("bits")).union(hashes.sparkSession.range(BITMAP_WORDS).selectExpr("id", "0L"))
    rows = rows.groupBy("word").agg(F.bit_or("bits").alias("bits"))
    bitmap = materialize(rows.agg(F.transform(F.array_sort(F.collect_list(F.struct("word", "bits"))), lambda x: x["bits"]).alias("bitmap")))

    def test(column: str):
        slot = F.pmod(F.col(column), F.lit(64 * BITMAP_WORDS))
        return F.getbit(F.get(bitmap.scalar(), F.shiftright(slot, 6).cast("int")), (slot % 64).cast("int")) == 1

    return test

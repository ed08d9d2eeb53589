"""Keeping one row per key.

``keep_first`` is the warehouse's dedup: one row per key, the one that sorts first by
some ordering columns. It is a ``min`` over a struct whose leading fields are the
ordering columns, so Spark aggregates partially before the shuffle: a key that holds a
third of all rows still sends one row per map task, never the whole group to one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    columns: Sequence[str],
    largest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the row with the smallest (or ``largest``) ``order_by`` tuple.

    Returns ``keys`` followed by ``columns``. Ties on the whole ordering tuple keep an
    arbitrary row, so callers end ``order_by`` with a column that breaks every tie
    (a sequence number or the raw record text).
    """
    order = [F.col(c) if isinstance(c, str) else c for c in order_by]
    fields = [o.alias(f"_o{i}") for i, o in enumerate(order)]
    fields += [F.col(c).alias(c) for c in columns]
    picked = (F.max if largest else F.min)(F.struct(*fields)).alias("_best")
    return df.groupBy(*keys).agg(picked).select(*keys, *[F.col("_best")[c].alias(c) for c in columns])

"""Join helpers that keep broadcasts to sides of a measured size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def checked_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """Broadcast ``df`` only after proving it holds at most ``max_rows`` rows.

    Meant for configuration tables (routing lists) that are read directly from storage,
    so the check is one cheap scan. Beyond the bound the plain DataFrame is returned and
    the planner shuffles both sides instead.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df

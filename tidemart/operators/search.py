"""Keyword search over wide order lines.

A line matches a search text when its product name's tokens include every token of the
text, in any order (see :mod:`tidemart.functions.text` for tokens). Parquet has no text
index, so one search scans the day's lines. Many searches at once (a day of logged
report calls) use an inverted index of product names: each distinct search probes the
posting list of its rarest token, and only those candidates are checked for the others.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemart.functions.text import contains_all, highlight, query_tokens, tokens


def sku_tokens(wide: DataFrame) -> DataFrame:
    """Each distinct product name with its tokens and token count."""
    names = wide.select("sku_name").distinct()
    return names.select(
        "sku_name", tokens(F.col("sku_name")).alias("tokens")
    ).withColumn("n_tokens", F.size("tokens").cast(T.IntegerType()))


def keyword_match(wide: DataFrame, day: dt.date, query: str | None) -> DataFrame:
    """Wide rows of ``day`` whose name has every token of ``query``; none for an empty query."""
    wanted = query_tokens(F.lit(query).cast(T.StringType()))
    return wide.where(F.col("create_date") == F.lit(day)).where(
        contains_all(tokens(F.col("sku_name")), wanted)
    )


def with_highlight(matches: DataFrame, query: str | None) -> DataFrame:
    """Add ``highlighted``: the name with every matching token wrapped in <em> tags."""
    wanted = query_tokens(F.lit(query).cast(T.StringType()))
    return matches.withColumn("highlighted", highlight(F.col("sku_name"), wanted))


def page_of_matches(matches: DataFrame, page_no: int, page_size: int) -> DataFrame:
    """One page of matches, ordered by name token count then ``detail_id``, with ``row_no``.

    Only ``page_no * page_size`` rows per partition survive the top-k step, so the cost
    is bounded by the page's depth, not by the number of matches.
    """
    if page_no < 1 or page_size < 1:
        raise ValueError(f"page_no and page_size must be at least 1, got {page_no} and {page_size}")
    skip = (page_no - 1) * page_size
    ordered = matches.withColumn("_n_tokens", F.size(tokens(F.col("sku_name"))))
    page = ordered.orderBy("_n_tokens", "detail_id").offset(skip).limit(page_size)
    numbered = page.withColumn(
        "row_no", (F.row_number().over(Window.orderBy("_n_tokens", "detail_id")) + F.lit(skip)).cast(T.LongType())
    )
    return numbered.drop("_n_tokens")


def match_names(names: DataFrame, queries: DataFrame) -> DataFrame:
    """All (day, q, sku_name) where a product name of ``day`` has every token of ``q``.

    ``names`` has distinct ``day, sku_name`` and ``tokens``; ``queries`` has distinct ``day, q``
    with ``q`` a non-empty distinct token array. Each query is answered from the posting list
    of its rarest token on that day, then checked for the rest of its tokens.
    """
    posting = names.select("day", "sku_name", "tokens", F.explode(F.array_distinct("tokens")).alias("token"))
    asked = queries.select("day", "q", F.explode("q").alias("token"))
    freq = posting.join(asked.select("day", "token").distinct(), ["day", "token"], "left_semi").groupBy("day", "token").agg(
        F.count(F.lit(1)).alias("n")
    )
    rarest = (
        asked.join(freq, ["day", "token"], "left")
        .groupBy("day", "q")
        .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "token")).alias("r"))
        .where(F.col("r.n") > 0)
        .select("day", "q", F.col("r.token").alias("token"))
    )
    return rarest.join(posting, ["day", "token"]).where(contains_all(F.col("tokens"), F.col("q"))).select("day", "q", "sku_name")

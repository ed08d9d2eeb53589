"""Keyword tokens, highlighting and stream names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One token per Han character; otherwise a maximal run of Unicode letters or digits.
# Everything else (spaces of any width, punctuation, '+', '-', '/') separates tokens.
TOKEN_PATTERN = r"\p{IsHan}|[\p{L}\p{N}&&[^\p{IsHan}]]+"

# A name cut into its tokens and what stands between them.
_PIECE_PATTERN = TOKEN_PATTERN + r"|[^\p{L}\p{N}\p{IsHan}]+"


def tokens(text: Column) -> Column:
    """Tokens of the lower-cased text, in order of appearance and with repeats."""
    return F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)


def query_tokens(text: Column) -> Column:
    """The distinct tokens of a search text, sorted: a canonical key for the query."""
    return F.array_sort(F.array_distinct(F.coalesce(tokens(text), F.array().cast("array<string>"))))


def contains_all(name_tokens: Column, wanted: Column) -> Column:
    """True when ``wanted`` is non-empty and every one of its tokens is in ``name_tokens``."""
    return (F.size(wanted) > 0) & (F.size(F.array_except(wanted, name_tokens)) == 0)


def highlight(name: Column, wanted: Column) -> Column:
    """``name`` with every token that is in ``wanted`` once lower-cased wrapped in ``<em>``/``</em>``."""
    pieces = F.regexp_extract_all(name, F.lit(_PIECE_PATTERN), 0)
    mark = lambda p: F.when(F.array_contains(wanted, F.lower(p)), F.concat(F.lit("<em>"), p, F.lit("</em>"))).otherwise(p)
    return F.array_join(F.transform(pieces, mark), "")


def route_name(table: Column, op: Column, prefix: str = "DWD", suffix: str = "1018") -> Column:
    """Fact stream name ``<prefix>_<TABLE>_<op>_<suffix>``, e.g. DWD_ORDER_INFO_I_1018."""
    return F.concat_ws("_", F.lit(prefix), F.upper(table), op, F.lit(suffix))

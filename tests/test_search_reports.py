"""Tokens, keyword matching, highlighting, paging, ages and sales report shapes."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tidemart.functions.text import highlight, query_tokens, tokens
from tidemart.functions.timefmt import completed_years
from tidemart.operators import reports, search

DAY = dt.date(2024, 1, 15)


def test_tokens(spark):
    df = spark.createDataFrame([("Lumo 10 手机 8GB+128GB red",), ("redline",), ("  ",)], "s string")
    got = [r.t for r in df.select(tokens(F.col("s")).alias("t")).collect()]
    assert got == [["lumo", "10", "手", "机", "8gb", "128gb", "red"], ["redline"], []]


def _wide(spark, names):
    # Made-up order lines named as given.
    rows = [(i + 1, n, DAY, Decimal("1.00"), "F", 30) for i, n in enumerate(names)]
    return spark.createDataFrame(rows, "detail_id long, sku_name string, create_date date, split_total_amount decimal(18,2), user_gender string, user_age int")


@pytest.mark.parametrize("query,names,expected", [
    ("小米手机", ["小米10 手机", "小米电视"], [1]),
    ("ring RED", ["red ring", "redmi ring", "Red  RING"], [1, 3]),
    ("", ["red ring"], []),
    (None, ["red ring"], []),
    ("!!", ["red ring"], []),
])
def test_keyword_match(spark, query, names, expected):
    got = sorted(r.detail_id for r in search.keyword_match(_wide(spark, names), DAY, query).collect())
    assert got == expected


def test_highlight_wraps_whole_tokens_only(spark):
    df = spark.createDataFrame([("red ring",), ("Redline RED",), ("小米10 手机",)], "s string")
    q = query_tokens(F.lit("ring RED 手"))
    got = [r.h for r in df.select(highlight(F.col("s"), q).alias("h")).collect()]
    assert got == ["<em>red</em> <em>ring</em>", "Redline <em>RED</em>", "小米10 <em>手</em>机"]


def test_pages_are_disjoint_and_complete(spark):
    wide = _wide(spark, ["red ring"] * 45)
    matches = search.keyword_match(wide, DAY, "red")
    pages = [search.page_of_matches(matches, p, 20).collect() for p in (1, 2, 3, 4)]
    assert [len(p) for p in pages] == [20, 20, 5, 0]
    ids = [r.detail_id for p in pages for r in p]
    assert sorted(ids) == list(range(1, 46))
    assert [r.row_no for r in pages[2]] == list(range(41, 46))
    with pytest.raises(ValueError):
        search.page_of_matches(matches, 0, 20)


@pytest.mark.parametrize("born,as_of,age", [
    ("2002-03-29", "2022-03-28", 19), ("2002-03-28", "2022-03-28", 20),
    ("2000-02-29", "2021-02-28", 20), ("2000-02-29", "2021-03-01", 21),
])
def test_completed_years(spark, born, as_of, age):
    df = spark.createDataFrame([(dt.date.fromisoformat(born), dt.date.fromisoformat(as_of))], "b date, a date")
    assert df.select(completed_years(F.col("b"), F.col("a")).alias("y")).first().y == age


def test_age_bands(spark):
    rows = [(19, Decimal("1")), (20, Decimal("2")), (29, Decimal("4")), (30, Decimal("8"))]
    ages = spark.createDataFrame(rows, "age int, amount decimal(28,2)")
    got = [(r.position, r.amount) for r in reports.age_bands(ages).orderBy("position").collect()]
    assert got == [(1, Decimal("1.00")), (2, Decimal("6.00")), (3, Decimal("8.00"))]
    only = spark.createDataFrame([(25, Decimal("5"))], "age int, amount decimal(28,2)")
    assert [r.amount for r in reports.age_bands(only).orderBy("position").collect()] == [0, 5, 0]
    assert reports.age_bands(spark.createDataFrame([], "age int, amount decimal(28,2)")).count() == 0


def test_gender_labels(spark):
    rows = [(i, "red", DAY, Decimal("1.00"), g, 30) for i, g in enumerate(["F", "M", "X", None, "f"])]
    wide = spark.createDataFrame(rows, "detail_id long, sku_name string, create_date date, split_total_amount decimal(18,2), user_gender string, user_age int")
    got = sorted(r.gender for r in reports.sales_by_gender(search.keyword_match(wide, DAY, "red")).collect())
    assert got == sorted(["女", "男", "X", "f"])

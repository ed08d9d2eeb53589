"""Typed views of dimension rows kept by CDC routing.

The typed columns are read from a row's ``data`` JSON, so the same expressions serve
the current dimension table and dated versions of it (for as-of enrichment).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart import schemas
from tidemart.functions.lenient import MONEY, integer_or_null
from tidemart.functions.timefmt import completed_years, date_text
from tidemart.operators.cdc import dimension_rows

USER_TABLE = "user_info"
PROVINCE_TABLE = "base_province"
SKU_TABLE = "sku_info"


def user_columns(as_of: dt.date) -> list[Column]:
    """gender as sent; birthday from ``yyyy-MM-dd`` text; age in completed years at ``as_of``."""
    d = F.from_json(F.col("data"), schemas.USER_DATA)
    birthday = date_text(d["birthday"])
    return [
        d["gender"].alias("gender"),
        birthday.alias("birthday"),
        completed_years(birthday, F.lit(as_of)).alias("user_age"),
    ]


def province_columns() -> list[Column]:
    """name, area code and the two ISO codes, as sent."""
    d = F.from_json(F.col("data"), schemas.PROVINCE_DATA)
    return [
        d["name"].alias("name"),
        d["area_code"].alias("area_code"),
        d["iso_code"].alias("iso_code"),
        d["iso_3166_2"].alias("iso_3166_2"),
    ]


def user_dim(dims: DataFrame, as_of: dt.date) -> DataFrame:
    """``id, gender, birthday, user_age`` of the current user rows."""
    return dimension_rows(dims, USER_TABLE).select("id", *user_columns(as_of))


def province_dim(dims: DataFrame) -> DataFrame:
    """``id, name, area_code, iso_code, iso_3166_2`` of the current province rows."""
    return dimension_rows(dims, PROVINCE_TABLE).select("id", *province_columns())


def sku_dim(dims: DataFrame) -> DataFrame:
    """Typed current products: family, category, trademark, price (null if unknown) and name as sent."""
    d = F.from_json(F.col("data"), "struct<spu_id:string,category3_id:string,tm_id:string,price:string,sku_name:string>")
    return dimension_rows(dims, SKU_TABLE).select(
        "id", *[integer_or_null(d[c]).alias(c) for c in ("spu_id", "category3_id", "tm_id")],
        d["price"].try_cast(MONEY).alias("price"), d["sku_name"].alias("sku_name"),
    )


def user_versions(versions: DataFrame, as_of: dt.date) -> DataFrame:
    """Dated user rows: ``id, valid_from, valid_to`` and the typed user columns."""
    return dimension_rows(versions, USER_TABLE).select("id", "valid_from", "valid_to", *user_columns(as_of))


def province_versions(versions: DataFrame) -> DataFrame:
    """Dated province rows: ``id, valid_from, valid_to`` and the typed province columns."""
    return dimension_rows(versions, PROVINCE_TABLE).select("id", "valid_from", "valid_to", *province_columns())

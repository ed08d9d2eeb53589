"""Lenient reading of JSON scalars.

App and database payloads send the same field sometimes as a number and sometimes as a
quoted number. Every scalar is therefore read as text first (``from_json`` renders a
JSON number into a string field as its text) and converted here.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text that is an integer: an optional minus sign and decimal digits, nothing else.
INTEGER_TEXT = r"^-?[0-9]+\z"


def evaluated_once(df: DataFrame, **values: Column) -> DataFrame:
    """``df`` with further columns that are computed once per row.

    Spark copies a column's expression into every filter and column that uses it, so a parsed
    document would be parsed again for each. The output of ``explode_outer`` is not copied.
    """
    columns = F.struct(*[value.alias(name) for name, value in values.items()])
    return df.select("*", F.explode_outer(F.array(columns)).alias("_once")).select(*df.columns, *[F.col(f"_once.{name}") for name in values])


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def json_object(text: Column, schema: T.StructType) -> Column:
    """``text`` read by ``schema`` if it is exactly one JSON object, else null.

    ``from_json`` alone ignores whatever follows the first value. Read as the first of two
    elements of an array, the text must end where its object ends. Members of an unexpected
    shape are null.
    """
    pair = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(schema), {"allowSingleQuotes": "false"})
    return bound(pair, lambda elements: F.when(F.size(elements) == 2, F.get(elements, F.lit(0))))


MONEY = T.DecimalType(18, 2)


def integer_or_null(text: Column) -> Column:
    """The integer written in ``text`` (JSON integer or quoted integer), else null."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast(T.LongType()))


def integer_or_zero(text: Column) -> Column:
    """As :func:`integer_or_null`, but 0 when absent, null or not an integer."""
    return F.coalesce(integer_or_null(text), F.lit(0).cast(T.LongType()))


def money_or_zero(value: Column) -> Column:
    """A two-place decimal from a variant that holds a number or numeric text; 0 when absent or not numeric."""
    number = F.when(~F.schema_of_variant(value).eqNullSafe("BOOLEAN"), F.try_variant_get(value, "$", "decimal(18,2)"))
    return F.coalesce(number, F.lit(0).cast(MONEY))

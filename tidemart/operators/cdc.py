"""Change-data-capture routing.

The shop database's change log arrives as JSON envelopes ``{table, type, data, ...}``.
Envelopes are parsed once with ``data`` kept as JSON text until its table is known,
normalised to an operation (I, U or D), and routed by a small routing list:

* fact tables go to one stream per table and operation (``DWD_<TABLE>_<op>_1018``);
* dimension tables keep the latest full row per table and id.

A routing entry applies to changes that arrive at or after its ``listed_at``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart import schemas
from tidemart.functions.joins import checked_broadcast
from tidemart.functions.lenient import evaluated_once, integer_or_null, json_object
from tidemart.functions.text import route_name
from tidemart.operators.keyed import keep_first

# Change types and the operation each becomes; any other type (including 'INSERT',
# bootstrap start/complete markers and schema changes) is dropped. Case counts.
OPERATIONS = {"insert": "I", "bootstrap-insert": "I", "update": "U", "delete": "D"}

# Routing lists are configuration; a list longer than this is joined without broadcast.
MAX_BROADCAST_ROUTES = 100_000


# Envelopes whose data would change if it were read as text: numbers of very many digits lose
# some, and a string loses its quotes.
INEXACT = r':\s*-?[0-9][0-9.]{15}|"data"\s*:\s*"'


def _exact_data() -> Column:
    """The data member of ``value`` with every digit and quote, read as a variant."""
    data = F.from_json("value", "data variant")["data"]
    return F.when(~F.is_variant_null(data), F.to_json(data))


def parse_changes(raw: DataFrame) -> DataFrame:
    """``seq, arrived_at, valid, table_name, type, data`` for every envelope.

    ``valid`` is true when the text is a JSON object. ``data`` is the data member as JSON
    text (null when absent, null or invalid); ``table_name`` and ``type`` are as sent.
    """
    parsed = evaluated_once(raw.select("seq", "arrived_at", "value"), e=json_object(F.col("value"), schemas.CHANGE_ENVELOPE))
    valid = F.col("e").isNotNull()
    return parsed.select(
        "seq",
        "arrived_at",
        valid.alias("valid"),
        F.when(valid, F.col("e.table")).alias("table_name"),
        F.when(valid, F.col("e.type")).alias("type"),
        F.when(F.col("value").rlike(INEXACT), _exact_data()).otherwise(F.col("e.data")).alias("data"),
    )


def normalize(parsed: DataFrame) -> DataFrame:
    """Valid changes of a known type, with ``op`` I, U or D."""
    op = F.lit(None).cast("string")
    for change_type, code in OPERATIONS.items():
        op = F.when(F.col("type") == change_type, code).otherwise(op)
    return (
        parsed.where(F.col("valid"))
        .select("seq", "arrived_at", "table_name", op.alias("op"), "data")
        .where(F.col("op").isNotNull())
    )


def effective_routes(routes: DataFrame) -> DataFrame:
    """One row per (table_name, kind); copies collapse, and a null ``listed_at`` wins."""
    return routes.groupBy("table_name", "kind").agg(
        F.when(F.count_if(F.col("listed_at").isNull()) > 0, F.lit(None))
        .otherwise(F.min("listed_at"))
        .alias("listed_at")
    )


def route(changes: DataFrame, routes: DataFrame) -> DataFrame:
    """Pair each normalised change with every kind its table is listed under.

    Table names match exactly (case and spaces count); an entry applies from its
    ``listed_at`` on. A table on both lists yields two rows; an unlisted table none.
    """
    r = checked_broadcast(effective_routes(routes), MAX_BROADCAST_ROUTES).select(
        F.col("table_name").alias("_route_table"), "kind", F.col("listed_at").alias("_listed_at")
    )
    cond = (changes["table_name"] == r["_route_table"]) & (
        r["_listed_at"].isNull() | (r["_listed_at"] <= changes["arrived_at"])
    )
    return changes.join(r, cond, "inner").select(
        "seq", "arrived_at", "kind", "table_name", "op", "data"
    )


def facts(routed: DataFrame, prefix: str = "DWD", suffix: str = "1018") -> DataFrame:
    """Fact side: each routed fact change's data, addressed to its per-table stream."""
    return routed.where(F.col("kind") == "fact").select(
        "seq", "arrived_at", "table_name", "op",
        route_name(F.col("table_name"), F.col("op"), prefix, suffix).alias("route"),
        "data",
    )


def dimension_changes(routed: DataFrame) -> DataFrame:
    """Dimension-side changes whose data has an integer ``id`` (quoted integers count)."""
    ident = integer_or_null(F.from_json(F.col("data"), schemas.ID_ONLY)["id"])
    return (
        routed.where(F.col("kind") == "dim")
        .select("seq", "arrived_at", "table_name", "op", "data", ident.alias("id"))
        .where(F.col("id").isNotNull())
    )


def dimensions(dim_changes: DataFrame, apply_deletes: bool = False) -> DataFrame:
    """Latest row per (table_name, id), by largest ``seq`` (slowly changing, type 1).

    A delete is stored like an update unless ``apply_deletes``, in which case an id whose
    last change is a delete disappears.
    """
    latest = keep_first(dim_changes, ["table_name", "id"], ["seq"], ["seq", "op", "data"], largest=True)
    if apply_deletes:
        latest = latest.where(F.col("op") != "D")
    return latest.select("table_name", "id", "seq", "op", "data")


def as_of(changes: DataFrame, moment: dt.datetime) -> DataFrame:
    """Changes that had arrived at ``moment`` (inclusive)."""
    return changes.where(F.col("arrived_at") <= F.lit(moment))


def dimension_rows(dims: DataFrame, table: str) -> DataFrame:
    """The rows of one dimension table."""
    return dims.where(F.col("table_name") == table)


def dimension_versions(dim_changes: DataFrame) -> DataFrame:
    """Every dimension change as a version with its validity interval.

    The change with sequence ``s`` is the current row of its (table, id) from its own
    arrival until the earliest arrival of any later change of that id (``valid_to``,
    null while it is still current). Joining facts on ``id`` with
    ``valid_from <= t < valid_to`` gives the rows as they stood at ``t``; the window runs
    over one id's versions, latest first, so it keeps a running minimum, never over the facts.
    """
    later = Window.partitionBy("table_name", "id").orderBy(F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    return dim_changes.select(
        "table_name", "id", "seq", "op", "data",
        F.col("arrived_at").alias("valid_from"),
        F.min("arrived_at").over(later).alias("valid_to"),
    )


def current_at(version_from: Column, version_to: Column, moment: Column) -> Column:
    """Condition: a version with interval [``version_from``, ``version_to``) holds at ``moment``."""
    return (version_from <= moment) & (version_to.isNull() | (moment < version_to))

"""Error records of the app grouped into issues, to see which release breaks what."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.session import materialize


def issue_text(err: Column) -> Column:
    """The message of an ``err`` object and where it arose: its first two lines, each number as '#'.

    Null if there is no message or it is not a string.
    """
    message = F.try_variant_get(F.try_parse_json(err), "$.msg", "variant")
    text = F.when(F.schema_of_variant(message) == "STRING", F.try_variant_get(message, "$", "string"))
    return F.regexp_replace(F.substring_index(text, "\n", 2), "[0-9]+", "#")


def error_issues(parsed: DataFrame) -> DataFrame:
    """One row per issue and app version: errors, devices hit, all devices of the version, first and last time.

    ``parsed`` is the parsed app log. Repeated records count each time; devices without an id do
    not count. Nulls form groups of their own.
    """
    failed = F.col("status") == "error"
    records = parsed.where(F.col("status").isin("ok", "error")).select(
        failed.alias("failed"), F.when(failed, issue_text(F.col("rec.err"))).alias("issue"),
        F.col("rec.common.vc").alias("version_code"), F.when(F.col("mid") != "", F.col("mid")).alias("mid"), "ts",
    )
    # One row per device, version and issue, from which both counts of devices come.
    devices = materialize(records.groupBy("failed", "issue", "version_code", "mid").agg(
        F.count(F.lit(1)).alias("errors"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    ))
    versions = devices.groupBy(F.col("version_code").alias("version")).agg(F.count_distinct("mid").alias("version_devices"))
    issues = devices.where("failed").groupBy("issue", "version_code").agg(
        F.sum("errors").alias("errors"), F.count("mid").alias("devices"), F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")
    )
    return issues.join(versions, issues["version_code"].eqNullSafe(versions["version"])).select(
        "issue", "version_code", "errors", "devices", "version_devices", "first_ts", "last_ts"
    )

"""The JSON view and the CSV report over a totals snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.render import json_member, report_line

#: Buckets used to build the JSON object's text in parallel before joining it.
JSON_BUCKETS = 64


def totals_json(totals: DataFrame, key: str = "key", value: str = "total", buckets: int = JSON_BUCKETS) -> DataFrame:
    """Fold a snapshot into one row holding a JSON object of key to total; ``{}`` when empty.

    Members are rendered in parallel and joined per hash bucket first, so only
    the final concatenation of ``buckets`` strings happens in one task.  The
    object has one member per key, and the key space of totals (client number
    and a two-character product group) is bounded by the line format, not by
    the number of trades.  For an export of arbitrary size, write the
    snapshot as JSON lines instead (``tradeflow.sinks.files.write_snapshot_json``).
    """
    members = totals.select(
        F.pmod(F.hash(key), F.lit(buckets)).alias("_bucket"),
        json_member(F.col(key), F.col(value)).alias("_m"),
    )
    parts = members.groupBy("_bucket").agg(F.concat_ws(",", F.collect_list("_m")).alias("_part"))
    whole = parts.agg(F.concat_ws(",", F.collect_list("_part")).alias("_body"))
    return whole.select(F.concat(F.lit("{"), F.coalesce(F.col("_body"), F.lit("")), F.lit("}")).alias("json"))


def report_lines(totals: DataFrame, key: str = "key", value: str = "total") -> DataFrame:
    """One CSV report line per key: the key (quoted when needed), a comma, the total as Java prints it."""
    return totals.select(F.col(key).alias("key"), report_line(F.col(key), F.col(value)).alias("line"))

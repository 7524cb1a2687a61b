"""Reconcile the published update logs with values recomputed from the published records.

The totals and count streams publish their updates on their own topics.  A
data team checks that the latest published value of each key agrees with
what the record topic implies: totals are the sum of every record's amount;
daily counts leave out records whose day had closed when they arrived.
Both sides are reduced to one row per key before the join, so the join is
over the key space, not over messages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import aggregates, lateness, snapshots
from tradeflow.session import read_table


def _compared(published: Column, recomputed: Column) -> list[Column]:
    """The difference, with 0 for a value that is missing, and which of the two agree or are missing."""
    status = (
        F.when(published.isNull(), F.lit("not_published"))
        .when(recomputed.isNull(), F.lit("not_in_records"))
        .when(published == recomputed, F.lit("match"))
        .otherwise(F.lit("differs"))
    )
    return [(F.coalesce(recomputed, F.lit(0)) - F.coalesce(published, F.lit(0))).alias("difference"), status.alias("status")]


def compare_totals(updates: DataFrame, records: DataFrame) -> DataFrame:
    """Per key: the latest total among ``updates``, the total of all ``records``, and whether they agree."""
    published = snapshots.latest_by_offset(updates, ["key"], ["total"]).select("key", F.col("total").alias("published_total"))
    recomputed = aggregates.client_product_totals(records).select("key", F.col("total").alias("recomputed_total"))
    return published.join(recomputed, "key", "full_outer").select(
        "key", "published_total", "recomputed_total", *_compared(F.col("published_total"), F.col("recomputed_total"))
    )


def compare_daily_counts(updates: DataFrame, records: DataFrame) -> DataFrame:
    """Per client and day: the latest count among ``updates``, that of the ``records`` on time, and whether they agree."""
    keys = ["client_key", "window_start"]
    published = snapshots.latest_by_offset(updates, keys, ["txn_count"])
    recomputed = lateness.on_time_daily_counts(lateness.flag_late(records))
    joined = published.select(*keys, F.col("txn_count").alias("published_count")).join(
        recomputed.select(*keys, F.col("txn_count").alias("recomputed_count")), keys, "full_outer"
    )
    return joined.select(
        *keys,
        F.timestamp_seconds(F.unix_seconds("window_start") + 86_400).alias("window_end"),
        "published_count",
        "recomputed_count",
        *_compared(F.col("published_count"), F.col("recomputed_count")),
    )


def reconcile_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per key: the latest published total, the total recomputed from the records, and whether they agree."""
    return compare_totals(read_table(spark, data_dir, "total_updates"), read_table(spark, data_dir, "trade_records"))


def reconcile_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per client and day: the latest published count, the on-time count from the records, and whether they agree."""
    return compare_daily_counts(read_table(spark, data_dir, "count_updates"), read_table(spark, data_dir, "trade_records"))

"""Totals per client and product group, and trade counts per client and UTC day.

Both are plain ``groupBy`` aggregations: Spark combines rows map-side before
the shuffle, so a client holding a large share of all trades sends one
partial row per map task, not its rows.  Counts group on the client struct
(four small fields) rather than its JSON text, which is rendered per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.dates import utc_day_start
from tradeflow.functions.keys import client_key
from tradeflow.layout import DAY_SECONDS
from tradeflow.operators.parse import with_client_product_key


def with_day_window(df: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Add the half-open UTC day ``[window_start, window_end)`` holding ``ts``."""
    return df.withColumn("window_start", utc_day_start(ts)).withColumn(
        "window_end", F.timestamp_seconds(F.unix_seconds("window_start") + DAY_SECONDS)
    )


def client_product_totals(records: DataFrame) -> DataFrame:
    """Sum transactionAmount per client number and product group, over all records.

    Accounts, subaccounts and symbols of one client and group merge into one
    key; zero and negative totals stay; nothing is deduplicated.
    """
    keyed = with_client_product_key(records.select("clientInformation", "productInformation", "transactionAmount"))
    return keyed.groupBy("key").agg(F.sum("transactionAmount").alias("total"))


def client_daily_counts(records: DataFrame, ts: str = "timestamp") -> DataFrame:
    """Count records per client (all four client fields) and UTC day of ``ts``.

    Not a distinct count: repeated lines count again.  Rows are grouped on
    the small client struct and the JSON key is rendered once per group.
    """
    counts = records.groupBy("clientInformation", utc_day_start(ts).alias("window_start")).agg(
        F.count(F.lit(1)).alias("txn_count")
    )
    return keyed_counts(counts)


def keyed_counts(counts: DataFrame) -> DataFrame:
    """Daily counts grouped on the client struct, with the client rendered as the counts' JSON key."""
    return counts.select(
        client_key(F.col("clientInformation")).alias("client_key"),
        "window_start",
        F.timestamp_seconds(F.unix_seconds("window_start") + DAY_SECONDS).alias("window_end"),
        "txn_count",
    )

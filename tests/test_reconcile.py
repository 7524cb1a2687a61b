"""Published values against records, on a few trades made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from tests.conftest import edit, feed_of
from tradeflow.functions.keys import client_key
from tradeflow.operators.parse import parse_transactions
from tradeflow.plans.reconcile import compare_daily_counts, compare_totals


def records_of(spark, clients, start="2024-01-01 00:00:00"):
    lines = [edit(client_number=client, quantity_long=f"{amount:010}", quantity_short="0" * 10) for client, amount in clients]
    return parse_transactions(feed_of(spark, lines, start))


def test_totals_have_every_status(spark):
    records = records_of(spark, [("1", 5), ("1", 2), ("2", 4), ("3", 9)])
    updates = [("1_FU", 5.0, 0, 0), ("1_FU", 7.0, 0, 1), ("2_FU", 1.0, 0, 2), ("4_FU", 6.0, 0, 3)]
    got = compare_totals(spark.createDataFrame(updates, "key string, total double, partition int, offset bigint"), records).collect()
    assert {r.key: (r.published_total, r.recomputed_total, r.difference, r.status) for r in got} == {
        "1_FU": (7, 7, 0, "match"),
        "2_FU": (1, 4, 3, "differs"),
        "3_FU": (None, 9, 9, "not_published"),
        "4_FU": (6, None, -6, "not_in_records"),
    }


def test_daily_counts_have_every_status_and_leave_late_records_out(spark):
    first, second = (records_of(spark, [("1", 1), ("1", 1), ("2", 1), ("3", 1)], day) for day in ("2024-01-01 08:00:00", "2024-01-02 08:00:00"))
    late = records_of(spark, [("1", 1)], "2024-01-01 09:00:00").withColumn("offset", F.lit(20).cast("bigint"))
    records = first.unionByName(second.withColumn("offset", F.col("offset") + 10)).unionByName(late)
    key = dict(first.select("clientInformation.clientNumber", client_key(F.col("clientInformation"))).collect())
    day = dt.datetime(2024, 1, 1)
    updates = [(key[1], day, 1, 0, 0), (key[1], day, 2, 0, 1), (key[2], day, 4, 0, 2), ("gone", day, 3, 0, 3)]
    table = spark.createDataFrame(updates, "client_key string, window_start timestamp, txn_count bigint, partition int, offset bigint")
    got = compare_daily_counts(table, records).where(F.col("window_start") == F.lit(day)).collect()
    assert {r.client_key: (r.published_count, r.recomputed_count, r.difference, r.status) for r in got} == {
        key[1]: (2, 2, 0, "match"),
        key[2]: (4, 1, -3, "differs"),
        key[3]: (None, 1, 1, "not_published"),
        "gone": (3, None, -3, "not_in_records"),
    }
    assert all(r.window_end == day + dt.timedelta(days=1) for r in got)

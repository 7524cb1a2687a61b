"""End-to-end scenarios on a few hand-built lines (edits of the made-up sample line)."""

import json

from pyspark.sql import functions as F

from tests.conftest import SAMPLE_LINE, edit
from tradeflow.operators import aggregates, changelog, lateness, parse, reports


def feed_at(spark, rows):
    """A one-partition feed of (offset, UTC time text, line)."""
    df = spark.createDataFrame(rows, "offset bigint, ts string, value string")
    return df.select("value", F.to_timestamp("ts").alias("timestamp"), F.lit(0).alias("partition"), "offset")


def test_a_day_closes_when_stream_time_reaches_its_end(spark):
    rows = [
        (0, "2024-01-01 23:59:59.999", SAMPLE_LINE),
        (1, "2024-01-02 00:00:00", SAMPLE_LINE),
        (2, "2024-01-01 10:00:00", SAMPLE_LINE),
        (3, "2024-01-01 11:00:00", SAMPLE_LINE),
    ]
    records = parse.parse_transactions(feed_at(spark, rows))
    flagged = lateness.flag_late(records)
    assert [r.late for r in flagged.orderBy("offset").collect()] == [False, False, True, True]
    counts = sorted((r.window_start.day, r.txn_count) for r in lateness.on_time_daily_counts(flagged).collect())
    assert counts == [(1, 1), (2, 1)]
    late = {r.window_start.day: (r.counted, r.dropped, r.max_lateness_seconds) for r in lateness.late_per_day(flagged).collect()}
    assert late[1] == (1, 2, 0)
    assert late[2] == (1, 0, None)
    assert [r.total for r in aggregates.client_product_totals(records).collect()] == [4.0]
    replay = changelog.counts_changelog(flagged).orderBy("offset").collect()
    assert [(r.offset, r.txn_count) for r in replay] == [(0, 1), (1, 1)]


def test_grace_keeps_late_messages(spark):
    rows = [(0, "2024-01-02 05:00:00", SAMPLE_LINE), (1, "2024-01-01 23:00:00", SAMPLE_LINE)]
    records = parse.parse_transactions(feed_at(spark, rows))
    assert [r.late for r in lateness.flag_late(records).orderBy("offset").collect()] == [False, True]
    assert [r.late for r in lateness.flag_late(records, 6 * 3600).orderBy("offset").collect()] == [False, False]


def test_report_and_json_of_two_clients(spark):
    lines = [
        edit(client_number="1234", quantity_long="0000000018", quantity_short="0000000000"),
        edit(client_number="5208", quantity_long="0000000000", quantity_short="0000000027"),
    ]
    records = parse.parse_transactions(feed_at(spark, [(i, "2024-01-01 00:00:00", v) for i, v in enumerate(lines)]))
    totals = aggregates.client_product_totals(records)
    assert sorted(r.line for r in reports.report_lines(totals).collect()) == ["1234_FU,18.0", "5208_FU,-27.0"]
    assert json.loads(reports.totals_json(totals).collect()[0].json) == {"1234_FU": 18.0, "5208_FU": -27.0}
    replay = changelog.totals_changelog(records).orderBy("offset").collect()
    assert [(r.key, r.total) for r in replay] == [("1234_FU", 18.0), ("5208_FU", -27.0)]

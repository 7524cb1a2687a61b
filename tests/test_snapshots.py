"""Snapshots of update logs: the greatest offset wins, and refreshes apply only later messages."""

import datetime as dt

from pyspark.sql import functions as F

from tradeflow.layout import TOTAL_UPDATE
from tradeflow.operators import snapshots


def updates(spark, rows):
    # Made-up update messages for the test: (offset, key, total) on partition 0.
    return spark.createDataFrame([(0, o, None, k, t, "topic") for o, k, t in rows], TOTAL_UPDATE)


def current(df):
    return sorted((r.key, r.total) for r in df.collect())


def test_greatest_offset_wins_even_with_an_older_value(spark):
    log = updates(spark, [(1, "a", 1.0), (2, "a", 5.0), (3, "a", 1.0), (4, "b", 0.0)])
    assert current(snapshots.latest_by_offset(log, ["key"], ["total"])) == [("a", 1.0), ("b", 0.0)]


def test_refresh_applies_only_later_messages_and_is_idempotent(spark):
    log = updates(spark, [(1, "a", 1.0), (2, "early", -3.0), (3, "a", 2.0), (4, "late", 7.0), (5, "a", 9.0)])
    coverage = spark.createDataFrame([(0, 2)], "partition int, covered_through bigint")
    saved = snapshots.latest_by_offset(snapshots.offsets_covered(log, coverage), ["key"], ["total"], keep_position=True)
    assert current(saved) == [("a", 1.0), ("early", -3.0)]
    refreshed = snapshots.apply_later_updates(saved, coverage, log, ["key"], ["total"])
    want = [("a", 9.0), ("early", -3.0), ("late", 7.0)]
    assert current(refreshed) == want
    twice = snapshots.apply_later_updates(refreshed, coverage, log.unionByName(log), ["key"], ["total"])
    assert current(twice) == want
    assert current(snapshots.latest_by_offset(log, ["key"], ["total"])) == want


def test_median_cut_has_one_row_per_partition(spark):
    log = updates(spark, [(o, "k", float(o)) for o in range(101)])
    cut = snapshots.median_offset_cut(log).collect()
    assert len(cut) == 1 and 40 <= cut[0].cut_offset <= 60


def timed_updates(spark, rows):
    # Made-up update messages for the test: (partition, offset, time, key, total).
    data = [(p, o, dt.datetime.fromisoformat(ts).replace(tzinfo=dt.timezone.utc), k, t, "topic") for p, o, ts, k, t in rows]
    return spark.createDataFrame(data, TOTAL_UPDATE)


#: Odd cases on purpose: a message stamped exactly on the hour, a later offset with an earlier
#: time, a copied message, a resend of an unchanged total, a second partition at the same offset,
#: and a key whose only updates fall in one hour.
ODD_LOG = [
    (0, 1, "2026-03-01 09:15:00", "a", 1.0),
    (0, 2, "2026-03-01 09:59:59.999999", "a", 2.0),
    (0, 3, "2026-03-01 10:00:00", "a", 3.0),
    (0, 4, "2026-03-01 09:30:00", "a", 4.0),
    (0, 4, "2026-03-01 09:30:00", "a", 4.0),
    (0, 5, "2026-03-01 12:10:00", "a", 4.0),
    (0, 6, "2026-03-01 13:00:01", "a", -0.5),
    (0, 7, "2026-03-01 11:20:00", "b", 7.0),
    (1, 7, "2026-03-01 11:40:00", "b", 8.0),
    (0, 8, "2026-03-01 11:50:00", "c", 0.0),
]


def brute_force_report(rows, at):
    """Each key's total from its update with the greatest (offset, partition) stamped before ``at``."""
    best = {}
    for p, o, ts, k, t in rows:
        if dt.datetime.fromisoformat(ts) < at and (k not in best or (o, p) > best[k][0]):
            best[k] = ((o, p), t)
    return sorted((k, t) for k, (_, t) in best.items())


def test_report_changes_list_only_hours_whose_total_changed(spark):
    changes = snapshots.report_changes(timed_updates(spark, ODD_LOG))
    got = sorted((r.report_time.astimezone(dt.timezone.utc).strftime("%H:%M"), r.key, r.total) for r in changes.collect())
    # 11:00 and 13:00 show a's total unchanged (offset 4 still wins; 4.0 resent), so no rows.
    assert got == [("10:00", "a", 4.0), ("12:00", "b", 8.0), ("12:00", "c", 0.0), ("14:00", "a", -0.5)]


def test_every_hourly_report_matches_a_brute_force_snapshot(spark):
    changes = snapshots.report_changes(timed_updates(spark, ODD_LOG)).cache()
    for hour in range(8, 16):
        at = dt.datetime(2026, 3, 1, hour, tzinfo=dt.timezone.utc)
        report = snapshots.report_as_of(changes, F.lit(at))
        assert current(report) == brute_force_report(ODD_LOG, at.replace(tzinfo=None)), hour
    changes.unpersist()


def test_greatest_offset_then_partition_wins_across_partitions(spark):
    # Made-up messages on two partitions; the first row is copied on purpose.
    rows = [
        (0, 5, "2026-03-01 09:00:00", "a", 1.0),
        (0, 5, "2026-03-01 09:00:00", "a", 1.0),
        (1, 5, "2026-03-01 08:00:00", "a", 2.0),
        (1, 3, "2026-03-01 09:30:00", "b", 9.0),
        (0, 4, "2026-03-01 07:00:00", "b", 8.0),
        (1, 2, "2026-03-01 07:00:00", "b", 7.0),
    ]
    latest = snapshots.latest_by_offset(timed_updates(spark, rows), ["key"], ["total"], keep_position=True)
    got = sorted((r.key, r.total, r.partition, r.offset) for r in latest.collect())
    assert got == [("a", 2.0, 1, 5), ("b", 8.0, 0, 4)]


def test_refresh_skips_covered_messages_in_the_scan_but_keeps_new_partitions(spark, tmp_path):
    # Made-up messages; partition 1 is new since the snapshot.
    rows = [(0, 5, "2026-03-01 09:00:00", "a", 1.0), (0, 9, "2026-03-01 09:00:00", "a", 2.0), (1, 0, "2026-03-01 09:00:00", "b", 3.0)]
    timed_updates(spark, rows).write.parquet(str(tmp_path / "log"))
    log = spark.read.parquet(str(tmp_path / "log"))
    coverage = spark.createDataFrame([(0, 5)], "partition int, covered_through bigint")
    saved = spark.createDataFrame([("a", 1.0, 0, 5)], "key string, total double, partition int, offset bigint")
    refreshed = snapshots.apply_later_updates(saved, coverage, log, ["key"], ["total"])
    assert current(refreshed) == [("a", 2.0), ("b", 3.0)]
    assert "GreaterThan(offset,5)" in refreshed._jdf.queryExecution().toString()

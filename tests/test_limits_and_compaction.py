"""Position alerts over small batches, compaction of the update log, and totals with repeated deliveries."""

import datetime as dt
import random

import pytest

from tests.conftest import edit
from tradeflow.layout import TOPIC_MESSAGE, TOTAL_UPDATE
from tradeflow.operators import snapshots
from tradeflow.plans import feed, updates
from tradeflow.streaming import alerts, jobs, tables

START = dt.datetime(2026, 3, 1)


def log(spark, rows):
    """An update log of made-up (offset, key, total) on partition 0; times run against the offsets."""
    return spark.createDataFrame([(0, o, START - dt.timedelta(seconds=o), k, t, "topic") for o, k, t in rows], TOTAL_UPDATE)


def expected_alerts(rows, limit):
    """The alerts of (offset, key, total) rows in offset order, found one update at a time."""
    found, current = {}, {}
    for offset, key, total in rows:
        if abs(total) > limit:
            start = current.setdefault(key, offset)
            _, count, peak = found.get((key, start), (None, 0, 0.0))
            found[key, start] = (None, count + 1, max(peak, abs(total)))
        elif key in current:
            start = current.pop(key)
            found[key, start] = (offset, *found[key, start][1:])
    return found


def stored_alerts(spark, out):
    rows = alerts.limit_alerts(spark, out).collect()
    assert all(r.started_at == START - dt.timedelta(seconds=r.start_offset) for r in rows)
    assert all(r.ended_at == (None if r.end_offset is None else START - dt.timedelta(seconds=r.end_offset)) for r in rows)
    return {(r.key, r.start_offset): (r.end_offset, r.updates, r.peak) for r in rows}


@pytest.mark.parametrize("cuts", [(60,), (1, 2, 20, 21, 45, 60)])
def test_alerts_do_not_depend_on_how_the_stream_is_cut(spark, tmp_path, cuts):
    random.seed(3)
    rows = [(o, random.choice(["a", "a", "a", "b", "A ", ""]), random.choice([-80.0, -50.0, 0.0, 50.0, 51.0, 90.0, 70.0])) for o in range(60)]
    out, done = str(tmp_path / "watch"), 0
    for batch_id, cut in enumerate(cuts):
        for _ in range(2):  # each batch comes twice, as after a stop
            alerts.watch_batch(log(spark, rows[done:cut]), batch_id, out, 50)
        done = cut
        assert stored_alerts(spark, out) == expected_alerts(rows[:cut], 50)


def test_open_alerts_survive_a_restart_of_the_stream(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("log", "watch", "checkpoint"))
    rows = [(0, "a", 60.0), (1, "b", 10.0), (2, "a", -70.0), (3, "b", 99.0), (4, "a", 50.0)]
    for low, high in ((0, 2), (2, 4), (4, 5)):
        log(spark, rows[low:high]).coalesce(1).write.mode("append").parquet(landing)
        jobs.run(alerts.start_limit_watch(spark.readStream.schema(TOTAL_UPDATE).parquet(landing), out, checkpoint, 50))
        assert stored_alerts(spark, out) == expected_alerts(rows[:high], 50)
    assert stored_alerts(spark, out) == {("a", 0): (4, 2, 70.0), ("b", 3): (None, 1, 99.0)}


def test_compaction_keeps_each_keys_last_message_and_all_reports(spark, tmp_path):
    rows = [(0, "a", 1.0), (1, "a", 5.0), (2, "b", 2.0), (3, "a", 1.0), (4, "a ", 3.0), (5, "a", 9.0), (6, "a", 8.0)]
    where, whole = str(tmp_path / "log"), log(spark, rows)
    small = updates.compact_log(whole, where, {0: 4})
    assert sorted(r.offset for r in small.collect()) == [2, 3, 4, 5, 6]
    for last in (4, 5, 6):
        upto = [snapshots.latest_by_offset(df.where(f"offset <= {last}"), ["key"], ["total"]) for df in (whole, small)]
        assert sorted(upto[0].collect()) == sorted(upto[1].collect())
    again = updates.compact_log(tables.read_current_version(spark, where), where, {0: 4})
    assert sorted(again.collect()) == sorted(small.collect())
    other = updates.compact_log(whole, str(tmp_path / "other"), {7: 4})  # no cut for partition 0
    assert sorted(other.collect()) == sorted(whole.collect())


def test_a_failed_compaction_leaves_the_stored_log_readable(spark, tmp_path, monkeypatch):
    where = str(tmp_path / "log")
    tables.write_version(log(spark, [(0, "a", 1.0), (1, "a", 2.0)]), where, 0)

    def stop(df, path, version):  # as if the process ended while it wrote
        (tmp_path / "log" / f"version={version}").mkdir()
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(tables, "write_version", stop)
        updates.compact_log(tables.read_current_version(spark, where), where, {0: 1})
    assert tables.read_current_version(spark, where).count() == 2
    updates.compact_log(tables.read_current_version(spark, where), where, {0: 1})
    assert [r.offset for r in tables.read_current_version(spark, where).collect()] == [1]


def test_repeated_deliveries_count_once_in_the_corrected_total(spark, tmp_path):
    buy = {"quantity_short": "0000000000"}
    lines = [
        edit(client_number="0001", quantity_long="0000000005", **buy),
        edit(client_number="0001", quantity_long="0000000005", **buy),
        edit(client_number="0001", quantity_long="0000000005", trader_initials="XYZ", **buy),  # another trade
        edit(client_number="0002", quantity_long="0000000007", **buy),
        edit(client_number="0003", quantity_long="0000000000", **buy),
        edit(client_number="0003", quantity_long="0000000000", **buy),
        "too short",
        "too short",
        None,
        None,
    ]
    messages = [(i % 2, i, START, None, line and bytearray(line.encode()), "topic") for i, line in enumerate(lines)]
    names = "partition int, offset bigint, timestamp timestamp, key binary, value binary, topic string"
    table = spark.createDataFrame(messages, names).select(*TOPIC_MESSAGE.fieldNames())
    table.write.parquet(str(tmp_path / "feed_messages.parquet"))
    found = {r.key: tuple(r)[1:] for r in feed.redelivery_impact(spark, str(tmp_path)).collect()}
    assert found == {"1_FU": (3, 2, 15.0, 10.0), "3_FU": (2, 1, 0.0, 0.0)}

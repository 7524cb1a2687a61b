"""Partitioned keyed tables, exact live counts and views read from a stream's state."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, edit, feed_of
from tradeflow.functions import text
from tradeflow.layout import COUNT_UPDATE
from tradeflow.operators import lateness, parse, statements
from tradeflow.sources.topic import read_topic_stream
from tradeflow.streaming import jobs, keyed, on_time, tables

SCHEMA = "key string, total double, partition int, offset bigint"


def files(table):
    """Every data file of a table with the time it was written."""
    return {p.relative_to(table): p.stat().st_mtime_ns for p in Path(table).rglob("part=*/*.parquet") if "_staged" not in p.parts}


def merge(spark, rows, batch_id, table, parts=8):
    batch = spark.createDataFrame(rows, SCHEMA)
    return keyed.merge_batch(batch, batch_id, table, ["key"], ["total"], keyed.key_part(["key"], parts))


def stored(spark, table):
    return {r.key: (r.total, r.offset) for r in keyed.read_keyed(spark, table, f"{SCHEMA}, part int").collect()}


def test_a_merge_rewrites_only_partitions_with_newer_rows(spark, tmp_path):
    table = str(tmp_path / "totals")
    merge(spark, [(f"k{i}", float(i), 0, i) for i in range(40)] + [(None, 7.0, 0, 50)], 0, table)
    before = files(table)
    changed = merge(spark, [("k3", -1.0, 0, 60), ("k3", 9.0, 0, 55), ("k4", 9.0, 0, 1)], 1, table)
    after = files(table)
    assert len(changed) == 1
    untouched = {path for path in before if path.parts[0] != f"part={changed[0]}"}
    assert len(untouched) > 3 and all(after[path] == before[path] for path in untouched)
    assert stored(spark, table) == {f"k{i}": (float(i), i) for i in range(40)} | {"k3": (-1.0, 60), None: (7.0, 50)}
    assert merge(spark, [("k3", -1.0, 0, 60), ("k3", 9.0, 0, 55), ("k4", 9.0, 0, 1)], 1, table) == []
    assert files(table) == after


def test_a_merge_that_stopped_between_partitions_is_finished_by_its_retry(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "totals")
    merge(spark, [(f"k{i}", 1.0, 0, i) for i in range(20)], 0, table)
    update = [(f"k{i}", 2.0, 0, 100 + i) for i in range(20)]

    def stop(rows, where):  # as if the process ended after some partitions had been removed
        for folder in sorted(Path(where).glob("part=*"))[:3]:
            folder.rename(tmp_path / folder.name)
        raise KeyboardInterrupt

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(keyed, "_replace", stop)
        merge(spark, update, 1, table)
    merge(spark, update, 1, table)
    assert stored(spark, table) == {f"k{i}": (2.0, 100 + i) for i in range(20)}


def test_closed_days_are_left_alone_across_a_restart(spark, tmp_path):
    log, table, ckpt = str(tmp_path / "log"), str(tmp_path / "counts"), str(tmp_path / "ckpt")

    def deliver(day, offset, count):
        start = dt.datetime(2026, 3, day, tzinfo=dt.timezone.utc)
        row = (0, offset, start, "{}", start, start + dt.timedelta(days=1), count, "CLIENT_COUNT")
        names = "partition int, offset bigint, timestamp timestamp, client_key string, window_start timestamp, window_end timestamp, txn_count bigint, topic string"
        spark.createDataFrame([row], names).select(*COUNT_UPDATE.fieldNames()).write.mode("append").parquet(log)
        stream = spark.readStream.schema(COUNT_UPDATE).parquet(log)
        keys, values = ["client_key", "window_start"], ["window_end", "txn_count"]
        jobs.run(keyed.start_merge(stream, table, ckpt, keys, values, keyed.day_part("window_start")))

    deliver(1, 0, 3)
    deliver(2, 1, 4)
    before = files(table)
    deliver(2, 2, 5)  # a new run of the query
    after = files(table)
    closed = [path for path in before if path.parts[0] == "part=2026-03-01"]
    assert closed and all(after[path] == before[path] for path in closed)
    assert {path.parts[0] for path in after} == {"part=2026-03-01", "part=2026-03-02"} and after != before
    assert sorted(r.txn_count for r in spark.read.parquet(table).collect()) == [3, 5]


def deliver_topic(spark, landing, runs):
    """Write the topic in deliveries by offset, one file each; yields after each."""
    messages = spark.read.parquet(f"{data_dir('sf0.001')}/feed_messages.parquet").cache()
    last = messages.agg(F.max("offset")).first()[0]
    for run in range(runs):
        low, high = last * run // runs, last * (run + 1) // runs
        part = messages.where((F.col("offset") >= low + (run > 0)) & (F.col("offset") <= high))
        part.coalesce(1).write.mode("append").parquet(landing)
        yield messages.where(F.col("offset") <= high)


@pytest.mark.parametrize("grace", [0, 6 * 3600])
def test_small_batches_count_exactly_what_the_replay_counts(spark, tmp_path, grace):
    landing, out, ckpt = (str(tmp_path / name) for name in ("topic", "out", "ckpt"))
    so_far = None
    for batch_id, delivered in enumerate(deliver_topic(spark, landing, 4)):
        before, so_far = so_far, delivered
        records = parse.parse_transactions(parse.feed_from_messages(read_topic_stream(spark, landing)))
        jobs.run(on_time.start_on_time_counts(records, out, ckpt, grace))
        replay = lateness.flag_late(parse.parse_transactions(parse.feed_from_messages(so_far)), grace)
        want = {(r.client_key, r.window_start): r.txn_count for r in lateness.on_time_daily_counts(replay).collect()}
        got = {(r.client_key, r.window_start): r.txn_count for r in on_time.on_time_counts(spark, out).collect()}
        assert got == want
    assert replay.where("late").count() > 0
    last = parse.parse_transactions(parse.feed_from_messages(so_far.exceptAll(before)))
    on_time.count_batch(last, batch_id, out, grace)  # the last batch once more, as after a stop
    assert {(r.client_key, r.window_start): r.txn_count for r in on_time.on_time_counts(spark, out).collect()} == want


def test_state_holds_the_totals_that_the_update_log_shows(spark, tmp_path):
    landing, updates, ckpt = (str(tmp_path / name) for name in ("topic", "updates", "ckpt"))
    assert jobs.totals_in_state(spark, ckpt).count() == 0
    for _ in deliver_topic(spark, landing, 2):
        records = parse.parse_transactions(parse.feed_from_messages(read_topic_stream(spark, landing)))
        jobs.run(jobs.start_totals(records, updates, ckpt))
        view = sorted(map(tuple, jobs.totals_view(spark, updates).collect()))
        assert sorted(map(tuple, jobs.totals_in_state(spark, ckpt).collect())) == view


def test_a_refresh_looks_only_into_batches_after_the_saved_view(spark, tmp_path, monkeypatch):
    updates, views = str(tmp_path / "updates"), str(tmp_path / "views")
    for batch in range(3):
        tables.write_batch(spark.createDataFrame([("a", float(batch)), (f"b{batch}", 1.0)], "key string, total double"), updates, batch)
    tables.refresh_view(spark, updates, views, ["key"], ["total"])
    looked, finished = [], tables._is_finished
    monkeypatch.setattr(tables, "_is_finished", lambda s, path, prefix, n: looked.append((prefix, n)) or finished(s, path, prefix, n))
    tables.write_batch(spark.createDataFrame([("a", 9.0)], "key string, total double"), updates, 3)
    view = {r.key: r.total for r in tables.refresh_view(spark, updates, views, ["key"], ["total"]).collect()}
    assert view == {"a": 9.0, "b0": 1.0, "b1": 1.0, "b2": 1.0}
    assert {n for prefix, n in looked if prefix == "batch_id"} == {3}


@pytest.mark.parametrize("end", ["\u0085", "\u2028"])
def test_line_ends_after_digits_are_no_part_of_a_number(spark, end):
    fields = {"client_number": 4, "account_number": 4, "subaccount_number": 4, "quantity_long": 10, "quantity_short": 10}
    lines = [edit(**{name: "1".zfill(width - 1) + end}) for name, width in fields.items()]
    assert parse.parse_transactions(feed_of(spark, lines), corrected=True).count() == 0
    reasons = feed_of(spark, lines).select(parse.reject_reason(corrected=True).alias("reason")).distinct().collect()
    assert [r.reason for r in reasons] == ["number"]
    fees = statements.fee_statement(feed_of(spark, [edit(broker_fee="14500000000" + end)])).where("fee = 'broker'").first()
    assert (fees.debit, fees.credit, fees.unreadable) == (0, 0, 1)
    assert not spark.range(1).select(text.strict_int_ok(F.lit("12" + end)).alias("ok")).first().ok

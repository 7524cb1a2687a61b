"""Streaming jobs over several deliveries: restarts, retried batches and the update laws."""

import os
import time

import pytest
from pyspark.sql import functions as F

from tests.conftest import SAMPLE_LINE, data_dir
from tradeflow.layout import TOTAL_UPDATE
from tradeflow.operators import aggregates, lateness, parse
from tradeflow.sinks import topic_import
from tradeflow.sources.files import read_text_files_stream
from tradeflow.sources.topic import read_topic_stream
from tradeflow.streaming import jobs, tables

ONE_FILE_PER_BATCH = {"maxFilesPerTrigger": "1"}


@pytest.fixture(scope="module")
def messages(spark):
    return spark.read.parquet(os.path.join(data_dir("sf0.001"), "feed_messages.parquet"))


def deliver(messages, landing, low, high):
    messages.where((F.col("offset") >= low) & (F.col("offset") < high)).coalesce(1).write.mode("append").parquet(landing)


def parsed_batch(messages):
    return parse.parse_transactions(parse.feed_from_messages(messages))


def test_ingest_is_exactly_once_across_runs(spark, messages, tmp_path):
    landing, ingest, ckpt = str(tmp_path / "topic"), str(tmp_path / "ingest"), str(tmp_path / "ckpt")
    deliver(messages, landing, 0, 400)
    deliver(messages, landing, 400, 700)
    jobs.run(jobs.start_ingest(read_topic_stream(spark, landing, options=ONE_FILE_PER_BATCH), ingest, ckpt))
    deliver(messages, landing, 700, 10**9)
    for _ in range(2):
        jobs.run(jobs.start_ingest(read_topic_stream(spark, landing, options=ONE_FILE_PER_BATCH), ingest, ckpt))
    got = jobs.read_records(spark, ingest)
    assert got.count() == parsed_batch(messages).count()
    assert got.select("partition", "offset").distinct().count() == got.count()
    dead = jobs.read_dead_letter(spark, ingest)
    assert dead.count() + got.count() == messages.count()


def test_totals_stream_restart_and_update_laws(spark, messages, tmp_path):
    landing, updates, ckpt = str(tmp_path / "topic"), str(tmp_path / "updates"), str(tmp_path / "ckpt")
    deliver(messages, landing, 0, 300)
    deliver(messages, landing, 300, 600)

    def run_once():
        records = parsed_batch(read_topic_stream(spark, landing, options=ONE_FILE_PER_BATCH))
        jobs.run(jobs.start_totals(records, updates, ckpt))

    run_once()
    deliver(messages, landing, 600, 10**9)
    run_once()
    expected = aggregates.client_product_totals(parsed_batch(messages))
    view = jobs.totals_view(spark, updates)
    assert sorted(view.collect()) == sorted(expected.collect())
    rows = tables.read_batches(spark, updates)
    assert rows.select("batch_id").distinct().count() == 3
    assert rows.groupBy("key", "batch_id").count().where("count > 1").count() == 0


def test_daily_counts_stream_within_bounds(spark, messages, tmp_path):
    landing, updates, ckpt = str(tmp_path / "topic"), str(tmp_path / "updates"), str(tmp_path / "ckpt")
    for low, high in ((0, 250), (250, 500), (500, 750), (750, 10**9)):
        deliver(messages, landing, low, high)
    records = parsed_batch(read_topic_stream(spark, landing, options=ONE_FILE_PER_BATCH))
    jobs.run(jobs.start_daily_counts(records, updates, ckpt))
    got = {(r.client_key, r.window_start): r.txn_count for r in jobs.counts_view(spark, updates).collect()}
    batch = parsed_batch(messages)
    upper = {(r.client_key, r.window_start): r.txn_count for r in aggregates.client_daily_counts(batch).collect()}
    lower = {
        (r.client_key, r.window_start): r.txn_count
        for r in lateness.on_time_daily_counts(lateness.flag_late(batch)).collect()
    }
    assert set(got) <= set(upper)
    assert all(got[k] <= upper[k] for k in got)
    assert all(got.get(k, 0) >= n for k, n in lower.items())
    history = tables.read_batches(spark, updates).orderBy("batch_id").collect()
    seen = {}
    for r in history:
        key = (r.client_key, r.window_start)
        assert r.txn_count >= seen.get(key, 0)
        seen[key] = r.txn_count


def test_upsert_keeps_greatest_offset_and_survives_retries(spark, tmp_path):
    table = str(tmp_path / "totals")
    # Made-up update messages for the test.
    first = spark.createDataFrame(
        [(0, 5, None, "a", 10.0, "t"), (0, 6, None, "b", 1.0, "t")], TOTAL_UPDATE
    )
    second = spark.createDataFrame(
        [(0, 3, None, "a", 99.0, "t"), (0, 9, None, "b", 1.0, "t"), (0, 8, None, "c", -2.0, "t")], TOTAL_UPDATE
    )
    jobs.upsert_batch(first, 0, table, ["key"], ["total"])
    jobs.upsert_batch(second, 1, table, ["key"], ["total"])
    jobs.upsert_batch(second, 1, table, ["key"], ["total"])
    current = tables.read_current_version(spark, table)
    assert sorted((r.key, r.total, r.offset) for r in current.collect()) == [
        ("a", 10.0, 5),
        ("b", 1.0, 9),
        ("c", -2.0, 8),
    ]


def test_import_lines_resumes_without_repeats(spark, tmp_path):
    topic = str(tmp_path / "topic")
    # Made-up file lines for the test.
    rows = [("a.txt", i, f"line a{i}", "2024-01-01 00:00:00") for i in range(1, 6)]
    rows += [("b.txt", i, f"line b{i}", "2024-01-02 00:00:00") for i in range(1, 4)]
    rows += [("c.txt", 1, "", "2024-01-03 00:00:00")]
    lines = spark.createDataFrame(rows, "file_name string, line_number bigint, value string, file_time string")
    lines = lines.withColumn("file_time", F.to_timestamp("file_time"))
    topic_import.import_lines(spark, lines.where("file_name = 'a.txt' and line_number <= 2"), topic, partitions=2)
    topic_import.import_lines(spark, lines, topic, partitions=2)
    topic_import.import_lines(spark, lines, topic, partitions=2)
    published = topic_import.read_published(spark, topic).collect()
    assert sorted((r.file_name, r.line_number) for r in published) == sorted((r[0], r[1]) for r in rows)
    by_partition = {}
    for r in published:
        by_partition.setdefault(r.partition, []).append(r)
    for part in by_partition.values():
        part.sort(key=lambda r: r.offset)
        assert [r.offset for r in part] == list(range(len(part)))
        for earlier, later in zip(part, part[1:]):
            if earlier.file_name == later.file_name:
                assert earlier.line_number < later.line_number
    assert {bytes(r.value).decode() for r in published if r.file_name == "a.txt"} == {f"line a{i}" for i in range(1, 6)}


def test_incremental_file_ingest_reads_each_file_once(spark, tmp_path):
    landing, ingest, ckpt = tmp_path / "incoming", str(tmp_path / "ingest"), str(tmp_path / "ckpt")
    landing.mkdir()
    good = SAMPLE_LINE
    # Made-up trade files for the test: a header, two trades and a blank line.
    (landing / "one.txt").write_text(f"HDR TRADES 20271216\n{good}\n\n{good}\n")
    jobs.run(jobs.start_file_ingest(read_text_files_stream(spark, str(landing)), ingest, ckpt))
    (landing / "two.txt").write_text(f"{good}\n")
    jobs.run(jobs.start_file_ingest(read_text_files_stream(spark, str(landing)), ingest, ckpt))
    jobs.run(jobs.start_file_ingest(read_text_files_stream(spark, str(landing)), ingest, ckpt))
    got = sorted((os.path.basename(r.file_name), r.line_number) for r in jobs.read_file_records(spark, ingest).collect())
    assert got == [("one.txt", 2), ("one.txt", 4), ("two.txt", 1)]
    rejects = sorted((os.path.basename(r.file_name), r.line_number, r.reason) for r in jobs.read_file_rejects(spark, ingest).collect())
    assert rejects == [("one.txt", 1, "length"), ("one.txt", 3, "length")]


def test_many_new_files_are_looked_up_in_few_tasks(spark, tmp_path, monkeypatch):
    landing, ingest, ckpt = tmp_path / "incoming", str(tmp_path / "ingest"), str(tmp_path / "ckpt")
    landing.mkdir()
    few, queries, run = 2 * spark.sparkContext.defaultParallelism, [], jobs.run
    monkeypatch.setattr(jobs, "run", lambda query: (queries.append(str(query.runId)), run(query)))
    # Made-up trade files for the test, more than are looked up without any task.
    names = [f"{i:03d}.txt" for i in range(few + 40)]
    for name in names:
        (landing / name).write_text(f"{SAMPLE_LINE}\n")
    for _ in range(2):
        jobs.ingest_files_once(spark, str(landing), ingest, ckpt)
    assert sorted(os.path.basename(r.file_name) for r in jobs.read_file_records(spark, ingest).collect()) == names
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for q in queries for job in tracker.getJobIdsForGroup(q) for s in tracker.getJobInfo(job).stageIds]
    lookups = [stage.numTasks for stage in stages if stage]
    assert lookups and max(lookups) <= few


def test_views_read_finished_batches_and_refresh_incrementally(spark, tmp_path):
    updates, views = str(tmp_path / "updates"), str(tmp_path / "views")
    # Made-up update batches for the test.
    tables.write_batch(spark.createDataFrame([("a", 1.0), ("b", 2.0)], "key string, total double"), updates, 0)
    tables.write_batch(spark.createDataFrame([("a", 5.0)], "key string, total double"), updates, 1)
    first = sorted(tuple(r) for r in tables.refresh_view(spark, updates, views, ["key"], ["total"]).collect())
    assert first == [("a", 5.0), ("b", 2.0)]
    tables.write_batch(spark.createDataFrame([("b", -3.0), ("c", 0.0)], "key string, total double"), updates, 2)
    second = sorted(tuple(r) for r in tables.refresh_view(spark, updates, views, ["key"], ["total"]).collect())
    assert second == [("a", 5.0), ("b", -3.0), ("c", 0.0)]
    assert tables.finished_versions(spark, views) == [1, 2]
    assert sorted(tuple(r) for r in jobs.totals_view(spark, updates).collect()) == second
    os.remove(os.path.join(updates, "batch_id=2", "_SUCCESS"))
    assert sorted(tuple(r) for r in jobs.totals_view(spark, updates).collect()) == first


def test_ingest_writes_avro_records(spark, messages, tmp_path):
    from tradeflow.sinks.files import AVRO_FORMAT

    landing, ingest, ckpt = str(tmp_path / "topic"), str(tmp_path / "ingest"), str(tmp_path / "ckpt")
    deliver(messages, landing, 0, 10**9)
    jobs.run(jobs.start_ingest(read_topic_stream(spark, landing), ingest, ckpt, fmt=AVRO_FORMAT))
    columns = ["partition", "offset", "timestamp", "externalNumber", "transactionAmount", "clientInformation", "productInformation"]
    got = jobs.read_records(spark, ingest, fmt=AVRO_FORMAT).select(*columns)
    assert sorted(got.collect()) == sorted(parsed_batch(messages).select(*columns).collect())


def test_total_update_metrics_in_progress(spark, messages, tmp_path):
    landing, updates, ckpt = str(tmp_path / "topic"), str(tmp_path / "updates"), str(tmp_path / "ckpt")
    deliver(messages, landing, 0, 10**9)
    records = parsed_batch(read_topic_stream(spark, landing))
    query = jobs.start_totals(records, updates, ckpt, metrics_name="total_updates")
    jobs.run(query)
    metrics = [p["observedMetrics"]["total_updates"] for p in query.recentProgress if p.get("observedMetrics")]
    assert metrics
    written = tables.read_batches(spark, updates)
    assert metrics[-1]["updates"] == written.count()
    assert metrics[-1]["min_total"] == written.agg(F.min("total")).collect()[0][0]
    assert metrics[-1]["max_total"] == written.agg(F.max("total")).collect()[0][0]
    table = jobs.update_metrics(spark, updates).collect()
    assert [(r.updates, r.min_total, r.max_total) for r in table] == [
        (m["updates"], m["min_total"], m["max_total"]) for m in metrics
    ]


def test_text_file_lines_keep_blank_lines_and_split_crlf(spark, tmp_path):
    from tradeflow.sources.files import read_text_files

    folder = tmp_path / "files"
    folder.mkdir()
    # Made-up text files for the test.
    (folder / "crlf.txt").write_bytes(b"a\r\nb\r\n\r\n")
    (folder / "lf.txt").write_bytes(b"x\n\ny")
    (folder / "empty.txt").write_bytes(b"")
    got = sorted(
        (os.path.basename(r.file_name), r.line_number, r.value) for r in read_text_files(spark, str(folder)).collect()
    )
    assert got == [
        ("crlf.txt", 1, "a"),
        ("crlf.txt", 2, "b"),
        ("crlf.txt", 3, ""),
        ("lf.txt", 1, "x"),
        ("lf.txt", 2, ""),
        ("lf.txt", 3, "y"),
    ]


def test_large_text_file_is_split_and_numbered_exactly(spark, tmp_path):
    from tradeflow.sources.files import read_text_files

    folder = tmp_path / "files"
    folder.mkdir()
    # Made-up text for the test: numbered lines with blank lines among them.
    lines = [("" if i % 7 == 0 else f"line {i}") for i in range(3000)]
    (folder / "big.txt").write_text("\n".join(lines) + "\n")
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        df = read_text_files(spark, str(folder))
        assert df.rdd.getNumPartitions() > 1
        got = sorted((r.line_number, r.value) for r in df.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == [(i + 1, text) for i, text in enumerate(lines)]


def test_all_outputs_from_one_parse_across_deliveries(spark, messages, tmp_path):
    landing, ingest = str(tmp_path / "topic"), str(tmp_path / "ingest")
    totals_out, counts_out = str(tmp_path / "totals"), str(tmp_path / "counts")

    def run_all():
        jobs.run(jobs.start_ingest(read_topic_stream(spark, landing), ingest, str(tmp_path / "ckpt_ingest")))
        totals = jobs.start_totals(jobs.stream_records(spark, ingest), totals_out, str(tmp_path / "ckpt_totals"))
        counts = jobs.start_daily_counts(jobs.stream_records(spark, ingest), counts_out, str(tmp_path / "ckpt_counts"))
        jobs.run(totals)
        jobs.run(counts)

    deliver(messages, landing, 0, 500)
    run_all()
    deliver(messages, landing, 500, 10**9)
    run_all()
    batch = parsed_batch(messages)
    assert sorted(jobs.totals_view(spark, totals_out).collect()) == sorted(
        aggregates.client_product_totals(batch).collect()
    )
    upper = {(r.client_key, r.window_start): r.txn_count for r in aggregates.client_daily_counts(batch).collect()}
    lower = {
        (r.client_key, r.window_start): r.txn_count
        for r in lateness.on_time_daily_counts(lateness.flag_late(batch)).collect()
    }
    got = {(r.client_key, r.window_start): r.txn_count for r in jobs.counts_view(spark, counts_out).collect()}
    assert all(lower.get(k, 0) <= n <= upper[k] for k, n in got.items())
    assert all(got.get(k, 0) >= n for k, n in lower.items())
    records = jobs.read_records(spark, ingest)
    assert records.count() == batch.count()
    assert jobs.read_dead_letter(spark, ingest).count() == messages.count() - batch.count()


def test_streams_over_an_empty_topic_give_empty_outputs(spark, tmp_path):
    from tradeflow.layout import TOPIC_MESSAGE

    landing = str(tmp_path / "topic")
    spark.createDataFrame([], TOPIC_MESSAGE).write.parquet(landing)
    ingest, totals_out, counts_out = str(tmp_path / "ingest"), str(tmp_path / "totals"), str(tmp_path / "counts")
    jobs.run(jobs.start_ingest(read_topic_stream(spark, landing), ingest, str(tmp_path / "c1")))
    assert jobs.read_records(spark, ingest).count() == 0
    assert jobs.read_dead_letter(spark, ingest).count() == 0
    jobs.run(jobs.start_totals(jobs.stream_records(spark, ingest), totals_out, str(tmp_path / "c2")))
    jobs.run(jobs.start_daily_counts(jobs.stream_records(spark, ingest), counts_out, str(tmp_path / "c3")))
    assert jobs.totals_view(spark, totals_out).count() == 0
    assert jobs.counts_view(spark, counts_out).count() == 0
    assert tables.read_current_version(spark, str(tmp_path / "merged"), "key string, total double").count() == 0


def test_a_retried_batch_replaces_its_rows(spark, tmp_path):
    updates = str(tmp_path / "updates")
    # Made-up update rows for the test.
    first_try = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "key string, total double")
    retry = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "key string, total double")
    tables.write_batch(first_try, updates, 7)
    tables.write_batch(retry, updates, 7)
    rows = tables.read_batches(spark, updates).collect()
    assert sorted((r.key, r.total, r.batch_id) for r in rows) == [("a", 1.0, 7), ("b", 2.0, 7)]


def test_upsert_keeps_only_recent_versions_it_wrote(spark, tmp_path):
    landing, table = str(tmp_path / "log"), str(tmp_path / "table")
    # Made-up update messages for the test, delivered as three files.
    for batch, rows in enumerate([[(1, "a", 1.0)], [(2, "a", 2.0), (3, "b", 5.0)], [(4, "b", 6.0)]]):
        spark.createDataFrame([(0, o, None, k, t, "t") for o, k, t in rows], TOTAL_UPDATE).coalesce(1).write.mode(
            "append"
        ).parquet(landing)
    stream = spark.readStream.schema(TOTAL_UPDATE).option("maxFilesPerTrigger", 1).parquet(landing)
    jobs.run(jobs.start_upsert(stream, table, str(tmp_path / "ckpt"), ["key"], ["total"], keep_versions=2))
    assert tables.finished_versions(spark, table) == [1, 2]
    current = tables.read_current_version(spark, table)
    assert sorted((r.key, r.total, r.offset) for r in current.collect()) == [("a", 2.0, 2), ("b", 6.0, 4)]


def test_trade_stream_service_keeps_up_with_new_deliveries(spark, messages, tmp_path):
    landing, out = str(tmp_path / "topic"), str(tmp_path / "service")
    deliver(messages, landing, 0, 600)
    queries = jobs.start_trade_stream(spark, read_topic_stream(spark, landing), out, trigger={"processingTime": "1 second"})
    try:
        for name in ("ingest", "totals", "counts"):
            queries[name].processAllAvailable()
        deliver(messages, landing, 600, 10**9)
        for name in ("ingest", "totals", "counts"):
            queries[name].processAllAvailable()
    finally:
        for query in queries.values():
            query.stop()
    batch = parsed_batch(messages)
    assert sorted(jobs.totals_view(spark, f"{out}/total_updates").collect()) == sorted(
        aggregates.client_product_totals(batch).collect()
    )
    upper = {(r.client_key, r.window_start): r.txn_count for r in aggregates.client_daily_counts(batch).collect()}
    got = jobs.counts_view(spark, f"{out}/count_updates").collect()
    assert got and all(r.txn_count <= upper[(r.client_key, r.window_start)] for r in got)


def test_file_older_than_the_newest_by_a_month_is_read(spark, tmp_path):
    landing, ingest, ckpt = tmp_path / "incoming", str(tmp_path / "ingest"), str(tmp_path / "ckpt")
    landing.mkdir()
    for name, age_days in (("new.txt", 0), ("old.txt", 30)):
        (landing / name).write_text(SAMPLE_LINE + "\n")
        then = time.time() - age_days * 86400
        os.utime(landing / name, (then, then))
        jobs.run(jobs.start_file_ingest(read_text_files_stream(spark, str(landing)), ingest, ckpt))
    names = sorted(os.path.basename(r.file_name) for r in jobs.read_file_records(spark, ingest).collect())
    assert names == ["new.txt", "old.txt"]


def test_metrics_cover_more_batches_than_progress_reports(spark, messages, tmp_path):
    updates = str(tmp_path / "updates")
    for batch in range(120):
        os.makedirs(f"{updates}/batch_id={batch}")
        if batch % 60 == 0:
            tables.write_batch(spark.createDataFrame([("a", float(batch))], "key string, total double"), updates, batch)
    rows = jobs.update_metrics(spark, updates).collect()
    assert sorted((r.batch_id, r.updates, r.max_total) for r in rows) == [(0, 1, 0.0), (60, 1, 60.0)]


@pytest.mark.parametrize("stopped_at", ["publish_folder", "planned_messages", "write_version"])
def test_stopped_import_keeps_offsets_and_sends_lines_once(spark, tmp_path, monkeypatch, stopped_at):
    topic = str(tmp_path / "topic")
    # Made-up file lines; the second file is dated earlier and arrives after the run stopped.
    rows = [("b.txt", i, f"line b{i}", "2024-01-02 00:00:00") for i in range(1, 4)]
    late = [("a.txt", i, f"line a{i}", "2024-01-01 00:00:00") for i in range(1, 3)]

    def lines(data):
        return spark.createDataFrame(data, "file_name string, line_number bigint, value string, file_time string").withColumn(
            "file_time", F.to_timestamp("file_time")
        )

    def stop(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch:
        patch.setattr(topic_import, stopped_at, stop)
        with pytest.raises(InterruptedError):
            topic_import.import_lines(spark, lines(rows), topic, partitions=1)
    seen = {}
    for _ in range(3):
        topic_import.import_lines(spark, lines(rows + late), topic, partitions=1)
        for r in topic_import.read_published(spark, topic).collect():
            assert seen.setdefault(r.offset, (r.file_name, r.line_number)) == (r.file_name, r.line_number)
    assert sorted(seen) == list(range(5)) and len(set(seen.values())) == 5

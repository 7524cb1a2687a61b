"""Metrics that outlive a stream, and views that read each batch once."""

import os
import time

from tradeflow.streaming import jobs, tables
from tradeflow.streaming.observe import MetricsKeeper, stored_metrics

TOTALS = "key string, total double"
COUNTS = "client_key string, window_start timestamp, window_end timestamp, txn_count bigint"


def amounts(spark, folder, rows):
    """Made-up totals to carry over, as one more file of a stream."""
    spark.createDataFrame(rows, TOTALS).coalesce(1).write.mode("append").parquet(folder)


def run_totals(spark, root):
    nothing = jobs.stream_records(spark, f"{root}/ingest")
    jobs.run(jobs.start_totals(nothing, f"{root}/updates", f"{root}/ckpt", carried_over=jobs.saved_totals_stream(spark, f"{root}/amounts")))


def kept(spark, folder, count):
    """The stored metrics, once Spark has reported ``count`` batches."""
    for _ in range(100):
        if len(tables.batch_ids(spark, folder)) >= count:
            break
        time.sleep(0.1)
    return sorted(map(tuple, stored_metrics(spark, folder).collect()))


def test_metrics_survive_a_restart_without_the_update_log(spark, tmp_path):
    root, metrics = str(tmp_path), str(tmp_path / "metrics")
    os.makedirs(f"{root}/ingest")
    expected = [(0, 2, -2.0, 5.0), (1, 1, 6.5, 6.5)]
    for batch, rows in enumerate([[("a", 5.0), ("b", -2.0)], [("a", 1.5)]]):
        amounts(spark, f"{root}/amounts", rows)
        keeper = MetricsKeeper(spark, metrics)  # each run of the service has a new one
        spark.streams.addListener(keeper)
        try:
            run_totals(spark, root)
            assert kept(spark, metrics, batch + 1) == expected[: batch + 1]
        finally:
            spark.streams.removeListener(keeper)
    amounts(spark, f"{root}/amounts", [("c", 0.25)])
    run_totals(spark, root)  # nobody listens: this batch's metrics come from its updates
    os.remove(f"{root}/updates/batch_id=0/_SUCCESS")  # the log of known batches is not looked into
    got = sorted(map(tuple, jobs.update_metrics(spark, f"{root}/updates", metrics).collect()))
    assert got == [*expected, (2, 1, 0.25, 0.25)]
    assert stored_metrics(spark, f"{root}/none").count() == 0


def test_count_views_read_new_batches_only(spark, tmp_path):
    updates, saved = str(tmp_path / "updates"), str(tmp_path / "views")
    day = "timestamp'2024-01-01', timestamp'2024-01-02'"
    assert jobs.counts_view(spark, updates, saved).count() == 0
    tables.write_batch(spark.sql(f"select * from values ('x', {day}, 1L), ('y', {day}, 4L) as t({', '.join(c.split()[0] for c in COUNTS.split(', '))})"), updates, 0)
    assert {r.client_key: r.txn_count for r in jobs.counts_view(spark, updates, saved).collect()} == {"x": 1, "y": 4}
    os.rename(f"{updates}/batch_id=0", f"{tmp_path}/archived")  # batches already in a view may be moved away
    tables.write_batch(spark.sql(f"select * from values ('x', {day}, 3L) as t({', '.join(c.split()[0] for c in COUNTS.split(', '))})"), updates, 1)
    for _ in range(2):
        assert {r.client_key: r.txn_count for r in jobs.counts_view(spark, updates, saved).collect()} == {"x": 3, "y": 4}

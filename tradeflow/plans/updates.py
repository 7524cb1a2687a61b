"""Batch jobs over the totals and daily count update logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import reports, snapshots
from tradeflow.session import read_table, report_dir, run_dir
from tradeflow.sinks import files as sinks
from tradeflow.streaming import tables


def total_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "total_updates")


def count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "count_updates")


def totals_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current total of every key: the value of its message with the greatest offset."""
    return snapshots.latest_by_offset(total_updates(spark, data_dir), ["key"], ["total"])


def counts_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current count of every client and day: its message with the greatest offset."""
    return snapshots.latest_by_offset(
        count_updates(spark, data_dir), ["client_key", "window_start"], ["window_end", "txn_count"]
    )


def totals_json_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every current total as one JSON object of key to total."""
    return reports.totals_json(totals_snapshot(spark, data_dir))


def totals_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the CSV report with one line per key and its current total; return the lines."""
    path = report_dir(spark, "totals_csv_report")
    sinks.write_csv_report(reports.report_lines(totals_snapshot(spark, data_dir)), path)
    return sinks.read_csv_report(spark, path)


def totals_snapshot_incremental(spark: SparkSession, data_dir: str, cut: DataFrame | None = None) -> DataFrame:
    """Save a snapshot up to a cut, then refresh it with only the later messages.

    ``cut`` holds (partition, cut_offset); by default the median offset of
    each partition.  The saved snapshot is stored with the offsets it covers
    (``covered_through`` per partition), and the refresh reads only messages
    after them.
    """
    updates = total_updates(spark, data_dir)
    cut = snapshots.median_offset_cut(updates) if cut is None else cut
    out = run_dir(spark, "totals_snapshot_incremental")
    cut.select("partition", (F.col("cut_offset") - 1).alias("covered_through")).write.parquet(f"{out}/coverage")
    coverage = spark.read.parquet(f"{out}/coverage")
    early = snapshots.offsets_covered(updates, coverage)
    snapshots.latest_by_offset(early, ["key"], ["total"], keep_position=True).write.parquet(f"{out}/snapshot")
    saved = spark.read.parquet(f"{out}/snapshot")
    refreshed = snapshots.apply_later_updates(saved, coverage, updates, ["key"], ["total"])
    return refreshed.select("key", "total")


def _coverage(updates: DataFrame, cuts: dict[int, int] | None) -> DataFrame:
    """The last offset that counts in each partition: ``cuts``, or half the partition's greatest offset."""
    if cuts is not None:
        return updates.sparkSession.createDataFrame(list(cuts.items()), "partition int, covered_through bigint")
    half = F.floor(F.max("offset") / 2).cast("bigint")
    return updates.groupBy("partition").agg(half.alias("covered_through"))


def totals_as_of(spark: SparkSession, data_dir: str, cuts: dict[int, int] | None = None) -> DataFrame:
    """The total of every key as of an earlier position in the log, to reproduce a past report exactly.

    ``cuts`` maps a topic partition to the last offset that counts; partitions
    it does not name have no part in the result.  By default each partition is
    cut at half its greatest offset.  Later messages never change the result.
    """
    updates = total_updates(spark, data_dir)
    return snapshots.latest_by_offset(snapshots.offsets_covered(updates, _coverage(updates, cuts)), ["key"], ["total"])


def compact_log(updates: DataFrame, log: str, cuts: dict[int, int] | None = None) -> DataFrame:
    """Store a totals update log without its superseded messages as the newest version under ``log``; return it.

    Of the messages at or below their partition's cut (``cuts``, by default
    half its greatest offset) only each key's last one stays.  ``updates`` may
    be the version stored there so far: readers
    (:func:`tradeflow.streaming.tables.read_current_version`) keep getting it
    until the new one is complete, also if the run fails.
    """
    spark = updates.sparkSession
    version = tables.next_version(spark, log)
    tables.write_version(snapshots.compacted(updates, _coverage(updates, cuts), ["key"]), log, version)
    return spark.read.schema(updates.schema).parquet(f"{log}/version={version}")


def compact_total_updates(spark: SparkSession, data_dir: str, cuts: dict[int, int] | None = None) -> DataFrame:
    """Shrink the totals update log; current totals, and reports as of a position above the cuts, stay the same."""
    log = compact_log(total_updates(spark, data_dir), f"{run_dir(spark, 'compact_total_updates')}/log", cuts)
    return log.select("topic", "partition", "offset", "timestamp", "key", "total")


def hourly_report_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each hourly totals report changes: report_time, key, total.

    The service rewrites its totals report at the top of every UTC hour.  Per
    key, one row for each report whose total differs from that key's previous
    report (or that first lists the key), with the total it shows.  The whole
    report at any hour is each key's latest row at or before it
    (:func:`tradeflow.operators.snapshots.report_as_of`), so every past report
    can be reproduced without storing each one in full.
    """
    return snapshots.report_changes(total_updates(spark, data_dir))

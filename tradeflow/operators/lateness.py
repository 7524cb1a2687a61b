"""Replay of the windowed stream's late-record rule, exactly and in parallel.

The count stream keeps a day open until stream time — the greatest message
time seen so far in the topic partition — reaches the day's end (plus an
optional grace).  A message whose day had closed when it arrived is left out
of the counts; the totals never drop anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.operators.aggregates import keyed_counts, with_day_window
from tradeflow.operators.scan import running_aggregate


def with_stream_time(records: DataFrame, *, block_rows: int | None = None) -> DataFrame:
    """Add ``stream_time``: the greatest timestamp at smaller offsets of the same partition.

    Null for the first message of a partition.  Only rows present in
    ``records`` move stream time, so pass valid records only.
    """
    return running_aggregate(
        records, ["partition"], "timestamp", "max", "stream_time", inclusive=False, block_rows=block_rows
    )


def day_keyed(records: DataFrame) -> DataFrame:
    """The columns the late-record rule needs: position, time, client struct and UTC day window."""
    return with_day_window(records.select("partition", "offset", "timestamp", "clientInformation"))


def flag_late(records: DataFrame, grace_seconds: int = 0, *, block_rows: int | None = None) -> DataFrame:
    """Records' position, client struct, UTC day window, ``stream_time`` and ``late``.

    ``late`` is true when stream time before the message is at or after its
    window end plus ``grace_seconds``.
    """
    return flag_late_keyed(day_keyed(records), grace_seconds, block_rows=block_rows)


def flag_late_keyed(keyed: DataFrame, grace_seconds: int = 0, *, block_rows: int | None = None) -> DataFrame:
    """As :func:`flag_late`, over the columns of :func:`day_keyed`."""
    timed = with_stream_time(keyed, block_rows=block_rows)
    deadline = F.unix_micros("window_end") + F.lit(grace_seconds * 1_000_000)
    late = F.coalesce(F.unix_micros("stream_time") >= deadline, F.lit(False))
    return timed.withColumn("late", late)


def on_time_daily_counts(flagged: DataFrame) -> DataFrame:
    """Daily counts per client over the messages that were not late, keyed by the client's JSON text."""
    counts = (
        flagged.where(~F.col("late"))
        .groupBy("clientInformation", "window_start")
        .agg(F.count(F.lit(1)).alias("txn_count"))
    )
    return keyed_counts(counts)


def late_per_day(flagged: DataFrame) -> DataFrame:
    """Per UTC day: messages counted, messages dropped as late, and the worst lateness in seconds."""
    lateness = F.floor((F.unix_micros("stream_time") - F.unix_micros("window_end")) / 1_000_000)
    return flagged.groupBy("window_start").agg(
        F.count(F.when(~F.col("late"), 1)).alias("counted"),
        F.count(F.when(F.col("late"), 1)).alias("dropped"),
        F.max(F.when(F.col("late"), lateness)).cast("bigint").alias("max_lateness_seconds"),
    )

"""Current values from an update log: the message with the greatest offset wins.

``max_by`` is an ordinary aggregate, so Spark reduces each key map-side
before the shuffle; a key with many updates costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_by_offset(updates: DataFrame, keys: list[str], values: list[str], keep_position: bool = False) -> DataFrame:
    """One row per key with the values of its message at the greatest (offset, partition).

    A resend of an older value at a later offset wins; timestamps do not decide.
    """
    # Offsets alone order the messages of one topic partition, so each key and
    # partition is first reduced with a long ordering, which Spark runs as a hash
    # aggregate.  The (offset, partition) struct, which needs a sort-based
    # aggregate, then only compares one row per key and topic partition.
    per_partition = updates.groupBy(*keys, "partition").agg(
        F.max("offset").alias("offset"), *[F.max_by(v, "offset").alias(v) for v in values]
    )
    carried = [*values, "partition", "offset"]
    latest = per_partition.groupBy(*keys).agg(
        F.max_by(F.struct(*carried), F.struct("offset", "partition")).alias("_latest")
    )
    out = [*values, "partition", "offset"] if keep_position else values
    return latest.select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in out])


def offsets_covered(updates: DataFrame, coverage: DataFrame) -> DataFrame:
    """Messages at or below each partition's ``covered_through`` offset.

    ``coverage`` has one row per topic partition, so broadcasting it is
    bounded by the partition count.
    """
    joined = updates.join(F.broadcast(coverage), "partition")
    return joined.where(F.col("offset") <= F.col("covered_through")).drop("covered_through")


def compacted(updates: DataFrame, coverage: DataFrame, keys: list[str]) -> DataFrame:
    """An update log without the messages that a later one at or below ``covered_through`` replaces.

    Messages above their partition's ``covered_through`` all stay, as do those
    of partitions that ``coverage`` lacks.  Columns and their values are unchanged.
    """
    placed = updates.join(F.broadcast(coverage), "partition", "left")
    covered = F.coalesce(F.col("offset") <= F.col("covered_through"), F.lit(False))
    values = [name for name in updates.columns if name not in (*keys, "partition", "offset")]
    latest = latest_by_offset(placed.where(covered), keys, values, keep_position=True)
    return placed.where(~covered).select(*updates.columns).unionByName(latest)


def median_offset_cut(updates: DataFrame) -> DataFrame:
    """A cut at the approximate median offset of each partition: partition, cut_offset.

    One row per topic partition, so it is small whatever the log's size.
    """
    return updates.groupBy("partition").agg(F.percentile_approx("offset", 0.5).cast("bigint").alias("cut_offset"))


def _may_be_later(coverage: DataFrame) -> Column:
    """A test on literals that every message after ``coverage`` passes; collects one row per topic partition."""
    covered = [row for row in coverage.collect() if row["partition"] is not None and row["covered_through"] is not None]
    if not covered:
        return F.lit(True)
    known = F.col("partition").isin([row["partition"] for row in covered])
    return (F.col("offset") > min(row["covered_through"] for row in covered)) | ~known | F.col("partition").isNull()


def apply_later_updates(
    snapshot: DataFrame, coverage: DataFrame, updates: DataFrame, keys: list[str], values: list[str]
) -> DataFrame:
    """Refresh a saved snapshot with the messages after the offsets it covers.

    ``snapshot`` holds keys, values, partition and offset; ``coverage`` holds
    partition and covered_through (every offset at or below it is already in
    the snapshot).  Only later messages are applied; applying them twice changes
    nothing, because the greatest offset still wins.  The smallest covered
    offset reaches the scan as a literal, so files of older messages are skipped.
    """
    later = (
        updates.where(_may_be_later(coverage)).join(F.broadcast(coverage), "partition", "left")
        .where(F.col("covered_through").isNull() | (F.col("offset") > F.col("covered_through")))
        .select(*keys, *values, "partition", "offset")
    )
    merged = snapshot.select(*keys, *values, "partition", "offset").unionByName(later)
    return latest_by_offset(merged, keys, values, keep_position=True)


#: Microseconds in one hour, the interval of the scheduled totals report.
HOUR_MICROS = 3_600_000_000


def next_report_time(ts: Column, every_micros: int = HOUR_MICROS) -> Column:
    """The first report time after ``ts``: the next multiple of ``every_micros`` since the epoch (UTC).

    A message stamped exactly on a report time is first shown by the next report.
    """
    micros = F.unix_micros(ts)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(every_micros)) + F.lit(every_micros))


def report_changes(
    updates: DataFrame, key: str = "key", value: str = "total", every_micros: int = HOUR_MICROS
) -> DataFrame:
    """What each scheduled report changes: report_time, key, value.

    A report at time H shows, per key, the value of its update with the
    greatest (offset, partition) among messages stamped before H.  One row is
    returned per key and report time at which that value differs from the
    key's previous report (or the key first appears).

    Updates are first reduced to one row per key and report interval (an
    ordinary aggregate, combined map-side), so a busy key costs at most one
    row per interval in the following per-key window, however many updates
    it receives.
    """
    latest = F.struct(F.col("offset").alias("o"), F.col("partition").alias("p"), F.col(value).alias("v"))
    per_interval = updates.groupBy(key, next_report_time(F.col("timestamp"), every_micros).alias("report_time")).agg(
        F.max(latest).alias("_last")
    )
    by_key = Window.partitionBy(key).orderBy("report_time")
    shown = per_interval.select(
        key,
        "report_time",
        F.max("_last").over(by_key.rowsBetween(Window.unboundedPreceding, 0)).getField("v").alias(value),
    )
    changed = shown.withColumn("_previous", F.lag(value).over(by_key))
    return changed.where(~F.col(value).eqNullSafe(F.col("_previous"))).select("report_time", key, value)


def report_as_of(changes: DataFrame, as_of: Column, key: str = "key", value: str = "total") -> DataFrame:
    """The whole report at time ``as_of`` from :func:`report_changes`: each key's latest change at or before it."""
    return (
        changes.where(F.col("report_time") <= as_of)
        .groupBy(key)
        .agg(F.max_by(value, "report_time").alias(value))
    )

"""Alerts on positions beyond a limit, raised from the totals update log as it grows.

An alert is an unbroken run of one key's updates that are all over the limit.
Runs are numbered with a running count, so a busy key's updates are spread over
tasks.  Alerts still open after a batch are carried to the next one; a topic
partition's messages must arrive in offset order, as a topic delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.operators.scan import running_aggregate
from tradeflow.streaming import tables

_STARTED = "key string, start_offset bigint, started_at timestamp, updates bigint, peak double"
ALERTS = f"{_STARTED}, end_offset bigint, ended_at timestamp"
_COLUMNS = ("key", "start_offset", "started_at", "end_offset", "ended_at", "updates", "peak")


def over_limit_runs(updates: DataFrame, limit: float) -> DataFrame:
    """Per key and number of earlier updates within the limit: the updates over it, and the one that ends them.

    A run without an update over the limit has 0 ``updates`` and no start.
    """
    over = F.coalesce(F.abs("total") > limit, F.lit(False))
    placed = running_aggregate(
        updates.select("partition", "offset", "timestamp", "key", "total"), ["key"], F.when(~over, 1), "count", "run", inclusive=False
    )
    first, end = F.when(over, F.col("offset")), F.when(~over, F.col("offset"))
    return placed.groupBy("key", "run").agg(
        F.min(first).alias("start_offset"),
        F.min_by("timestamp", first).alias("started_at"),
        F.max(end).alias("end_offset"),
        F.max_by("timestamp", end).alias("ended_at"),
        F.count_if(over).alias("updates"),
        F.max(F.when(over, F.abs("total"))).alias("peak"),
    )


def watch_batch(batch: DataFrame, batch_id: int, out: str, limit: float) -> None:
    """Write the alerts that a batch starts, continues or ends; a repeated batch replaces what it wrote.

    ``out/alerts`` has them per batch, ``out/open`` the alerts open after each
    batch: at most one row per key.
    """
    spark = batch.sparkSession
    before = tables.latest_version(spark, f"{out}/open", before=batch_id)
    runs = over_limit_runs(batch, limit).withColumn("touched", F.lit(True))
    if before is not None:  # an open alert goes on in the key's first run
        carried = spark.read.schema(_STARTED).parquet(f"{out}/open/version={before}")
        carried = carried.withColumn("run", F.lit(0).cast("bigint")).withColumn("touched", F.lit(False))
        runs = runs.unionByName(carried, allowMissingColumns=True)
    alerts = runs.groupBy("key", "run").agg(
        F.min("start_offset").alias("start_offset"),
        F.min_by("started_at", "start_offset").alias("started_at"),
        F.max("end_offset").alias("end_offset"),
        F.max_by("ended_at", "end_offset").alias("ended_at"),
        F.sum("updates").alias("updates"),
        F.max("peak").alias("peak"),
        F.bool_or("touched").alias("touched"),
    )
    alerts = alerts.where(F.col("updates") > 0).persist()
    try:
        tables.write_batch(alerts.where("touched").select(*_COLUMNS), f"{out}/alerts", batch_id)
        still_open = alerts.where(F.col("end_offset").isNull())
        tables.write_version(still_open.select("key", "start_offset", "started_at", "updates", "peak"), f"{out}/open", batch_id)
    finally:
        alerts.unpersist()


def start_limit_watch(
    updates: DataFrame, out: str, checkpoint: str, limit: float, trigger: dict | None = None
) -> StreamingQuery:
    """Watch a totals update stream for positions above ``limit`` or below its negative (see :func:`watch_batch`)."""

    def watch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            watch_batch(batch, batch_id, out, limit)
        finally:
            batch.unpersist()

    writer = updates.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).foreachBatch(watch).start()


def limit_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every alert so far, as its latest batch left it; the end is null while an alert is open."""
    batches = tables.read_batches(spark, f"{out}/alerts", schema=ALERTS)
    return tables.latest_per_key(batches, ["key", "start_offset"], list(_COLUMNS[2:]))

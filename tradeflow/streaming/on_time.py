"""Daily counts of a live stream that leave out exactly the messages a replay leaves out.

Spark's watermark moves once per micro-batch and over all topic partitions, so
how many late messages it drops depends on how the stream was cut.  Here stream
time is kept per topic partition and carried from batch to batch.  A partition's
messages must arrive in offset order, as a topic delivers them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.operators.aggregates import keyed_counts
from tradeflow.operators.lateness import day_keyed, with_stream_time
from tradeflow.streaming import keyed, tables

KEYS, VALUES = ["client_key", "window_start"], ["window_end", "txn_count"]
COUNTS = (
    "client_key string, window_start timestamp, window_end timestamp, txn_count bigint, "
    "partition int, offset bigint, part date"
)
TIMES = "partition bigint, carried timestamp"


def carried_times(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """The greatest message time of each topic partition before a batch: one row per partition."""
    before = tables.latest_version(spark, path, before=batch_id)
    if before is None:
        return spark.createDataFrame([], TIMES)
    return spark.read.schema(TIMES).parquet(f"{path}/version={before}")


def carry_times(records: DataFrame, carried: DataFrame, path: str, batch_id: int) -> None:
    """Keep the greatest message times for the batches after this one."""
    times = records.select(F.col("partition").cast("bigint").alias("partition"), F.col("timestamp").alias("carried"))
    times = times.unionByName(carried).groupBy("partition").agg(F.max("carried").alias("carried"))
    tables.write_version(times.coalesce(1), path, batch_id)


def on_time_rows(records: DataFrame, carried: DataFrame, grace_seconds: int = 0) -> DataFrame:
    """The records whose day was still open when they arrived, with their day's window."""
    timed = with_stream_time(day_keyed(records)).join(F.broadcast(carried), "partition", "left")
    closed = F.unix_micros(F.greatest("stream_time", "carried")) >= F.unix_micros("window_end") + grace_seconds * 1_000_000
    return timed.where(~F.coalesce(closed, F.lit(False)))


def count_batch(records: DataFrame, batch_id: int, out: str, grace_seconds: int = 0) -> None:
    """Add a micro-batch of records to the counts; a repeated batch adds nothing.

    ``out/stream_time`` has, per batch, the greatest message time of each topic
    partition so far.  ``out/counts`` has a row per client and day; its ``offset``
    is the last batch that added to it.
    """
    spark = records.sparkSession
    carried = carried_times(spark, f"{out}/stream_time", batch_id)
    counted = on_time_rows(records, carried, grace_seconds).groupBy("clientInformation", "window_start")
    counted = keyed_counts(counted.agg(F.count(F.lit(1)).alias("txn_count"))).persist()
    try:
        days = [row.day for row in counted.select(keyed.day_part("window_start").alias("day")).distinct().collect()]
        stored = keyed.read_keyed(spark, f"{out}/counts", COUNTS).where(F.col(keyed.PART).isin(days))
        stored = stored.select(*KEYS, F.col("txn_count").alias("so_far"), F.col("offset").alias("last_batch"))
        sums = counted.join(stored, KEYS, "left").where(F.coalesce("last_batch", F.lit(-1)) < batch_id).select(
            *KEYS,
            "window_end",
            (F.col("txn_count") + F.coalesce("so_far", F.lit(0))).alias("txn_count"),
            F.lit(0).alias("partition"),
            F.lit(batch_id).cast("bigint").alias("offset"),
        )
        keyed.merge_batch(sums, batch_id, f"{out}/counts", KEYS, VALUES, keyed.day_part("window_start"))
    finally:
        counted.unpersist()
    carry_times(records, carried, f"{out}/stream_time", batch_id)


def start_on_time_counts(
    records: DataFrame, out: str, checkpoint: str, grace_seconds: int = 0, trigger: dict | None = None
) -> StreamingQuery:
    """Keep exact on-time counts per client and UTC day current from a record stream (see :func:`count_batch`)."""

    def count(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            count_batch(batch, batch_id, out, grace_seconds)
        finally:
            batch.unpersist()

    writer = records.select("partition", "offset", "timestamp", "clientInformation").writeStream
    writer = writer.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).foreachBatch(count).start()


def on_time_counts(spark: SparkSession, out: str) -> DataFrame:
    """The counts so far: ``client_key, window_start, window_end, txn_count``."""
    return keyed.read_keyed(spark, f"{out}/counts", COUNTS).select(*KEYS, *VALUES)

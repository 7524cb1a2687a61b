"""Two outputs of one feed that can be reported as of the same point.

The feed is parsed once into numbered batches of records.  Each output follows
these batches at its own pace and keeps what every batch adds to it apart, under
the batch's number.  The finished numbers are the record of how far an output has
come, so a report takes from both what the slower one has reached.  An output that
stopped goes on after its last finished batch, and a half-written one is replaced.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.layout import RECORD
from tradeflow.operators.parse import feed_from_messages, parse_transactions
from tradeflow.streaming import on_time, tables

RECORDS, NET, TRADES = "records", "net_quantity", "trades"
_RECORD_ROWS = ", ".join(
    ["partition bigint", "offset bigint", "timestamp timestamp"]
    + [f"{name} {RECORD[name].dataType.simpleString()}" for name in ("transactionAmount", "clientInformation")]
)
_ADDED = "client_number int, net_quantity double, trades bigint"


def start_record_batches(messages: DataFrame, out: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Parse a message stream into numbered batches of valid records under ``out``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(batch, f"{out}/{RECORDS}", batch_id)

    records = parse_transactions(feed_from_messages(messages)).select(
        F.col("partition").cast("bigint").alias("partition"), "offset", "timestamp", "transactionAmount", "clientInformation"
    )
    writer = records.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).foreachBatch(write).start()


def reached(spark: SparkSession, out: str, output: str) -> int:
    """The last batch that an output has taken in; -1 if there is none."""
    return tables.latest_batch(spark, f"{out}/{output}")


def _follow(spark: SparkSession, out: str, output: str, added: Callable[[DataFrame, int], DataFrame]) -> int:
    for batch_id in tables.finished_batches(spark, f"{out}/{RECORDS}", after=reached(spark, out, output)):
        records = spark.read.schema(_RECORD_ROWS).parquet(f"{out}/{RECORDS}/batch_id={batch_id}")
        tables.write_batch(added(records, batch_id), f"{out}/{output}", batch_id)
    return reached(spark, out, output)


def follow_net_quantity(spark: SparkSession, out: str) -> int:
    """Take the batches that have arrived into the net quantities; returns the last one taken in."""

    def added(records: DataFrame, _: int) -> DataFrame:
        by_client = records.groupBy(F.col("clientInformation.clientNumber").alias("client_number"))
        return by_client.agg(F.sum("transactionAmount").alias("net_quantity"), F.lit(0).cast("bigint").alias("trades"))

    return _follow(spark, out, NET, added)


def follow_trades(spark: SparkSession, out: str, grace_seconds: int = 0) -> int:
    """Take the batches that have arrived into the trade counts, without late records; returns the last one taken in."""

    def added(records: DataFrame, batch_id: int) -> DataFrame:
        carried = on_time.carried_times(spark, f"{out}/stream_time", batch_id)
        on_time.carry_times(records, carried, f"{out}/stream_time", batch_id)
        counted = on_time.on_time_rows(records, carried, grace_seconds)
        by_client = counted.groupBy(F.col("clientInformation.clientNumber").alias("client_number"))
        return by_client.agg(F.lit(0.0).alias("net_quantity"), F.count(F.lit(1)).alias("trades"))

    return _follow(spark, out, TRADES, added)


def client_report(spark: SparkSession, out: str) -> DataFrame:
    """Per client: net quantity and on-time trades of exactly those batches that both outputs have taken in."""
    upto = min(reached(spark, out, NET), reached(spark, out, TRADES))
    both = tables.read_batches(spark, f"{out}/{NET}", schema=_ADDED).unionByName(
        tables.read_batches(spark, f"{out}/{TRADES}", schema=_ADDED)
    )
    return both.where(F.col("batch_id") <= upto).groupBy("client_number").agg(
        F.sum("net_quantity").alias("net_quantity"), F.sum("trades").alias("trades")
    )

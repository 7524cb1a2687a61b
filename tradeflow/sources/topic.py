"""The trade topic as a batch or streaming DataFrame.

With Spark's Kafka connector on the classpath, ``format="kafka"`` reads the
broker from the earliest offset.  Otherwise a folder of Parquet files with
Kafka's columns stands in for the topic; the schema is always given, never
inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.layout import TOPIC_MESSAGE
from tradeflow.operators.parse import feed_from_messages
from tradeflow.session import ANY_AGE


def read_topic(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None) -> DataFrame:
    """Read a whole topic as a batch DataFrame of Kafka-shaped messages."""
    if fmt == "kafka":
        return spark.read.format("kafka").options(startingOffsets="earliest", **(options or {})).load()
    return spark.read.schema(TOPIC_MESSAGE).options(**(options or {})).parquet(path)


def read_topic_stream(
    spark: SparkSession,
    folder: str,
    pattern: str | None = None,
    fmt: str = "parquet",
    options: dict | None = None,
) -> DataFrame:
    """Stream a topic from its earliest message.

    For the Parquet stand-in, ``folder`` receives message files and
    ``pattern`` optionally restricts which file names belong to the topic.
    """
    if fmt == "kafka":
        return spark.readStream.format("kafka").options(startingOffsets="earliest", **(options or {})).load()
    reader = spark.readStream.schema(TOPIC_MESSAGE).options(**(ANY_AGE | (options or {})))
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def topic_feed(messages: DataFrame) -> DataFrame:
    """The feed of a topic: value as UTF-8 text, timestamp, partition, offset."""
    return feed_from_messages(messages)

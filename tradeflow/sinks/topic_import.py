"""Publish the lines of trade text files as messages on the input topic, resumably.

Every line becomes one message whose value is the line's UTF-8 bytes, with
no key.  A file is assigned to one topic partition, and within a partition
its lines keep their order at consecutive offsets.

The job remembers how far it read each file: each run writes its plan (one
row per file) to ``<topic>/plans/run=<n>``, its messages to
``<topic>/messages/run=<n>`` and then a new version of the read positions,
``<topic>/positions/version=<n>`` (file, topic partition, last line read,
offset of that line).  A run starts from the newest finished
positions, so lines already published are never sent again.  Plans and messages
are written aside and moved to their place once finished, and then never
change: a run that stopped is completed from its own plan, whatever lines have
arrived since, and readers see each message once, at a fixed offset.

Offsets are assigned without ordering the lines themselves: lines are
counted per file, the counts are summed over earlier files of the same
partition (a table with one row per file), and each line's offset is its
file's start plus its place in the file.  Lines meet the per-file tables in
joins on the file name; adaptive execution broadcasts those small tables,
or splits the lines of one very large file over several tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.layout import INPUT_TOPIC, TOPIC_MESSAGE
from tradeflow.streaming.tables import finished_versions, is_finished, publish_folder, write_version

DEFAULT_PARTITIONS = 4

_POSITIONS = "file_name string, topic_partition int, last_line bigint, last_offset bigint"


def read_positions(spark: SparkSession, topic: str, before: int | None = None) -> tuple[int, DataFrame]:
    """The newest finished read positions (before run ``before``) and their run number; 0 and empty at first."""
    versions = finished_versions(spark, f"{topic}/positions", before=before)
    if not versions:
        return 0, spark.createDataFrame([], _POSITIONS)
    return versions[-1], spark.read.schema(_POSITIONS).parquet(f"{topic}/positions/version={versions[-1]}")


def plan_files(lines: DataFrame, positions: DataFrame, partitions: int, place: str = "file_time") -> DataFrame:
    """One row per file with unpublished lines: its partition, first new line, line count and first offset.

    ``lines`` holds file_name, line_number (1-based, consecutive in a file)
    and file_time.  Files keep the partition they were given before; new
    files are spread by a hash of their name.  Within a partition, files are
    placed in order of (``place``, file_name) after the partition's last
    published offset; ``place`` names a column of ``lines``.
    """
    known = positions.select("file_name", "topic_partition", "last_line")
    fresh = (
        lines.select("file_name", "line_number", F.col(place).alias("place"))
        .join(known, "file_name", "left")
        .where(F.col("line_number") > F.coalesce(F.col("last_line"), F.lit(0)))
        .withColumn(
            "topic_partition",
            F.coalesce(F.col("topic_partition"), F.pmod(F.xxhash64("file_name"), F.lit(partitions)).cast("int")),
        )
    )
    per_file = fresh.groupBy("file_name", "topic_partition").agg(
        F.count(F.lit(1)).alias("new_lines"),
        F.min("line_number").alias("first_line"),
        F.min("place").alias("place"),
    )
    ends = positions.groupBy("topic_partition").agg((F.max("last_offset") + 1).alias("next_offset"))
    earlier = (
        Window.partitionBy("topic_partition")
        .orderBy("place", "file_name")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        per_file.join(ends, "topic_partition", "left")
        .withColumn(
            "first_offset",
            F.coalesce(F.col("next_offset"), F.lit(0)) + F.coalesce(F.sum("new_lines").over(earlier), F.lit(0)),
        )
        .select("file_name", "topic_partition", "first_line", "new_lines", "first_offset")
    )


def planned_messages(lines: DataFrame, plan: DataFrame) -> DataFrame:
    """The messages of a run's plan: exactly the planned lines of each file, at consecutive offsets."""
    planned = lines.join(plan, "file_name").where(
        (F.col("line_number") >= F.col("first_line"))
        & (F.col("line_number") < F.col("first_line") + F.col("new_lines"))
    )
    return planned.select(
        "file_name",
        "line_number",
        F.col("topic_partition").alias("partition"),
        (F.col("first_offset") + F.col("line_number") - F.col("first_line")).alias("offset"),
        F.encode("value", "UTF-8").alias("value"),
    )


def advanced_positions(positions: DataFrame, plan: DataFrame) -> DataFrame:
    """The read positions once a run's plan is published."""
    advanced = plan.select(
        "file_name",
        "topic_partition",
        (F.col("first_line") + F.col("new_lines") - 1).alias("last_line"),
        (F.col("first_offset") + F.col("new_lines") - 1).alias("last_offset"),
    )
    kept = positions.join(advanced.select("file_name"), "file_name", "left_anti")
    return kept.unionByName(advanced)


def import_lines(
    spark: SparkSession, lines: DataFrame, topic: str, partitions: int = DEFAULT_PARTITIONS, place: str = "file_time"
) -> int:
    """Publish the lines not yet published to the topic folder, files in order of ``place``; return the run number.

    The run's plan (one row per file) is written first, so the messages and
    the new read positions come from the same lines even if more lines
    arrive while the run is going.  A run that stopped earlier is completed
    first; lines that have arrived since wait for the next run.  Messages carry Kafka's columns
    (partition, offset, timestamp = import time, key = null, value, topic)
    plus file_name and line_number.
    """
    last_run, positions = read_positions(spark, topic)
    run = last_run + 1
    plan_path, messages_path = f"{topic}/plans/run={run}", f"{topic}/messages/run={run}"
    if not is_finished(spark, plan_path):
        _write_once(plan_files(lines, positions, partitions, place), f"{topic}/unfinished", plan_path)
    plan = spark.read.parquet(plan_path)
    if not is_finished(spark, messages_path):
        published = planned_messages(lines, plan).select(
            "partition",
            "offset",
            F.current_timestamp().alias("timestamp"),
            F.lit(None).cast("binary").alias("key"),
            "value",
            F.lit(INPUT_TOPIC).alias("topic"),
            "file_name",
            "line_number",
        )
        _write_once(published, f"{topic}/unfinished", messages_path)
    write_version(advanced_positions(positions, plan), f"{topic}/positions", run)
    return run


def _write_once(rows: DataFrame, aside: str, folder: str) -> None:
    """Write ``rows`` aside, then move them to ``folder`` in one step."""
    written = f"{aside}/{uuid.uuid4().hex}"
    rows.write.parquet(written)
    publish_folder(rows.sparkSession, written, folder)


def read_published(spark: SparkSession, topic: str) -> DataFrame:
    """Every message published to the topic folder, with the file line it came from."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in TOPIC_MESSAGE.fields)
    return spark.read.schema(f"{schema}, file_name string, line_number bigint, run int").parquet(f"{topic}/messages")

"""Keyed tables in partitions, of which a merge rewrites only those that change.

A table that holds the latest row of every key lies in folders ``part=<value>``:
the hash of the key, so that a batch with few keys touches few folders, or a
day, so that the days that are over stay as they are.  A merge first writes the
new contents of the partitions it changes under ``_staged`` and then lets Spark
replace exactly these partitions.  If it stops in between, the same batch comes
again, finds its staged rows finished and puts them in place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tradeflow.operators.snapshots import latest_by_offset
from tradeflow.streaming import tables

PART = "part"
#: Hash partitions of a table; fixed for its life, since they place its keys.
KEY_PARTS = 16


def key_part(keys: list[str], parts: int = KEY_PARTS) -> Column:
    """The partition of a key by its hash."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def day_part(time: str) -> Column:
    """The UTC day of a time, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(time) / 86_400).cast("int"))


def read_keyed(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """The rows of a keyed table; none if nothing has been merged yet.  ``schema`` includes ``part``."""
    if not tables.has_folders(spark, table, PART):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(table)


def _within(parts: list) -> Column:
    """A filter on literals, which reaches the scan as a choice of folders."""
    known = F.col(PART).isin([part for part in parts if part is not None])
    return known | F.col(PART).isNull() if None in parts else known


def _parts(rows: DataFrame) -> list:
    return [row[PART] for row in rows.select(PART).distinct().collect()]


def _replace(rows: DataFrame, table: str) -> None:
    """Replace the partitions that ``rows`` has, and no others."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(PART).parquet(table)


def merge_batch(batch: DataFrame, batch_id: int, table: str, keys: list[str], values: list[str], part: Column) -> list:
    """Merge a batch of updates into a keyed table; returns the partitions that it rewrote.

    ``batch`` has the keys, the values, ``partition`` and ``offset``.  Per key the
    message with the greatest offset stays; partitions for which the batch holds
    nothing newer are not written, so a repeated batch changes no file.  ``part``
    places a row by its keys.
    """
    spark = batch.sparkSession
    staged = f"{table.rstrip('/')}/_staged/batch_id={batch_id}"
    fresh = latest_by_offset(batch, keys, values, keep_position=True).withColumn(PART, part).persist()
    try:
        if tables.is_finished(spark, staged):  # an earlier attempt stopped while it replaced partitions
            rows = spark.read.schema(fresh.schema).parquet(staged)
            changed = _parts(rows)
            _replace(rows, table)
            return changed
        stored = read_keyed(spark, table, fresh.schema).where(_within(_parts(fresh)))
        position = F.struct("offset", "partition")
        known = stored.select(*[F.col(key).alias(f"known_{key}") for key in keys], position.alias("known"))
        same = [F.col(key).eqNullSafe(F.col(f"known_{key}")) for key in keys]
        changed = _parts(fresh.join(known, same, "left").where(F.col("known").isNull() | (position > F.col("known"))))
        if not changed:
            return []
        merged = stored.unionByName(fresh).where(_within(changed))
        merged = latest_by_offset(merged, keys, values, keep_position=True).withColumn(PART, part)
        merged.repartition(PART).write.mode("overwrite").partitionBy(PART).parquet(staged)
        _replace(spark.read.schema(fresh.schema).parquet(staged), table)
        tables.remove_folder(spark, staged)
        return changed
    finally:
        fresh.unpersist()


def start_merge(
    updates: DataFrame,
    table: str,
    checkpoint: str,
    keys: list[str],
    values: list[str],
    part: Column,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Merge an update log into a keyed table as it grows (see :func:`merge_batch`).

    Readers may meet a partition while it is replaced; a job that must never do so
    reads the versions that ``jobs.start_upsert`` writes.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, batch_id, table, keys, values, part)

    writer = updates.writeStream.option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).foreachBatch(merge).start()

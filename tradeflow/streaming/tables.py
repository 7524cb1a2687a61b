"""Folder tables written batch by batch, and how to read their current state.

Update logs are folders ``<path>/batch_id=<n>``; a retried micro-batch
replaces its own folder.  Keyed tables that are merged batch by batch are
stored copy-on-write as ``<path>/version=<n>``, one complete version per
batch; readers take the greatest version whose write finished.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def _numbered(spark: SparkSession, path: str, prefix: str, before: int | None = None) -> list[int]:
    """Numbers ``n`` of the folders ``<prefix>=<n>`` under ``path`` (one listing), descending."""
    fs, root = _filesystem(spark, path)
    if not fs.exists(root):
        return []
    numbers = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if name.startswith(f"{prefix}="):
            number = int(name.split("=", 1)[1])
            if before is None or number < before:
                numbers.append(number)
    return sorted(numbers, reverse=True)


def _is_finished(spark: SparkSession, path: str, prefix: str, number: int) -> bool:
    fs, _ = _filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    return fs.exists(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/{prefix}={number}/_SUCCESS"))


def _finished(spark: SparkSession, path: str, prefix: str, before: int | None = None, after: int = -1) -> list[int]:
    """Numbers ``n`` of the folders ``<prefix>=<n>`` under ``path`` whose write completed, ascending.

    Only folders after ``after`` are looked into.
    """
    return sorted(n for n in _numbered(spark, path, prefix, before) if n > after and _is_finished(spark, path, prefix, n))


def latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    """The newest finished version under ``path`` (before ``before``), checking newest first."""
    for number in _numbered(spark, path, "version", before):
        if _is_finished(spark, path, "version", number):
            return number
    return None


def write_text(spark: SparkSession, file: str, text: str) -> None:
    """Write a small file, replacing one of that name."""
    fs, path = _filesystem(spark, file)
    out = fs.create(path, True)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def next_version(spark: SparkSession, path: str) -> int:
    """A version number that no write under ``path`` has used, finished or not."""
    return max(_numbered(spark, path, "version"), default=-1) + 1


def is_finished(spark: SparkSession, folder: str) -> bool:
    """Whether the write of a folder completed."""
    fs, path = _filesystem(spark, f"{folder.rstrip('/')}/_SUCCESS")
    return fs.exists(path)


def publish_folder(spark: SparkSession, written: str, folder: str) -> None:
    """Move a finished folder to its final name in one step."""
    fs, source = _filesystem(spark, written)
    _, target = _filesystem(spark, folder)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise OSError(f"could not move {written} to {folder}")


def has_folders(spark: SparkSession, path: str, prefix: str) -> bool:
    """Whether ``path`` holds any folder ``<prefix>=<value>``."""
    fs, root = _filesystem(spark, path)
    return fs.exists(root) and any(s.getPath().getName().startswith(f"{prefix}=") for s in fs.listStatus(root))


def has_files(spark: SparkSession, folder: str) -> bool:
    """Whether a folder exists and is not empty."""
    fs, path = _filesystem(spark, folder)
    return fs.exists(path) and len(fs.listStatus(path)) > 0


def remove_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder that the caller wrote in this run."""
    fs, path = _filesystem(spark, folder)
    fs.delete(path, True)


def remove_version(spark: SparkSession, path: str, version: int) -> None:
    """Delete one version folder of a copy-on-write table."""
    fs, _ = _filesystem(spark, f"{path.rstrip('/')}/version={version}")
    jvm = spark.sparkContext._jvm
    fs.delete(jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version={version}"), True)


def finished_versions(spark: SparkSession, path: str, before: int | None = None) -> list[int]:
    """Versions under ``path`` whose write completed (``_SUCCESS`` present), ascending."""
    return _finished(spark, path, "version", before)


def finished_batches(spark: SparkSession, path: str, after: int = -1) -> list[int]:
    """Batch ids under ``path`` greater than ``after`` whose write completed, ascending."""
    return _finished(spark, path, "batch_id", after=after)


def latest_batch(spark: SparkSession, path: str) -> int:
    """The greatest batch id under ``path`` whose write completed, or -1; looks at the newest first."""
    return next((n for n in _numbered(spark, path, "batch_id") if _is_finished(spark, path, "batch_id", n)), -1)


def read_current_version(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame | None:
    """The newest finished version of a copy-on-write table.

    When no version exists yet, the result is empty with ``schema``, or None
    without one.
    """
    version = latest_version(spark, path)
    if version is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(f"{path.rstrip('/')}/version={version}")


def write_version(df: DataFrame, path: str, version: int) -> None:
    """Write one version of a copy-on-write table, replacing a half-written attempt."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={version}")


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write the rows of one micro-batch into ``path/batch_id=<id>``, replacing that folder."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def batch_ids(spark: SparkSession, path: str) -> set[int]:
    """Ids of all batch folders under ``path``, from one listing."""
    return set(_numbered(spark, path, "batch_id"))


def unread_batches(spark: SparkSession, path: str, known: set[int]) -> list[int]:
    """Batch ids under ``path`` that are not ``known`` and whose write completed; known folders are not looked into."""
    return [n for n in reversed(_numbered(spark, path, "batch_id")) if n not in known and _is_finished(spark, path, "batch_id", n)]


def read_batches(
    spark: SparkSession, path: str, after: int = -1, schema: str | None = None, batches: list[int] | None = None
) -> DataFrame:
    """Rows of the finished batches written by :func:`write_batch` after batch ``after``, with their ``batch_id``.

    A batch being written, or rewritten after a retry, has no ``_SUCCESS``
    yet and is left out, so readers never see half a batch.  When no batch
    has finished (a stream over empty input), the result is empty with the
    given ``schema`` of the rows (``batch_id`` is added).  ``batches`` names
    finished batches that the caller has looked up already.
    """
    if batches is None:
        batches = finished_batches(spark, path, after)
    root = path.rstrip("/")
    if not batches:
        if schema is None:
            raise ValueError(f"no finished batches under {path} and no schema given")
        return spark.createDataFrame([], f"{schema}, batch_id bigint")
    reader = spark.read.option("basePath", root)
    if schema is not None:
        reader = reader.schema(f"{schema}, batch_id bigint")
    return reader.parquet(*[f"{root}/batch_id={b}" for b in batches])


def latest_per_key(batches: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """Each key's values from the greatest batch that wrote it: the current view of an update log."""
    latest = batches.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])


def refresh_view(
    spark: SparkSession, updates: str, views: str, keys: list[str], values: list[str], schema: str | None = None
) -> DataFrame:
    """The current view of an update log, folding only the batches newer than the saved view.

    Version ``<b>`` under ``views`` holds each key's latest values as of
    batch ``b``.  A refresh reads the newest saved version and the finished
    batches after it, writes the merged view as a new version, and returns
    it; the log itself is never rescanned from the start.
    """
    last = latest_version(spark, views)
    saved = None if last is None else spark.read.parquet(f"{views.rstrip('/')}/version={last}")
    # One look decides what is read and what the new version covers; a batch that finishes later waits for the next refresh.
    batches = finished_batches(spark, updates, after=-1 if last is None else last)
    if saved is not None and not batches:
        return saved.select(*keys, *values)
    fresh = read_batches(spark, updates, schema=schema, batches=batches).select(*keys, *values, "batch_id")
    if not batches:
        return fresh.select(*keys, *values)
    if saved is not None:
        fresh = saved.unionByName(fresh)
    merged = fresh.groupBy(*keys).agg(F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v"))
    merged = merged.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in (*values, "batch_id")])
    write_version(merged, views, batches[-1])
    return spark.read.parquet(f"{views.rstrip('/')}/version={batches[-1]}").select(*keys, *values)

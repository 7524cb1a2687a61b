"""Import trade text files by name, one after the other, adding each to the results so far.

The folder of an import series holds the input topic with every imported line,
the classified lines, the changes of each import, and the running totals.  A run
imports one file or a list of them.  Its totals are written last, so its imports
count once they are there.  A run that stopped is completed before anything else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.operators.parse import with_client_product_key
from tradeflow.sinks.topic_import import import_lines
from tradeflow.streaming.jobs import FILE_INGEST_ROWS, RECORD_OUTCOME, classified_lines
from tradeflow.streaming.tables import is_finished, latest_version, write_version

_TOTALS = "key string, total double"
_STARTED = "file_name string, import_no bigint"
_CHANGES = "file_name string, key string, import_no bigint, records bigint, added double, total_after double"


def _imported(spark: SparkSession, out: str, run: int) -> DataFrame:
    """The files that the runs up to ``run`` read, with their import numbers."""
    if not run:
        return spark.createDataFrame([], _STARTED)
    return spark.read.schema(f"{_STARTED}, version int").parquet(f"{out}/started").where(F.col("version") <= run).drop("version")


def import_files(spark: SparkSession, lines: DataFrame, files: DataFrame, out: str) -> None:
    """Import the named files as if one after the other, each adding to the totals that the one before it left.

    ``lines`` holds the lines of all files there are (file_name, line_number,
    value, file_time), ``files`` the names (file_name) and the order of their
    imports (place, ties by name).  However many files there are, they are
    read, published and added up together.  An unknown name raises
    FileNotFoundError and changes nothing; a file that was imported before
    adds nothing.
    """
    out = out.rstrip("/")
    unknown = files.join(lines.select("file_name").distinct(), "file_name", "left_anti").first()
    if unknown is not None:
        raise FileNotFoundError(f"no lines of a file named {unknown['file_name']!r}")
    run = (latest_version(spark, f"{out}/totals") or 0) + 1
    if is_finished(spark, f"{out}/started/version={run}"):
        _complete(spark, lines, out, run)
        run += 1
    imported = _imported(spark, out, run - 1)
    fresh = files.join(imported, "file_name", "left_anti").groupBy("file_name").agg(F.min("place").alias("place"))
    if fresh.isEmpty():
        return
    last = imported.agg(F.max("import_no")).first()[0] or 0
    number = F.row_number().over(Window.orderBy("place", "file_name")) + F.lit(last)
    write_version(fresh.select("file_name", number.cast("bigint").alias("import_no")), f"{out}/started", run)
    _complete(spark, lines, out, run)


def _complete(spark: SparkSession, lines: DataFrame, out: str, run: int) -> None:
    """Import the files of a run that has begun: publish and classify their lines, then add them to the totals."""
    started = spark.read.schema(_STARTED).parquet(f"{out}/started/version={run}")
    chosen = lines.join(started, "file_name")
    import_lines(spark, chosen, f"{out}/topic", place="import_no")
    folder = f"{out}/lines/run={run}"
    classified_lines(chosen).write.mode("overwrite").partitionBy("outcome").parquet(folder)
    records = spark.read.schema(FILE_INGEST_ROWS).parquet(folder).where(F.col("outcome") == RECORD_OUTCOME)
    added = with_client_product_key(records).groupBy("file_name", "key").agg(
        F.count(F.lit(1)).alias("records"), F.sum("transactionAmount").alias("added")
    )
    before = spark.read.schema(_TOTALS).parquet(f"{out}/totals/version={run - 1}") if run > 1 else spark.createDataFrame([], _TOTALS)
    so_far = F.sum("added").over(Window.partitionBy("key").orderBy("import_no"))
    changes = added.join(started, "file_name").withColumn("so_far", so_far).join(before, "key", "left").select(
        "file_name", "key", "import_no", "records", "added", (F.coalesce("total", F.lit(0.0)) + F.col("so_far")).alias("total_after")
    )
    write_version(changes, f"{out}/changes", run)
    changes = spark.read.schema(_CHANGES).parquet(f"{out}/changes/version={run}")
    moved = changes.groupBy("key").agg(F.max_by("total_after", "import_no").alias("total"))
    write_version(before.join(moved, "key", "left_anti").unionByName(moved), f"{out}/totals", run)


def import_file(spark: SparkSession, lines: DataFrame, file_name: str, out: str) -> int:
    """Import one file (see :func:`import_files`); return its import's number."""
    import_files(spark, lines, spark.createDataFrame([(file_name, 1)], "file_name string, place int"), out)
    imported = _imported(spark, out.rstrip("/"), latest_version(spark, f"{out.rstrip('/')}/totals"))
    return imported.where(F.col("file_name") == file_name).first()["import_no"]


def read_changes(spark: SparkSession, out: str) -> DataFrame:
    """How each finished import moved the totals: file_name, key, import_no, records, added and total_after."""
    last = latest_version(spark, f"{out.rstrip('/')}/totals")
    if last is None:
        return spark.createDataFrame([], _CHANGES)
    changes = spark.read.schema(f"{_CHANGES}, version int").parquet(f"{out.rstrip('/')}/changes")
    return changes.where(F.col("version") <= last).drop("version")

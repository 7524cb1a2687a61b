"""Where jobs write their outputs and checkpoints, and how they read tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tradeflow.layout import TABLE_SCHEMAS


#: File streams read every new file, however old its modification time; by default Spark
#: silently skips files a week older than the newest one it has seen.
ANY_AGE = {"maxFileAge": "36500d"}


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that stage tables, keep stream checkpoints or write reports put them
    under this folder, which every executor can reach.  Set it on the session
    (``spark.checkpoint.dir``) or with ``SparkContext.setCheckpointDir``.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
    return base.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of the job ``name``, under the shared folder."""
    return f"{shared_dir(spark)}/tradeflow/{name}/{uuid.uuid4().hex}"


def table_path(data_dir: str, name: str) -> str:
    """The Parquet location of table ``name`` in a data folder."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` of a data folder, with its declared schema when it has one."""
    schema = TABLE_SCHEMAS.get(name)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(table_path(data_dir, name))


def table_stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Where to stream table ``name`` from: its folder, or the data folder and a file-name filter.

    A table is either a folder of Parquet files (streamed as it grows) or a
    single Parquet file (streamed from the data folder, filtered by name).
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isDirectory():
        return path, None
    return data_dir, f"{name}.parquet"


def report_dir(spark: SparkSession, name: str) -> str:
    """The fixed place of the report ``name``, under the shared folder; each run replaces the report there."""
    return f"{shared_dir(spark)}/tradeflow/reports/{name}"


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate result once under the shared folder and read it back.

    A running aggregate reads its input in two branches (the rows, and the
    block totals), and column pruning makes the branches differ, so Spark
    would compute a costly input — such as parsed trade lines — once per
    branch.  Reading a written copy parses each line once; the copy also
    cuts the lineage, so a lost executor's work is redone from it rather than
    from the raw feed.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, name)}/stage"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

"""Trade text files as feeds: one row per line, with the file's name and modification time.

Files are read with Spark's splittable line reader, so a large file is read
by many tasks.  Line numbers are exact all the same: each split knows where
it starts in its file, a row id gives each line's place inside its split,
and a small table of lines per split carries the count of earlier lines of
the same file.  No file is ever held whole in one row or one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeflow.operators.parse import feed_from_lines
from tradeflow.session import ANY_AGE

BLOCK_START = "_block_start"
ROW_ID = "_row_id"


def _line_rows(lines: DataFrame) -> DataFrame:
    """Lines of the text reader with their file path (decoded from its URI form), time and split start."""
    path = F.col("_metadata.file_path")
    return lines.select(
        F.col("value"),
        F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B"))).alias("file_name"),
        F.col("_metadata.file_modification_time").alias("file_time"),
        F.col("_metadata.file_block_start").alias(BLOCK_START),
    )


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add an id that increases by one from line to line inside each split."""
    return rows.withColumn(ROW_ID, F.monotonically_increasing_id())


def number_lines(rows: DataFrame) -> DataFrame:
    """Numbered lines (file_name, line_number, value, file_time) from rows with split starts and row ids.

    A split's rows are contiguous in its task, so a line's place in its split
    is its row id minus the split's first id; the lines of earlier splits of
    the same file are summed over the table of splits, which has one row per
    split, and joined back by (file, split).
    """
    blocks = rows.groupBy("file_name", BLOCK_START).agg(
        F.min(ROW_ID).alias("_first_id"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("file_name").orderBy(BLOCK_START).rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select(
        "file_name",
        BLOCK_START,
        "_first_id",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
    )
    numbered = rows.join(blocks, ["file_name", BLOCK_START])
    line_number = F.col("_before") + F.col(ROW_ID) - F.col("_first_id") + 1
    return numbered.select("file_name", line_number.alias("line_number"), "value", "file_time")


def read_text_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read every text file in a folder as numbered lines (file_name, line_number, value, file_time).

    Lines end at LF, CR or CR LF; a terminator at the very end of a file does
    not start another line, and blank lines are kept.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(folder)
    return number_lines(with_row_ids(_line_rows(lines)))


def read_text_files_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the lines of text files as they arrive in a folder, not yet numbered.

    Each micro-batch holds whole files.  The stream's checkpoint remembers
    which files were read, so each run of an ``availableNow`` trigger reads
    only new files; number each batch's lines with :func:`number_lines`.
    """
    lines = spark.readStream.options(**ANY_AGE).option("recursiveFileLookup", True).text(folder)
    return _line_rows(lines)


def line_feed(lines: DataFrame) -> DataFrame:
    """The feed of text-file lines: value, timestamp (file time), file_name, line_number."""
    return feed_from_lines(lines)

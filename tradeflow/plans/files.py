"""Batch jobs over lines of trade text files (``feed_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import aggregates, parse
from tradeflow.session import read_table, run_dir
from tradeflow.sinks import file_import

_FILE_RECORD = (
    "file_name",
    "line_number",
    "timestamp",
    "externalNumber",
    "transactionAmount",
    "clientInformation",
    "productInformation",
)


def line_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text-file lines as a feed: value, timestamp (the file's modification time), file_name, line_number."""
    return parse.feed_from_lines(read_table(spark, data_dir, "feed_lines"))


def read_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every line of the trade files, none dropped, with the file's time as timestamp."""
    return line_feed(spark, data_dir)


def client_product_totals_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity per client number and product group over all valid lines of the files."""
    return aggregates.client_product_totals(parse.parse_transactions(line_feed(spark, data_dir)))


def reject_summary_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file: lines read, valid records, and rejects by first reason."""
    reasons = parse.with_reason(line_feed(spark, data_dir).select("file_name", "value"))

    def rejects(reason: str) -> F.Column:
        return F.count(F.when(F.col("reason") == reason, 1)).alias(f"{reason}_rejects")

    return reasons.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("valid"),
        rejects("length"),
        rejects("number"),
        rejects("date"),
    )


def text_files_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and parse every line: write the record table and the reject table.

    Each line is classified once and written to exactly one of the two
    outputs (the ``outcome`` partition).  Returns the record table read back.
    """
    out = f"{run_dir(spark, 'text_files_to_records')}/classified"
    classified = parse.classify(line_feed(spark, data_dir))
    outcome = F.when(F.col("reason").isNull(), F.lit("record")).otherwise(F.lit("reject"))
    value = F.when(F.col("reason").isNotNull(), F.col("value"))
    classified = classified.withColumn("value", value).withColumn("outcome", outcome)
    classified.write.partitionBy("outcome").parquet(out)
    return spark.read.schema(classified.schema).parquet(out).where(F.col("outcome") == "record").select(*_FILE_RECORD)


def import_files_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import every file on its own, the latest first; return how each import moved the totals."""
    out, lines = run_dir(spark, "import_files_by_name"), read_table(spark, data_dir, "feed_lines")
    latest_first = (-F.unix_micros(F.min("file_time"))).alias("place")
    file_import.import_files(spark, lines, lines.groupBy("file_name").agg(latest_first), out)
    return file_import.read_changes(spark, out)

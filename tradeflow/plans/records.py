"""Batch jobs over the published record topic (``trade_records``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.operators import aggregates, changelog, lateness, reports
from tradeflow.session import read_table, report_dir, stage
from tradeflow.sinks import files as sinks


def published_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published records with their message position."""
    return read_table(spark, data_dir, "trade_records")


def client_product_totals_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity per client number and product group over the published records."""
    return aggregates.client_product_totals(published_records(spark, data_dir))


def client_daily_counts_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Published records per client and UTC day of message time."""
    return aggregates.client_daily_counts(published_records(spark, data_dir))


def totals_changelog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each published record, the new cumulative total of its key."""
    return changelog.totals_changelog(published_records(spark, data_dir))


def counts_changelog_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each published record that was not late, the new count of its client and day.

    The late flags are written once before the running count, so the two
    running aggregates do not recompute each other.
    """
    flagged = lateness.flag_late(published_records(spark, data_dir))
    return changelog.counts_changelog(stage(flagged.where(~F.col("late")), "counts_changelog_records"))


def totals_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """The totals snapshot of the published records as one JSON object."""
    return reports.totals_json(client_product_totals_records(spark, data_dir))


def write_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals snapshot of the published records as a CSV report; return its lines."""
    path = report_dir(spark, "write_csv_report")
    sinks.write_csv_report(reports.report_lines(client_product_totals_records(spark, data_dir)), path)
    return sinks.read_csv_report(spark, path).select("line")

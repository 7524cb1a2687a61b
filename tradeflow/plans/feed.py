"""Batch jobs over the raw trade topic (``feed_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.functions.dates import calendar_expiry, utc_date
from tradeflow.layout import LINE_LENGTH
from tradeflow.operators import aggregates, changelog, lateness, parse, reports
from tradeflow.operators.parse import field
from tradeflow.session import read_table, report_dir, run_dir, stage
from tradeflow.sinks import files as sinks
from tradeflow.sinks.record_topic import record_messages

#: Grace period of the daily counts that accept late messages, in seconds (6 hours).
DEFAULT_GRACE_SECONDS = 6 * 3600

_RECORD = ("partition", "offset", "timestamp", "externalNumber", "transactionAmount", "clientInformation", "productInformation")


def topic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade topic as a feed: value (UTF-8 text), timestamp, partition, offset."""
    return parse.feed_from_messages(read_table(spark, data_dir, "feed_messages"))


def records(spark: SparkSession, data_dir: str, corrected: bool = False) -> DataFrame:
    """Parsed records of the trade topic, with partition, offset and timestamp."""
    return parse.parse_transactions(topic_feed(spark, data_dir), corrected)


def _valid_lines(spark: SparkSession, data_dir: str, corrected: bool = False) -> DataFrame:
    """Valid messages with their line text and record columns."""
    return parse.classify(topic_feed(spark, data_dir), corrected).where(F.col("reason").isNull())


def read_topic_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message of the topic, none dropped: value text, timestamp, partition, offset."""
    return topic_feed(spark, data_dir)


def require_valid_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed unchanged, or a failed job when any line is missing or malformed."""
    return parse.require_valid(topic_feed(spark, data_dir))


def split_fixed_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 34 untrimmed text fields of every 176-character line."""
    return parse.split_fixed_width(topic_feed(spark, data_dir))


def typed_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trimmed text and lenient integers of every 176-character line."""
    return parse.typed_fields(topic_feed(spark, data_dir))


def line_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message with its first reject reason in default and in corrected mode."""
    feed = topic_feed(spark, data_dir)
    default = parse.reject_reason()
    corrected = parse.reject_reason(corrected=True)
    return feed.select("partition", "offset", default.alias("reason"), corrected.alias("reason_corrected"))


def parse_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per valid message, reproducing the original parser."""
    return records(spark, data_dir).select(*_RECORD)


def parse_transactions_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per message valid under the corrected parser."""
    return records(spark, data_dir, corrected=True).select(*_RECORD)


def client_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """The client struct of every valid message."""
    return records(spark, data_dir).select("partition", "offset", "clientInformation")


def product_information(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product struct of every valid message, with the original parser's defects."""
    return records(spark, data_dir).select("partition", "offset", "productInformation")


def product_information_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The product struct with the real exchange code and calendar expiry."""
    return records(spark, data_dir, corrected=True).select("partition", "offset", "productInformation")


def expiration_date_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw expiry of every valid message and its text as the original parser renders it."""
    return _valid_lines(spark, data_dir).select(
        "partition",
        "offset",
        field("expiration_date").alias("raw_expiry"),
        F.col("productInformation.expirationDate").alias("expiration_date"),
    )


def expiration_date_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """The expiry of every 176-character line as a real calendar date, null when impossible."""
    feed = topic_feed(spark, data_dir).where(F.length("value") == LINE_LENGTH)
    dated = feed.select("partition", "offset", field("expiration_date").alias("raw_expiry"))
    dated = dated.withColumn("expiry_date", calendar_expiry("raw_expiry"))
    return dated.withColumn("expiry_text", F.date_format("expiry_date", "yyyy-MM-dd"))


def net_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long and short quantity of every valid message and their difference, through 32-bit integers."""
    typed = parse.typed_field_columns()
    return _valid_lines(spark, data_dir).select(
        "partition",
        "offset",
        typed["quantity_long"].alias("quantity_long"),
        typed["quantity_short"].alias("quantity_short"),
        "transactionAmount",
    )


def net_quantity_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Long and short quantity as 64-bit integers and their difference without overflow."""
    typed = parse.typed_field_columns(corrected=True)
    return _valid_lines(spark, data_dir, corrected=True).select(
        "partition",
        "offset",
        typed["quantity_long"].alias("quantity_long"),
        typed["quantity_short"].alias("quantity_short"),
        "transactionAmount",
    )


def client_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily counts' key of every valid message: the client struct as JSON text."""
    return parse.with_client_key(client_information(spark, data_dir)).select("partition", "offset", "client_key")


def client_product_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """The running totals' key of every valid message, such as ``4321_FU``."""
    slim = records(spark, data_dir).select("partition", "offset", "clientInformation", "productInformation")
    return parse.with_client_product_key(slim).select("partition", "offset", "key")


def key_by_external_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record with its message key set to its external number."""
    return parse.key_by_external_number(records(spark, data_dir).select(*_RECORD))


def quarantine_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every invalid message with its first reason to a dead-letter table; return the table.

    Only the rejects are written: the reason is found with cheap pattern
    tests, so valid lines cost a test and nothing else here, and they go on
    to the parsing jobs, which validate each line the same way.
    """
    out = f"{run_dir(spark, 'quarantine_bad_lines')}/dead_letter"
    parse.quarantine(topic_feed(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out).select("partition", "offset", "timestamp", "value", "reason")


def client_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity per client number and product group over all valid messages."""
    return aggregates.client_product_totals(records(spark, data_dir))


def client_product_totals_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net quantity per client and product group with the corrected parser."""
    return aggregates.client_product_totals(records(spark, data_dir, corrected=True))


def client_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid messages per client and UTC day of message time, late ones included."""
    return aggregates.client_daily_counts(records(spark, data_dir))


def late_flags(spark: SparkSession, data_dir: str, name: str, grace_seconds: int = 0) -> DataFrame:
    """Valid messages with their day window, stream time and late flag.

    The parsed columns the rule needs are written once (see ``stage``), so
    the two branches of the running maximum do not parse the feed twice.
    """
    keyed = stage(lateness.day_keyed(records(spark, data_dir)), name)
    return lateness.flag_late_keyed(keyed, grace_seconds)


def drop_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid message with its day window and whether its day had closed when it arrived."""
    flagged = parse.with_client_key(late_flags(spark, data_dir, "drop_late_records"))
    return flagged.select("partition", "offset", "timestamp", "client_key", "window_start", "window_end", "late")


def client_daily_counts_on_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily counts per client as the windowed stream keeps them: late messages left out."""
    return lateness.on_time_daily_counts(late_flags(spark, data_dir, "client_daily_counts_on_time"))


def client_daily_counts_with_grace(
    spark: SparkSession, data_dir: str, grace_seconds: int = DEFAULT_GRACE_SECONDS
) -> DataFrame:
    """Daily counts per client that accept messages up to ``grace_seconds`` after their day closed."""
    flagged = late_flags(spark, data_dir, "client_daily_counts_with_grace", grace_seconds)
    return lateness.on_time_daily_counts(flagged)


def late_messages_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day: valid messages counted and dropped as late, and the worst lateness."""
    return lateness.late_per_day(late_flags(spark, data_dir, "late_messages_per_day"))


def totals_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each valid message, the new cumulative total of its key."""
    keyed = stage(changelog.keyed_amounts(records(spark, data_dir)), "totals_changelog")
    return changelog.keyed_totals_changelog(keyed)


def counts_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """After each counted message, the new count of its client and day.

    Two running aggregates follow each other (stream time, then the count
    per client and day); the late flags are written once in between.
    """
    flagged = late_flags(spark, data_dir, "counts_changelog")
    on_time = stage(flagged.where(~F.col("late")), "counts_changelog_flags")
    return changelog.counts_changelog(on_time)


def reject_summary_by_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected messages per UTC day of message time and first reason."""
    rejects = parse.quarantine(topic_feed(spark, data_dir))
    return rejects.groupBy(utc_date("timestamp").alias("day"), "reason").agg(F.count(F.lit(1)).alias("rejects"))


def redelivered_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines carried by two or more messages, byte for byte, with their first position.

    The grouping key is the raw message bytes; Spark combines copies
    map-side, and validity is checked only for the duplicated lines.
    """
    messages = read_table(spark, data_dir, "feed_messages").where(F.col("value").isNotNull())
    groups = messages.groupBy("value").agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(F.struct("partition", "offset")).alias("_first"),
    )
    repeated = groups.where(F.col("copies") >= 2).select(
        F.col("value").cast("string").alias("value"),
        "copies",
        F.col("_first.partition").alias("first_partition"),
        F.col("_first.offset").alias("first_offset"),
    )
    return repeated.withColumn("valid", parse.reject_reason().isNull())


def redelivery_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client and product group with trades that were delivered more than once: its total, and the one it should have.

    Messages are first counted per line, byte for byte and combined map-side,
    so each different line is parsed once.
    """
    lines = topic_feed(spark, data_dir).groupBy("value").agg(F.count(F.lit(1)).alias("deliveries"))
    amount = F.col("transactionAmount")
    return parse.with_client_product_key(parse.parse_transactions(lines)).groupBy("key").agg(
        F.sum("deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("trades"),
        F.sum(amount * F.col("deliveries")).alias("total"),
        F.sum(amount).alias("total_once"),
    ).where(F.col("deliveries") > F.col("trades"))


def _feed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregates.client_product_totals(records(spark, data_dir))


def feed_totals_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every total per client and product group over the whole feed, as one JSON object."""
    return reports.totals_json(_feed_totals(spark, data_dir))


def feed_totals_csv_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the totals report (headerless CSV, CR LF) and return its lines with their keys."""
    lines = reports.report_lines(_feed_totals(spark, data_dir))
    path = report_dir(spark, "feed_totals_csv_report")
    sinks.write_csv_report(lines, path)
    return sinks.read_csv_report(spark, path)


def write_records_avro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the keyed records as Avro files with the record schema; return the files read back."""
    path = f"{run_dir(spark, 'write_records_avro')}/records"
    sinks.write_records_avro(parse.key_by_external_number(records(spark, data_dir)), path)
    return sinks.read_records_avro(spark, path)


def publish_record_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every parsed record as a message for the record topic, Avro bytes keyed by external number; return the messages."""
    messages = record_messages(records(spark, data_dir))
    path = f"{run_dir(spark, 'publish_record_messages')}/messages"
    messages.write.parquet(path)
    return spark.read.schema(messages.schema).parquet(path)

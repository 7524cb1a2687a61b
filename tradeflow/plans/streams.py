"""Streaming jobs run over the tables: each streams its input with an ``availableNow``
trigger, writes its outputs and checkpoints under a new run folder, and
returns its result read back as a batch DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeflow.layout import COUNT_UPDATE, RECORD_COLUMNS, TOTAL_UPDATE
from tradeflow.operators import reports
from tradeflow.operators.parse import feed_from_messages, parse_transactions
from tradeflow.session import ANY_AGE, run_dir, table_stream_source
from tradeflow.sinks import files as sinks
from tradeflow.sources.topic import read_topic_stream
from tradeflow.streaming import alerts, jobs, keyed, tables

_POSITIONED_RECORD = ("partition", "offset", "timestamp", *RECORD_COLUMNS)


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trade topic of a data folder as a stream from its earliest message."""
    folder, pattern = table_stream_source(spark, data_dir, "feed_messages")
    return read_topic_stream(spark, folder, pattern=pattern)


def records_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """The published record topic of a data folder as a stream."""
    folder, pattern = table_stream_source(spark, data_dir, "trade_records")
    return jobs.record_stream_from_table(spark, folder, pattern=pattern)


def _log_stream(spark: SparkSession, data_dir: str, name: str, schema) -> DataFrame:
    folder, pattern = table_stream_source(spark, data_dir, name)
    reader = spark.readStream.options(**ANY_AGE).schema(schema)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def ingest(spark: SparkSession, data_dir: str, root: str) -> str:
    """Run the ingest stage over the topic into ``root/ingest``; return that path."""
    path = f"{root}/ingest"
    jobs.run(jobs.start_ingest(topic_stream(spark, data_dir), path, f"{root}/checkpoints/ingest"))
    return path


def stream_records_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append parsed records to a file table as messages stream in; return the table."""
    path = ingest(spark, data_dir, run_dir(spark, "stream_records_append"))
    return jobs.read_records(spark, path).select(*_POSITIONED_RECORD)


def stream_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divert invalid lines with their reason as messages stream in; return the dead-letter table."""
    path = ingest(spark, data_dir, run_dir(spark, "stream_quarantine"))
    return jobs.read_dead_letter(spark, path)


def topic_feed_to_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the topic into the record table keyed by external number and the dead-letter table."""
    path = ingest(spark, data_dir, run_dir(spark, "topic_feed_to_records"))
    return jobs.read_records(spark, path)


def _totals_over_topic(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str]:
    root = run_dir(spark, name)
    records = parse_transactions(feed_from_messages(topic_stream(spark, data_dir)))
    updates = f"{root}/total_updates"
    jobs.run(jobs.start_totals(records, updates, f"{root}/checkpoints/totals"))
    return root, updates


def stream_client_product_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep totals per client and product group current from the topic; return the view."""
    _, updates = _totals_over_topic(spark, data_dir, "stream_client_product_totals")
    return jobs.totals_view(spark, updates)


def publish_total_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The total updates the topic stream publishes: key, new total and batch id."""
    _, updates = _totals_over_topic(spark, data_dir, "publish_total_updates")
    return tables.read_batches(spark, updates, schema=jobs.TOTAL_UPDATE_ROWS).select("key", "total", "batch_id")


def observe_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per micro-batch of total updates: how many keys changed and the smallest and largest new total.

    The totals stream observes its updates while passing them on unchanged;
    the metrics come from the batches it wrote.
    """
    root = run_dir(spark, "observe_updates")
    records = parse_transactions(feed_from_messages(topic_stream(spark, data_dir)))
    query = jobs.start_totals(records, f"{root}/total_updates", f"{root}/checkpoints/totals", metrics_name="total_updates")
    jobs.run(query)
    return jobs.update_metrics(spark, f"{root}/total_updates")


def _counts_over_topic(spark: SparkSession, data_dir: str, name: str) -> str:
    root = run_dir(spark, name)
    records = parse_transactions(feed_from_messages(topic_stream(spark, data_dir)))
    updates = f"{root}/count_updates"
    jobs.run(jobs.start_daily_counts(records, updates, f"{root}/checkpoints/counts"))
    return updates


def stream_client_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep daily counts per client current from the topic, closing days as time passes."""
    return jobs.counts_view(spark, _counts_over_topic(spark, data_dir, "stream_client_daily_counts"))


def publish_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily count updates the topic stream publishes, with their batch id."""
    updates = _counts_over_topic(spark, data_dir, "publish_count_updates")
    return tables.read_batches(spark, updates, schema=jobs.COUNT_UPDATE_ROWS).select(
        "client_key", "window_start", "window_end", "txn_count", "batch_id"
    )


def stream_totals_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep totals current from the published record stream; return the view."""
    root = run_dir(spark, "stream_totals_from_records")
    updates = f"{root}/total_updates"
    jobs.run(jobs.start_totals(records_stream(spark, data_dir), updates, f"{root}/checkpoints/totals"))
    return jobs.totals_view(spark, updates)


def stream_counts_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep daily counts current from the published record stream; return the view."""
    root = run_dir(spark, "stream_counts_from_records")
    updates = f"{root}/count_updates"
    jobs.run(jobs.start_daily_counts(records_stream(spark, data_dir), updates, f"{root}/checkpoints/counts"))
    return jobs.counts_view(spark, updates)


def trade_stream_all_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full streaming job: parse the topic once, then feed totals and daily counts from the records.

    Writes the ingest table (records and dead letters), the total updates and
    the daily count updates, each with its own checkpoint; returns the final
    totals view.
    """
    root = run_dir(spark, "trade_stream_all_outputs")
    jobs.run_trade_stream_once(spark, topic_stream(spark, data_dir), root)
    return jobs.totals_in_state(spark, f"{root}/checkpoints/totals")


def merge_total_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the totals update log into a table keyed by key, batch by batch; return the table."""
    root = run_dir(spark, "merge_total_updates")
    table = f"{root}/totals"
    updates = _log_stream(spark, data_dir, "total_updates", TOTAL_UPDATE)
    part = keyed.key_part(["key"])
    jobs.run(keyed.start_merge(updates, table, f"{root}/checkpoints/merge", ["key"], ["total"], part))
    merged = keyed.read_keyed(spark, table, "key string, total double, partition int, offset bigint, part int")
    return merged.select("key", "total", "partition", "offset")


def merge_count_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily count update log into a table keyed by client and day; return the table."""
    root = run_dir(spark, "merge_count_updates")
    table = f"{root}/counts"
    updates = _log_stream(spark, data_dir, "count_updates", COUNT_UPDATE)
    keys, values = ["client_key", "window_start"], ["window_end", "txn_count"]
    jobs.run(keyed.start_merge(updates, table, f"{root}/checkpoints/merge", keys, values, keyed.day_part("window_start")))
    schema = (
        "client_key string, window_start timestamp, window_end timestamp, txn_count bigint, "
        "partition int, offset bigint, part date"
    )
    return keyed.read_keyed(spark, table, schema).select(*keys, *values, "partition", "offset")


def position_limit_alerts(spark: SparkSession, data_dir: str, limit: float = 50.0) -> DataFrame:
    """Watch the published totals and alert while a client's position in a product group is beyond ``limit``.

    One row per alert, with the update that started it, the one that ended it
    (null while it is open), the number of updates between and the largest position.
    """
    root = run_dir(spark, "position_limit_alerts")
    updates = _log_stream(spark, data_dir, "total_updates", TOTAL_UPDATE)
    jobs.run(alerts.start_limit_watch(updates, root, f"{root}/checkpoints/watch", limit))
    return alerts.limit_alerts(spark, root)


def report_totals(spark: SparkSession, stream: str, out: str) -> DataFrame:
    """Replace the JSON view and the CSV report of a trade stream's running totals; return both read back.

    ``stream`` is the stream's output folder.  The reports hold the batches
    finished so far, also while the stream runs.  A row per key: ``json_total``
    and ``csv_line``, null where one of the reports lacks the key.
    """
    totals = jobs.totals_in_state(spark, f"{stream.rstrip('/')}/checkpoints/totals")
    sinks.write_json_report(reports.totals_json(totals), f"{out}/json")
    sinks.write_csv_report(reports.report_lines(totals), f"{out}/csv")
    members = sinks.read_json_report(spark, f"{out}/json").withColumnRenamed("total", "json_total")
    lines = sinks.read_csv_report(spark, f"{out}/csv").withColumnRenamed("line", "csv_line")
    return members.join(lines, "key", "full_outer").select("key", "json_total", "csv_line")

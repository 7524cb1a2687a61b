"""The streaming jobs of the trade flow.

Stage one parses the topic once.  Its file sink is exactly-once: a retried
or restarted micro-batch never adds a file twice, and the sink's log tells
readers which files are committed.  Every line lands in one partition of the
ingest table, ``outcome=record`` (the record table, keyed by external
number) or ``outcome=dead_letter`` (the reject table with its reason).

Stage two reads the record partition as a stream, each query with its own
checkpoint: running totals per client and product group that never expire,
and daily counts per client that close a day once stream time passes its end.
Both write the rows that changed in a batch to ``batch_id=<n>`` folders; a
retried batch replaces its own folder.

Text files arriving in a folder are ingested the same way: each micro-batch
holds whole new files, numbers their lines, classifies them once and writes
records and rejects to its own ``batch_id=<n>`` folder.

All jobs take the trigger as a parameter; ``{"availableNow": True}`` reads
what has arrived and stops, which is how scheduled incremental runs work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tradeflow.functions.keys import client_key
from tradeflow.layout import DAY, PUBLISHED_RECORD, RECORD, RECORD_COLUMNS
from tradeflow.operators import parse
from tradeflow.operators.snapshots import latest_by_offset
from tradeflow.sinks.files import publish_to_topic
from tradeflow.session import ANY_AGE
from tradeflow.sources.files import number_lines, read_text_files_stream, with_row_ids
from tradeflow.streaming import tables
from tradeflow.streaming.observe import MetricsKeeper, observe_updates, stored_metrics

RECORD_OUTCOME = "record"
DEAD_LETTER_OUTCOME = "dead_letter"
REJECT_OUTCOME = "reject"
AVAILABLE_NOW = {"availableNow": True}
#: The most tasks in which Spark looks up the files of a batch; by default nearly every file has its own.
LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

_RECORD_DDL = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD.fields)

#: The ingest table: every message, classified, with record columns for valid lines.
INGEST_ROWS = (
    f"key string, partition int, offset bigint, timestamp timestamp, value string, reason string, "
    f"{_RECORD_DDL}, outcome string"
)
#: The file ingest table, per batch folder: every line, classified.
FILE_INGEST_ROWS = (
    f"file_name string, line_number bigint, timestamp timestamp, value string, reason string, "
    f"{_RECORD_DDL}, outcome string"
)
#: Rows of the update folders written by the totals and daily count streams.
TOTAL_UPDATE_ROWS = "key string, total double"
COUNT_UPDATE_ROWS = "client_key string, window_start timestamp, window_end timestamp, txn_count bigint"

_RECORD_TABLE = ("key", "partition", "offset", "timestamp", *RECORD_COLUMNS)
_DEAD_LETTER = ("partition", "offset", "timestamp", "value", "reason")
_FILE_RECORD = ("file_name", "line_number", "timestamp", *RECORD_COLUMNS)
_FILE_REJECT = ("file_name", "line_number", "timestamp", "value", "reason")


def _trigger(writer, trigger: dict | None):
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def _rejected_value() -> Column:
    """The line's text where it was rejected; a record's fields already hold a valid line's."""
    return F.when(F.col("reason").isNotNull(), F.col("value")).alias("value")


def classified_messages(messages: DataFrame, corrected: bool = False) -> DataFrame:
    """Decode and classify every message once: record columns for valid lines, reason for the rest."""
    classified = parse.classify(parse.feed_from_messages(messages), corrected)
    outcome = F.when(F.col("reason").isNull(), F.lit(RECORD_OUTCOME)).otherwise(F.lit(DEAD_LETTER_OUTCOME))
    return classified.select(
        F.col("externalNumber").alias("key"),
        "partition",
        "offset",
        "timestamp",
        _rejected_value(),
        "reason",
        *RECORD_COLUMNS,
        outcome.alias("outcome"),
    )


def start_ingest(
    messages: DataFrame,
    out: str,
    checkpoint: str,
    corrected: bool = False,
    trigger: dict | None = None,
    fmt: str = "parquet",
) -> StreamingQuery:
    """Parse a message stream once into the ingest table at ``out``.

    Valid lines go to the record partition, keyed by external number;
    invalid lines go to the dead-letter partition with their first reason,
    so a bad line never stops the stream.  Nothing is deduplicated.
    ``fmt`` is the file format: Parquet, or Spark's Avro format
    (``tradeflow.sinks.files.AVRO_FORMAT``).
    """
    writer = (
        classified_messages(messages, corrected)
        .writeStream.format(fmt)
        .partitionBy("outcome")
        .option("checkpointLocation", checkpoint)
        .option("path", out)
        .outputMode("append")
    )
    return _trigger(writer, trigger).start()


def read_records(spark: SparkSession, ingest: str, fmt: str = "parquet") -> DataFrame:
    """The record table of an ingest table: key, position, time and record columns."""
    table = spark.read.format(fmt).schema(INGEST_ROWS).load(ingest)
    return table.where(F.col("outcome") == RECORD_OUTCOME).select(*_RECORD_TABLE)


def read_dead_letter(spark: SparkSession, ingest: str, fmt: str = "parquet") -> DataFrame:
    """The dead-letter table of an ingest table: position, time, line text and reason."""
    table = spark.read.format(fmt).schema(INGEST_ROWS).load(ingest)
    return table.where(F.col("outcome") == DEAD_LETTER_OUTCOME).select(*_DEAD_LETTER)


def stream_records(spark: SparkSession, ingest: str) -> DataFrame:
    """The record table of an ingest table as a stream, committed files only."""
    stream = spark.readStream.options(**ANY_AGE).schema(INGEST_ROWS).parquet(ingest)
    return stream.where(F.col("outcome") == RECORD_OUTCOME).select(*_RECORD_TABLE)


def start_totals(
    records: DataFrame,
    updates: str,
    checkpoint: str,
    trigger: dict | None = None,
    metrics_name: str | None = "total_updates",
    topic_options: dict | None = None,
    carried_over: DataFrame | None = None,
) -> StreamingQuery:
    """Keep the net quantity per client and product group current from a record stream.

    The aggregation has no watermark, so no key ever expires; late and
    repeated records count.  Each batch writes the keys it changed, with
    their new totals, to ``updates/batch_id=<n>``.  With ``metrics_name``,
    each batch's progress reports the count and the smallest and largest
    total of its updates.  With ``topic_options`` the updates are also sent
    to a Kafka topic (see ``tradeflow.sinks.files.publish_to_topic``).
    ``carried_over``, a stream of ``key, total``, starts the totals from those
    that another job saved (see :func:`saved_totals_stream`).
    """
    keyed = parse.with_client_product_key(records.select("clientInformation", "productInformation", "transactionAmount"))
    amounts = keyed.select("key", "transactionAmount")
    if carried_over is not None:
        amounts = amounts.union(carried_over.select("key", "total"))
    totals = amounts.groupBy("key").agg(F.sum("transactionAmount").alias("total"))
    if metrics_name:
        totals = observe_updates(totals, metrics_name)

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(batch.select("key", "total"), updates, batch_id)
        if topic_options:
            publish_to_topic(written_batch(batch, updates, batch_id), "key", topic_options)

    writer = totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(write), trigger).start()


def start_daily_counts(
    records: DataFrame,
    updates: str,
    checkpoint: str,
    grace: str = "0 seconds",
    trigger: dict | None = None,
    topic_options: dict | None = None,
) -> StreamingQuery:
    """Keep trade counts per client and UTC day current from a record stream.

    The watermark trails the greatest message time seen by ``grace``; once it
    passes a day's end the day is closed, its state is dropped and later
    messages for it are left out.  Each batch writes the client days it
    changed, with their new counts, to ``updates/batch_id=<n>``.  State is
    keyed by the client struct; the JSON key is rendered on the updates.
    With ``topic_options`` the updates are also sent to a Kafka topic.
    """
    counts = (
        records.select("timestamp", "clientInformation")
        .withWatermark("timestamp", grace)
        .groupBy("clientInformation", F.window("timestamp", DAY).alias("window"))
        .agg(F.count(F.lit(1)).alias("txn_count"))
        .select(
            client_key(F.col("clientInformation")).alias("client_key"),
            F.col("window.start").alias("window_start"),
            F.col("window.end").alias("window_end"),
            "txn_count",
        )
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        tables.write_batch(batch, updates, batch_id)
        if topic_options:
            publish_to_topic(written_batch(batch, updates, batch_id), "client_key", topic_options)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(write), trigger).start()


def written_batch(batch: DataFrame, updates: str, batch_id: int) -> DataFrame:
    """The rows a micro-batch wrote to its update folder, read back so they are computed once."""
    return batch.sparkSession.read.parquet(f"{updates.rstrip('/')}/batch_id={batch_id}")


def update_metrics(spark: SparkSession, updates: str, stored: str | None = None) -> DataFrame:
    """Per micro-batch that wrote total updates: batch_id, updates, min_total, max_total.

    Computed from the update folders, so the metrics cover every batch ever
    written, over all restarts of the stream.  With ``stored``, the folder of a
    ``MetricsKeeper``, only batches whose metrics it lacks are read.
    """
    known = tables.batch_ids(spark, stored) if stored else set()
    batches = tables.read_batches(spark, updates, schema=TOTAL_UPDATE_ROWS, batches=tables.unread_batches(spark, updates, known))
    computed = batches.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("updates"), F.min("total").alias("min_total"), F.max("total").alias("max_total")
    )
    return computed.unionByName(stored_metrics(spark, stored)) if stored else computed


def totals_view(spark: SparkSession, updates: str) -> DataFrame:
    """The current totals: each key's total from the latest batch that changed it."""
    batches = tables.read_batches(spark, updates, schema=TOTAL_UPDATE_ROWS)
    return tables.latest_per_key(batches, ["key"], ["total"])


def totals_in_state(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The current totals as the totals stream itself holds them, read from its checkpoint.

    The state has one row per key as of the last finished batch, so no update
    is read, however many batches there were; also works while the stream runs.
    """
    if not tables.has_files(spark, f"{checkpoint.rstrip('/')}/commits"):
        return spark.createDataFrame([], TOTAL_UPDATE_ROWS)
    state = spark.read.format("statestore").load(checkpoint)
    return state.select(F.col("key.key").alias("key"), F.col("value.sum").alias("total"))


def save_totals(spark: SparkSession, checkpoint: str, folder: str) -> None:
    """Save the totals that a stopped totals stream holds, for a new job to start from."""
    totals_in_state(spark, checkpoint).write.parquet(folder)


def saved_totals_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Saved totals as a stream, whose checkpoint makes sure that they enter the new job once."""
    return spark.readStream.options(**ANY_AGE).schema(TOTAL_UPDATE_ROWS).parquet(folder)


def after_offsets(messages: DataFrame, covered: dict[int, int]) -> DataFrame:
    """Messages after the offsets that a saved result covers, per topic partition.

    The offsets are literals, so the scan skips files and row groups of covered messages.
    """
    if not covered:
        return messages
    later = ~F.col("partition").isin(list(covered))
    for partition, offset in covered.items():
        later = later | ((F.col("partition") == partition) & (F.col("offset") > offset))
    return messages.where(later)


def counts_view(spark: SparkSession, updates: str, saved: str | None = None) -> DataFrame:
    """The current daily counts: each client day's count from the latest batch that changed it.

    With ``saved``, a folder for earlier views, only batches newer than the
    last view there are read, and the new view is saved in turn.
    """
    keys, values = ["client_key", "window_start"], ["window_end", "txn_count"]
    if saved:
        return tables.refresh_view(spark, updates, saved, keys, values, COUNT_UPDATE_ROWS)
    return tables.latest_per_key(tables.read_batches(spark, updates, schema=COUNT_UPDATE_ROWS), keys, values)


def upsert_batch(batch: DataFrame, batch_id: int, table: str, keys: list[str], values: list[str]) -> None:
    """Merge one batch of an update log into version ``batch_id`` of a keyed table.

    The batch is reduced to its latest message per key and merged with the
    newest finished version before ``batch_id``: a key's row is replaced only
    by a message with a greater offset, so older or repeated messages change
    nothing, and a retried batch rewrites the same version from the same input.
    """
    spark = batch.sparkSession
    merged = latest_by_offset(batch, keys, values, keep_position=True)
    previous = tables.latest_version(spark, table, before=batch_id)
    if previous is not None:
        stored = spark.read.parquet(f"{table.rstrip('/')}/version={previous}")
        merged = latest_by_offset(stored.unionByName(merged), keys, values, keep_position=True)
    tables.write_version(merged, table, batch_id)


def start_upsert(
    updates: DataFrame,
    table: str,
    checkpoint: str,
    keys: list[str],
    values: list[str],
    trigger: dict | None = None,
    keep_versions: int | None = None,
) -> StreamingQuery:
    """Merge an update log into a keyed table batch by batch (see :func:`upsert_batch`).

    With ``keep_versions``, versions this query wrote are deleted once that
    many newer ones exist, so readers of the newest version have that many
    batch intervals to finish; versions written by other runs are never
    touched.  Without it every version is kept.
    """
    written: list[int] = []

    def merge(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, batch_id, table, keys, values)
        if batch_id not in written:
            written.append(batch_id)
        if keep_versions:
            while len(written) > keep_versions:
                tables.remove_version(batch.sparkSession, table, written.pop(0))

    writer = updates.writeStream.option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(merge), trigger).start()


def record_stream_from_table(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Published records (with partition, offset and timestamp) as a stream of Parquet files."""
    reader = spark.readStream.options(**ANY_AGE).schema(PUBLISHED_RECORD)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    return reader.parquet(folder)


def run(query: StreamingQuery) -> None:
    """Wait for a query started with an ``availableNow`` trigger to finish; raise if it failed."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error


def classified_lines(lines: DataFrame, corrected: bool = False) -> DataFrame:
    """Classify numbered text-file lines once: records for valid lines, a reason for the rest."""
    classified = parse.classify(parse.feed_from_lines(lines), corrected)
    outcome = F.when(F.col("reason").isNull(), F.lit(RECORD_OUTCOME)).otherwise(F.lit(REJECT_OUTCOME))
    return classified.withColumn("value", _rejected_value()).select(*_FILE_REJECT, *RECORD_COLUMNS, outcome.alias("outcome"))


def start_file_ingest(
    lines: DataFrame, out: str, checkpoint: str, corrected: bool = False, trigger: dict | None = None
) -> StreamingQuery:
    """Parse text-file lines arriving as a stream into the file ingest table at ``out``.

    ``lines`` comes from ``read_text_files_stream``.  The source's checkpoint
    remembers which files were read, so each run reads only new files.  Each
    micro-batch numbers its lines, classifies them once and writes records
    (``outcome=record``) and rejects (``outcome=reject``) to
    ``out/batch_id=<n>``; a retried batch rewrites its own folder.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = with_row_ids(batch).persist()
        try:
            classified = classified_lines(number_lines(rows), corrected)
            classified.write.mode("overwrite").partitionBy("outcome").parquet(f"{out.rstrip('/')}/batch_id={batch_id}")
        finally:
            rows.unpersist()

    writer = lines.writeStream.option("checkpointLocation", checkpoint)
    return _trigger(writer.foreachBatch(write), trigger).start()


def ingest_files_once(spark: SparkSession, folder: str, out: str, checkpoint: str, corrected: bool = False) -> None:
    """Ingest the text files of a folder that no earlier run read, then stop (see :func:`start_file_ingest`).

    Each task looks up many of the new files, so the time for that does not
    grow by a task for every file.
    """
    tasks = spark.conf.get(LOOKUP_TASKS)
    spark.conf.set(LOOKUP_TASKS, min(int(tasks), 2 * spark.sparkContext.defaultParallelism))
    try:
        run(start_file_ingest(read_text_files_stream(spark, folder), out, checkpoint, corrected))
    finally:
        spark.conf.set(LOOKUP_TASKS, tasks)


def read_file_records(spark: SparkSession, ingest: str) -> DataFrame:
    """The records of a file ingest table, keyed by file name and line number."""
    table = tables.read_batches(spark, ingest, schema=FILE_INGEST_ROWS)
    return table.where(F.col("outcome") == RECORD_OUTCOME).select(*_FILE_RECORD)


def read_file_rejects(spark: SparkSession, ingest: str) -> DataFrame:
    """The rejected lines of a file ingest table with their reason."""
    table = tables.read_batches(spark, ingest, schema=FILE_INGEST_ROWS)
    return table.where(F.col("outcome") == REJECT_OUTCOME).select(*_FILE_REJECT)


def start_trade_stream(
    spark: SparkSession,
    messages: DataFrame,
    out: str,
    trigger: dict | None = None,
    grace: str = "0 seconds",
    corrected: bool = False,
    totals_topic: dict | None = None,
    counts_topic: dict | None = None,
) -> dict[str, StreamingQuery]:
    """Start the whole trade stream as a service: ingest, running totals and daily counts.

    The topic is parsed once into ``out/ingest``; the totals and daily
    count queries read its record partition as streams, each with its own
    checkpoint under ``out/checkpoints``, and write their updates to
    ``out/total_updates`` and ``out/count_updates``.  Pass a processing-time
    trigger for a long-running service; the caller stops the queries.
    ``totals_topic`` and ``counts_topic`` hold the options of Kafka topics that
    get the updates too.  The metrics of each batch of totals are kept in
    ``out/total_metrics`` (see :func:`update_metrics`).
    """
    ingest = f"{out}/ingest"
    metrics = f"total_updates of {out}"  # a session may run several streams, each with its own metrics
    spark.streams.addListener(MetricsKeeper(spark, f"{out}/total_metrics", metrics))
    queries = {"ingest": start_ingest(messages, ingest, f"{out}/checkpoints/ingest", corrected, trigger)}
    queries["totals"] = start_totals(
        stream_records(spark, ingest), f"{out}/total_updates", f"{out}/checkpoints/totals", trigger, metrics, totals_topic
    )
    queries["counts"] = start_daily_counts(
        stream_records(spark, ingest), f"{out}/count_updates", f"{out}/checkpoints/counts", grace, trigger, counts_topic
    )
    return queries


def run_trade_stream_once(spark: SparkSession, messages: DataFrame, out: str, grace: str = "0 seconds") -> None:
    """Process what has arrived on the topic through the whole trade stream, then stop.

    The ingest runs first, so the totals and daily counts that follow see
    every record it wrote; each keeps its own checkpoint, so a later run
    continues where this one stopped.
    """
    ingest = f"{out}/ingest"
    run(start_ingest(messages, ingest, f"{out}/checkpoints/ingest"))
    totals = start_totals(stream_records(spark, ingest), f"{out}/total_updates", f"{out}/checkpoints/totals")
    counts = start_daily_counts(
        stream_records(spark, ingest), f"{out}/count_updates", f"{out}/checkpoints/counts", grace
    )
    run(totals)
    run(counts)

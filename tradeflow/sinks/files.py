"""File sinks: Avro record files, CSV reports and per-batch update folders."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.streaming.tables import latest_version, next_version

#: Spark's Avro file format, addressed by class name so it loads without the
#: short-name registration of the separate Avro package.
AVRO_FORMAT = "org.apache.spark.sql.avro.AvroFileFormat"


def _avro_string(name: str) -> dict:
    return {"name": name, "type": "string"}


#: The published record as an Avro schema: every field non-nullable, plus the message key.
RECORD_AVRO_SCHEMA = json.dumps(
    {
        "type": "record",
        "name": "TradeRecord",
        "namespace": "tradeflow.records",
        "fields": [
            _avro_string("key"),
            _avro_string("externalNumber"),
            {"name": "transactionAmount", "type": "double"},
            {
                "name": "clientInformation",
                "type": {
                    "type": "record",
                    "name": "ClientInformation",
                    "fields": [
                        _avro_string("clientType"),
                        {"name": "clientNumber", "type": "int"},
                        {"name": "accountNumber", "type": "int"},
                        {"name": "subAccountNumber", "type": "int"},
                    ],
                },
            },
            {
                "name": "productInformation",
                "type": {
                    "type": "record",
                    "name": "ProductInformation",
                    "fields": [
                        _avro_string("exchangeCode"),
                        _avro_string("productGroupCode"),
                        _avro_string("symbol"),
                        _avro_string("expirationDate"),
                    ],
                },
            },
        ],
    }
)

#: A report line: a key, quoted if it holds a quote, comma or line break, and a number.
REPORT_LINE = r'((?:"(?:[^"]++|"")*+"|[^",\r\n]*+),[^,\r\n]*+)\r\n'

AVRO_RECORD_COLUMNS = ("key", "externalNumber", "transactionAmount", "clientInformation", "productInformation")


def write_records_avro(keyed_records: DataFrame, path: str, mode: str = "append") -> None:
    """Write keyed records as Avro files with the record schema; appends by default."""
    (
        keyed_records.select(*AVRO_RECORD_COLUMNS)
        .write.format(AVRO_FORMAT)
        .option("avroSchema", RECORD_AVRO_SCHEMA)
        .mode(mode)
        .save(path)
    )


def read_records_avro(spark: SparkSession, path: str) -> DataFrame:
    """Read Avro record files back."""
    return spark.read.format(AVRO_FORMAT).option("avroSchema", RECORD_AVRO_SCHEMA).load(path)


def write_csv_report(lines: DataFrame, path: str, single_file: bool = False) -> str:
    """Replace the report at ``path`` with headerless lines ending in CR LF; return the folder written.

    ``lines`` holds one preformatted ``line`` per row.  Each report is a new
    folder ``path/version=<n>`` of part files (``single_file`` asks for one).
    It becomes the current report when its write has finished, so readers never
    see half a report and a failed run leaves the one before in place.
    """
    out = lines.select("line")
    return _write_report(out.coalesce(1) if single_file else out, path, "\r\n")


def _write_report(lines: DataFrame, path: str, line_end: str) -> str:
    folder = f"{path.rstrip('/')}/version={next_version(lines.sparkSession, path)}"
    lines.write.option("lineSep", line_end).text(folder)
    return folder


def write_json_report(totals: DataFrame, path: str) -> str:
    """Replace the report at ``path`` with one JSON object, as :func:`write_csv_report` does; return the folder written."""
    return _write_report(totals.select("json"), path, "\n")


def read_json_report(spark: SparkSession, path: str) -> DataFrame:
    """The current JSON report at ``path`` as rows: each member's ``key`` and ``total``."""
    report = spark.read.text(_current_report(spark, path))
    return report.select(F.explode(F.from_json("value", "map<string,double>")).alias("key", "total"))


def _current_report(spark: SparkSession, path: str) -> str:
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"no finished report under {path}")
    return f"{path.rstrip('/')}/version={version}"


def read_csv_report(spark: SparkSession, path: str) -> DataFrame:
    """The current report at ``path``: each ``key`` and its ``line``, quoted line breaks included.

    A part file is read as one text; its size is bounded by the number of keys.
    """
    parts = spark.read.text(_current_report(spark, path), wholetext=True)
    line = F.explode(F.regexp_extract_all("value", F.lit(REPORT_LINE), F.lit(1))).alias("line")
    field = F.regexp_extract("line", r"(?s)^(.*),[^,]*$", 1)
    inner = F.replace(F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return parts.select(line).select(F.when(field.startswith('"'), inner).otherwise(field).alias("key"), "line")


def write_snapshot_json(snapshot: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a snapshot of any size as JSON lines, one object per key, in parallel.

    The one-object JSON view folds every key into a single value; for an
    export whose size is not bounded, each task writes its own keys instead.
    """
    snapshot.write.mode(mode).json(path)


def topic_messages(rows: DataFrame, key: str) -> DataFrame:
    """Rows as topic messages: the ``key`` column as message key, the whole row as JSON text as value."""
    return rows.select(F.col(key).cast("string").alias("key"), F.to_json(F.struct(*rows.columns)).alias("value"))


def publish_to_topic(rows: DataFrame, key: str, options: dict) -> None:
    """Send rows to a Kafka topic as :func:`topic_messages`.

    Needs Spark's Kafka connector; ``options`` holds ``kafka.bootstrap.servers``
    and ``topic``.  Kafka writes are at least once: a retried batch sends its
    rows again, and readers keep the latest value per key.
    """
    topic_messages(rows, key).write.format("kafka").options(**options).save()

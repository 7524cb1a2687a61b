"""Web archives without repeated payloads.

Pages become WARC records.  Headers alone are shuffled by payload digest to
settle which of equal payloads stays a full ``response``; the others are written
anew as ``revisit`` records that name it and carry no payload.  Where repeated
digests are too many to broadcast, joining them to the pages moves each payload
once.
Reading an archive back joins each revisit to its response.

Spark's text writer makes the files: a WARC record ends with two line breaks,
which is the writer's line separator, so files are committed like any other
output and can lie on any store.  All records of a run carry the run's
``WARC-Warcinfo-ID`` as their first header; the reader separates records at
that line, which no payload can hold by chance.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.llm.workspace import Workspace

BREAK = "\r\n"
END = BREAK * 2
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Digits of Spark's base 32 and of RFC 4648, in the order of their values.
_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in base 32: 160 bits are eight times four digits."""
    digest = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digest, start, 5), 16, 32), 4, "0") for start in range(1, 41, 5)]
    return F.translate(F.concat(*groups), _DIGITS, _BASE32)


def _opening(run: str) -> str:
    return f"WARC/1.1{BREAK}WARC-Warcinfo-ID: <urn:uuid:{run}>{BREAK}"


def write_archive(
    pages: DataFrame, path: str, work: Workspace, least_bytes: int = 0, id_col: str = "page_id", url_col: str = "url", payload_col: str = "html"
) -> str:
    """Write a record per page under ``path``, and return the run's id, which ``read_archive`` needs.

    Of records with equal payloads of at least ``least_bytes`` bytes, that with
    the largest id is the response (rows that repeat id and payload alike are
    all responses) and the others revisit it.  A null payload is empty, a null
    id counts as smaller than any other, a null url has no target header.
    """
    run = str(uuid.uuid4())
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    records = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), payload.alias("payload"))
    records = records.select("*", base32_sha1(F.col("payload")).alias("digest"), F.octet_length("payload").alias("bytes"))
    repeated = (
        records.where(F.col("bytes") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("original"), F.count("*").alias("n"))
        .where("n > 1 and original is not null")
        .drop("n")
    )
    repeated = work.write("repeated", repeated)
    # Small payloads may share a digest only with each other, so the digest alone decides.
    records = records.join(repeated, "digest", "left")
    revisit = F.col("original").isNotNull() & ~F.col("id").eqNullSafe(F.col("original"))
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value, F.lit(BREAK))
    page = lambda column: F.concat(F.lit("<urn:page:"), F.coalesce(column.cast("string"), F.lit("")), F.lit(">"))
    http = F.concat(
        F.lit(f"HTTP/1.1 200 OK{BREAK}Content-Type: text/html; charset=utf-8{BREAK}"),
        line("Content-Length", F.col("bytes").cast("string")),
        F.lit(BREAK),
    )
    url = F.replace(F.replace(F.col("url"), F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A"))
    headers = F.concat(
        F.lit(_opening(run)),
        line("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        line("WARC-Record-ID", page(F.col("id"))),
        line("WARC-Date", F.lit(datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ"))),
        F.coalesce(line("WARC-Target-URI", url), F.lit("")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), F.col("digest"))),
        F.when(revisit, F.concat(line("WARC-Refers-To", page(F.col("original"))), line("WARC-Profile", F.lit(REVISIT_PROFILE)))).otherwise(""),
        F.lit(f"Content-Type: application/http; msgtype=response{BREAK}"),
        line("Content-Length", (F.octet_length(http) + F.when(revisit, 0).otherwise(F.col("bytes"))).cast("string")),
        F.lit(BREAK),
        http,
    )
    body = F.when(revisit, F.lit(b"")).otherwise(F.col("payload"))
    record = F.concat(headers.cast("binary"), body).cast("string").alias("value")
    records.select(record).write.option("lineSep", END).option("compression", "gzip").text(path)
    return run


def read_archive(spark: SparkSession, path: str, run: str) -> DataFrame:
    """The records of an archive: ``page_id, url, record_type, refers_to, payload_digest, payload``.

    The payload of a revisit is null.
    """
    opening = _opening(run)
    text = spark.read.option("lineSep", END + opening).text(path).select(F.replace("value", F.lit(opening), F.lit("")).alias("value"))
    head = F.substring_index("value", END, 1)
    rest = F.col("value").cast("binary")
    field = lambda name: F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: ([^\r\n]*)", 1), F.lit(""))
    page = lambda name: F.nullif(F.regexp_extract("head", rf"(?:^|\r\n){name}: <urn:page:(-?\d*)>", 1), F.lit("")).cast("long")
    records = text.select(head.alias("head"), F.substr(rest, F.octet_length(head) + 5).alias("block")).select(
        "head", F.substr("block", F.lit(1), field("Content-Length").cast("int")).alias("block")
    )
    start = F.octet_length(F.substring_index(F.col("block").cast("string"), END, 1)) + 5
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        field("WARC-Target-URI").alias("url"),
        field("WARC-Type").alias("record_type"),
        page("WARC-Refers-To").alias("refers_to"),
        F.replace(field("WARC-Payload-Digest"), F.lit("sha1:"), F.lit("")).alias("payload_digest"),
        F.when(field("WARC-Type") == "response", F.substr("block", start)).alias("payload"),
    )


def resolve_revisits(headers: DataFrame) -> DataFrame:
    """Give each revisit the size of the payload that its response holds.

    ``headers`` has ``page_id, record_type, refers_to, payload_digest`` and
    ``payload_bytes``, which is null for revisits.
    """
    originals = (
        headers.where("record_type = 'response'")
        .groupBy(F.col("page_id").alias("refers_to"), "payload_digest")
        .agg(F.first("payload_bytes").alias("original_bytes"))
    )
    found = headers.join(originals, ["refers_to", "payload_digest"], "left")
    return found.withColumn("payload_bytes", F.coalesce("payload_bytes", "original_bytes")).drop("original_bytes")


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive all pages without repeated payloads, and describe each record as read back."""
    work = Workspace(spark, "warc")
    archive = f"{work.path}/archive"
    run = write_archive(spark.read.parquet(f"{sf_dir}/pages.parquet"), archive, work)
    headers = read_archive(spark, archive, run).select(
        "page_id",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.when(F.col("payload").isNull(), F.col("payload_digest")).otherwise(base32_sha1(F.col("payload"))).alias("payload_digest"),
        "record_type",
        "refers_to",
        "url",
    )
    return resolve_revisits(work.write("headers", headers)).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url"
    )

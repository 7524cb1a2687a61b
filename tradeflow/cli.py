"""Run a named job over a data folder and write its result.

    spark-submit tradeflow/cli.py client_product_totals s3://bucket/trades s3://bucket/out/totals
    spark-submit tradeflow/cli.py serve s3://bucket/topic s3://bucket/stream --trigger "1 minute"
    spark-submit tradeflow/cli.py stream_totals_csv s3://bucket/stream s3://bucket/report
    python -m tradeflow.cli --list

``serve`` runs the trade stream as a service over a topic folder: ingest,
running totals and daily counts, each with its own checkpoint under the
output folder.  With ``--once`` it processes what has arrived and stops.  With
``--kafka SERVERS`` the topic is one of a Kafka cluster, given by its name; Spark's
Kafka connector must then be on the classpath.
``stream_totals_json`` and ``stream_totals_csv`` report the current totals of
such an output folder, also while the service runs: one JSON object of key to
total, or a CSV report that replaces the one before.

The session comes from ``spark-submit`` (or a local default); jobs that keep
stream checkpoints or intermediate copies use ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

FORMATS = ("parquet", "json", "csv")
STREAM_REPORTS = ("stream_totals_json", "stream_totals_csv")


def parse_args(argv: list[str]) -> argparse.Namespace:
    parser = argparse.ArgumentParser(prog="tradeflow", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("data_dir", nargs="?", help="folder holding the tables as <name>.parquet")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", choices=FORMATS, default="parquet")
    parser.add_argument("--mode", default="errorifexists", help="Spark save mode for the result")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    parser.add_argument("--trigger", default="1 minute", help="serve: processing-time trigger interval")
    parser.add_argument("--once", action="store_true", help="serve: process what has arrived, then stop")
    parser.add_argument("--kafka", metavar="SERVERS", help="serve: read the topic of this name from these Kafka servers")
    return parser.parse_args(argv)


def serve(spark: SparkSession, topic: str, out: str, trigger: str, once: bool, kafka: str | None = None) -> int:
    """Run the trade stream over a topic folder or a Kafka topic until it stops (or once, with ``once``)."""
    from tradeflow.sources import topic as source
    from tradeflow.streaming import jobs

    kind = {"fmt": "kafka", "options": {"kafka.bootstrap.servers": kafka, "subscribe": topic}} if kafka else {}
    messages = source.read_topic_stream(spark, topic, **kind)
    if once:
        jobs.run_trade_stream_once(spark, messages, out)
        return 0
    jobs.start_trade_stream(spark, messages, out, trigger={"processingTime": trigger})
    spark.streams.awaitAnyTermination()
    return 0


def report_stream(spark: SparkSession, job: str, stream: str, output: str, mode: str) -> int:
    """Write the current totals of a trade stream's output folder as JSON or as a CSV report."""
    from tradeflow.operators import reports
    from tradeflow.sinks.files import write_csv_report
    from tradeflow.streaming.jobs import totals_in_state

    totals = totals_in_state(spark, f"{stream.rstrip('/')}/checkpoints/totals")
    if job == "stream_totals_json":
        reports.totals_json(totals).write.mode(mode).text(output)
    else:
        write_csv_report(reports.report_lines(totals), output)
    return 0


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> int:
    from tradeflow.plans.catalog import jobs

    args = parse_args(sys.argv[1:] if argv is None else argv)
    catalog = jobs()
    if args.list:
        for name, job in sorted(catalog.items()):
            summary = (job.__doc__ or "").strip().splitlines()[0] if job.__doc__ else ""
            print(f"{name}\t{summary}")
        return 0
    if args.job == "serve" and args.data_dir and args.output:
        session = spark or SparkSession.builder.appName("tradeflow serve").getOrCreate()
        return serve(session, args.data_dir, args.output, args.trigger, args.once, args.kafka)
    if args.job in STREAM_REPORTS and args.data_dir and args.output:
        session = spark or SparkSession.builder.appName(f"tradeflow {args.job}").getOrCreate()
        return report_stream(session, args.job, args.data_dir, args.output, args.mode)
    if not (args.job and args.data_dir and args.output):
        print("usage: tradeflow JOB DATA_DIR OUTPUT [--format parquet|json|csv]", file=sys.stderr)
        return 2
    if args.job not in catalog:
        print(f"unknown job {args.job!r}; see --list", file=sys.stderr)
        return 2
    session = spark or SparkSession.builder.appName(f"tradeflow {args.job}").getOrCreate()
    result = catalog[args.job](session, args.data_dir)
    writer = result.write.mode(args.mode)
    if args.format == "csv":
        writer = writer.option("header", True)
    writer.format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())

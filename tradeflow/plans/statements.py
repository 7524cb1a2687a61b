"""Jobs that report on accounts, on a change of parser and on recovered trades, over the trade topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeflow.layout import INPUT_TOPIC
from tradeflow.operators import parse, recovery, statements
from tradeflow.plans.feed import topic_feed
from tradeflow.session import run_dir


def account_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily position report: trades per account, contract and trade date, and the closing position."""
    return statements.account_positions(topic_feed(spark, data_dir))


def client_fee_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly statement of broker fees, clearing fees and commissions per client and currency."""
    return statements.fee_statement(topic_feed(spark, data_dir))


def corrected_parser_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client and product group whose total or number of records the corrected parser would change."""
    return recovery.parser_impact(topic_feed(spark, data_dir))


def recover_rejected_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover trades from lines that were rejected as too long; return every trade found.

    Writes three tables to the run's folder: ``recovered``, the trades;
    ``messages``, those that no message delivered on its own, ready for the
    input topic; and ``dead_letter``, the rejected lines that hold no valid trade.
    """
    out, feed = run_dir(spark, "recover_rejected_lines"), topic_feed(spark, data_dir)
    trades = recovery.recoverable_trades(feed)
    trades.write.parquet(f"{out}/recovered")
    recovered = spark.read.schema(trades.schema).parquet(f"{out}/recovered")
    recovered.where(~F.col("already_delivered")).select(
        F.lit(None).cast("binary").alias("key"), F.encode("value", "UTF-8").alias("value"), F.lit(INPUT_TOPIC).alias("topic")
    ).write.parquet(f"{out}/messages")
    found = recovered.select("partition", "offset").distinct()
    parse.quarantine(feed).join(found, ["partition", "offset"], "left_anti").write.parquet(f"{out}/dead_letter")
    return recovered.select(
        "partition", "offset", "piece", "value", "externalNumber", "transactionAmount", "already_delivered"
    )

"""What a change of parser would move, and trades hidden in lines rejected for their length."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.layout import LINE_LENGTH
from tradeflow.operators import parse


def parser_impact(feed: DataFrame) -> DataFrame:
    """Client and product group keys whose total or number of records the corrected parser changes.

    Each line is read once under both sets of rules.  The corrected parser
    accepts only lines that the default one accepts too, and gives them the
    same key, so one aggregation compares the two.
    """
    accepted = parse.with_client_product_key(parse.classify(feed).where(F.col("reason").isNull()))
    typed = parse.typed_field_columns(corrected=True)
    amount = (typed["quantity_long"] - typed["quantity_short"]).cast("double")
    both = accepted.select(
        "key", "transactionAmount", F.when(parse.reject_reason(corrected=True).isNull(), amount).alias("corrected")
    )
    totals = both.groupBy("key").agg(
        F.count(F.lit(1)).alias("records_default"),
        F.count("corrected").alias("records_corrected"),
        F.sum("transactionAmount").alias("total_default"),
        F.coalesce(F.sum("corrected"), F.lit(0.0)).alias("total_corrected"),
    )
    return totals.where("records_default <> records_corrected or total_default <> total_corrected")


def recoverable_trades(feed: DataFrame) -> DataFrame:
    """Valid trades inside lines that are too long: partition, offset, piece, value and the record columns.

    A line with nothing but spaces after its 176th character is one padded
    trade; a line whose length is a multiple of 176 is several trades run
    together.  ``already_delivered`` tells whether some message is exactly that
    trade, so that publishing it would count it twice.
    """
    line, length = F.col("value"), F.length("value")
    padded = F.rtrim(F.substr(line, F.lit(LINE_LENGTH + 1))) == ""
    joined = F.transform(
        F.sequence(F.lit(0), F.floor(length / LINE_LENGTH).cast("int") - 1),
        lambda i: F.substr(line, i * LINE_LENGTH + 1, F.lit(LINE_LENGTH)),
    )
    pieces = F.when(padded, F.array(F.substring(line, 1, LINE_LENGTH))).when(length % LINE_LENGTH == 0, joined)
    cut = feed.where(length > LINE_LENGTH).select("partition", "offset", F.posexplode(pieces).alias("piece", "value"))
    trades = parse.classify(cut.withColumn("piece", F.col("piece") + 1)).where(F.col("reason").isNull()).drop("reason")
    delivered = (
        feed.where(length == LINE_LENGTH)
        .select("value")
        .join(trades.select("value").distinct(), "value", "left_semi")
        .distinct()
        .withColumn("already_delivered", F.lit(True))
    )
    return trades.join(delivered, "value", "left").withColumn(
        "already_delivered", F.coalesce("already_delivered", F.lit(False))
    )

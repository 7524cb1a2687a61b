"""Reports an account holder gets: daily positions per contract, and fees per month and currency.

Both reduce the lines with one ordinary aggregation, combined before the
shuffle, so a client that places a large share of all trades sends a partial
row per task and group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradeflow.functions.dates import calendar_expiry
from tradeflow.functions.text import trimmed
from tradeflow.operators.parse import field, reject_reason, typed_field_columns

_CONTRACT = (
    "client_type", "client_number", "account_number", "subaccount_number",
    "exchange_code", "product_group_code", "symbol", "expiration_date",
)
#: Fee name in the statement and the layout field of its amount; code and currency follow it.
_FEES = {"broker": "broker_fee", "clearing": "clearing_fee", "commission": "commission"}


def account_positions(feed: DataFrame) -> DataFrame:
    """What each account bought and sold per contract and trade date, and its position at the end of that date.

    Lines are those the corrected parser accepts.  A trade date that is not a
    real date is null and counts as the earliest.  The running position is
    taken over one row per trade date, not over trades.
    """
    typed = typed_field_columns(corrected=True)
    typed["exchange_code"] = typed["exchange_text"]
    typed["expiration_date"] = calendar_expiry(field("expiration_date"))
    traded = feed.where(reject_reason(corrected=True).isNull()).select(
        *[typed[name].alias(name) for name in (*_CONTRACT, "quantity_long", "quantity_short")],
        calendar_expiry(field("transaction_date")).alias("trade_date"),
    )
    daily = traded.groupBy(*_CONTRACT, "trade_date").agg(
        F.sum("quantity_long").alias("quantity_long"), F.sum("quantity_short").alias("quantity_short")
    )
    upto = Window.partitionBy(*_CONTRACT).orderBy(F.asc_nulls_first("trade_date")).rowsBetween(Window.unboundedPreceding, 0)
    return daily.withColumn("closing_position", F.sum(F.col("quantity_long") - F.col("quantity_short")).over(upto))


def fee_statement(feed: DataFrame) -> DataFrame:
    """Fees debited and credited per client number, month of the transaction date, fee and currency.

    Lines are those the corrected parser accepts.  A fee whose amount is not
    all digits, or whose code is neither D nor C, is counted as ``unreadable``
    and enters no sum.
    """
    fees = F.array(
        *[
            F.struct(
                F.lit(fee).alias("fee"),
                trimmed(field(f"{name}_currency")).alias("currency"),
                trimmed(field(name)).alias("amount"),
                field(f"{name}_dc").alias("code"),
            )
            for fee, name in _FEES.items()
        ]
    )
    charged = feed.where(reject_reason(corrected=True).isNull()).select(
        typed_field_columns(corrected=True)["client_number"].alias("client_number"),
        F.trunc(calendar_expiry(field("transaction_date")), "month").alias("month"),
        F.inline(fees),
    )
    readable = F.col("amount").rlike(r"^[0-9]+\z") & F.col("code").isin("D", "C")
    amount = F.when(readable, F.col("amount").try_cast("bigint"))
    return charged.groupBy("client_number", "month", "fee", "currency").agg(
        F.coalesce(F.sum(F.when(F.col("code") == "D", amount)), F.lit(0)).alias("debit"),
        F.coalesce(F.sum(F.when(F.col("code") == "C", amount)), F.lit(0)).alias("credit"),
        F.count(F.when(~readable, 1)).alias("unreadable"),
    )

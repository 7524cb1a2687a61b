"""Replay of the update streams: the new value of a key after every message.

Updates carry the new cumulative value, not the change.  Both replays are
running aggregates in (partition, offset) order, computed block-wise so that
a busy key does not end up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.keys import client_key
from tradeflow.operators.parse import with_client_product_key
from tradeflow.operators.scan import running_aggregate


#: Offsets per block for values kept per key: only a very busy key fills one, and others have few blocks.
KEY_BLOCK_ROWS = 1 << 22


def keyed_amounts(records: DataFrame) -> DataFrame:
    """The columns the totals replay needs: position, client and product group key, amount."""
    keyed = with_client_product_key(
        records.select("partition", "offset", "clientInformation", "productInformation", "transactionAmount")
    )
    return keyed.select("partition", "offset", "key", "transactionAmount")


def totals_changelog(records: DataFrame, *, block_rows: int | None = None) -> DataFrame:
    """After each record, the cumulative total of its client and product group key."""
    return keyed_totals_changelog(keyed_amounts(records), block_rows=block_rows)


def keyed_totals_changelog(keyed: DataFrame, *, block_rows: int | None = None) -> DataFrame:
    """As :func:`totals_changelog`, over the columns of :func:`keyed_amounts`."""
    running = running_aggregate(keyed, ["key"], "transactionAmount", "sum", "total", block_rows=block_rows or KEY_BLOCK_ROWS)
    return running.select("partition", "offset", "key", "total")


def counts_changelog(flagged: DataFrame, *, block_rows: int | None = None) -> DataFrame:
    """After each message that was not late, the new count of its client and day, from 1.

    The running count groups on the client struct; the JSON key is rendered
    on the output rows.
    """
    counted = flagged.where(~F.col("late")).select(
        "partition", "offset", "clientInformation", "window_start", "window_end"
    )
    running = running_aggregate(
        counted, ["clientInformation", "window_start"], F.lit(1), "count", "txn_count", block_rows=block_rows or KEY_BLOCK_ROWS
    )
    return running.select(
        "partition",
        "offset",
        client_key(F.col("clientInformation")).alias("client_key"),
        "window_start",
        "window_end",
        "txn_count",
    )

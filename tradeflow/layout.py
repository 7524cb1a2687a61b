"""The fixed-width trade line layout and the record schemas, as data."""

from __future__ import annotations

from pyspark.sql import types as T

#: Length of every valid trade line, in characters.
LINE_LENGTH = 176

#: The 34 fields of a trade line: (column name, first position, last position),
#: 1-based and inclusive, covering positions 1-176 without gaps.
FIELDS: tuple[tuple[str, int, int], ...] = (
    ("record_code", 1, 3),
    ("client_type", 4, 7),
    ("client_number", 8, 11),
    ("account_number", 12, 15),
    ("subaccount_number", 16, 19),
    ("opposite_party_code", 20, 25),
    ("product_group_code", 26, 27),
    ("exchange_code", 28, 31),
    ("symbol", 32, 37),
    ("expiration_date", 38, 45),
    ("currency_code", 46, 48),
    ("movement_code", 49, 50),
    ("buy_sell_code", 51, 51),
    ("quantity_long_sign", 52, 52),
    ("quantity_long", 53, 62),
    ("quantity_short_sign", 63, 63),
    ("quantity_short", 64, 73),
    ("broker_fee", 74, 85),
    ("broker_fee_dc", 86, 86),
    ("broker_fee_currency", 87, 89),
    ("clearing_fee", 90, 101),
    ("clearing_fee_dc", 102, 102),
    ("clearing_fee_currency", 103, 105),
    ("commission", 106, 117),
    ("commission_dc", 118, 118),
    ("commission_currency", 119, 121),
    ("transaction_date", 122, 129),
    ("future_reference", 130, 135),
    ("ticket_number", 136, 141),
    ("external_number", 142, 147),
    ("transaction_price", 148, 162),
    ("trader_initials", 163, 168),
    ("opposite_trader_id", 169, 175),
    ("open_close_code", 176, 176),
)

FIELD_NAMES: tuple[str, ...] = tuple(name for name, _, _ in FIELDS)
FIELD_SPANS: dict[str, tuple[int, int]] = {name: (start, end - start + 1) for name, start, end in FIELDS}

#: Message raised when a guarded feed holds a missing or malformed line.
INVALID_LINE_MESSAGE = "The input data is missing or in an invalid format"

#: The topic that trade lines arrive on.
INPUT_TOPIC = "connect-input"

#: Reject reasons, in the order they are tested; a line gets the first that applies.
REASONS: tuple[str, ...] = ("missing", "length", "number", "date")

CLIENT_INFORMATION = T.StructType(
    [
        T.StructField("clientType", T.StringType()),
        T.StructField("clientNumber", T.IntegerType()),
        T.StructField("accountNumber", T.IntegerType()),
        T.StructField("subAccountNumber", T.IntegerType()),
    ]
)

PRODUCT_INFORMATION = T.StructType(
    [
        T.StructField("exchangeCode", T.StringType()),
        T.StructField("productGroupCode", T.StringType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("expirationDate", T.StringType()),
    ]
)

#: The published trade record.
RECORD = T.StructType(
    [
        T.StructField("externalNumber", T.StringType()),
        T.StructField("transactionAmount", T.DoubleType()),
        T.StructField("clientInformation", CLIENT_INFORMATION),
        T.StructField("productInformation", PRODUCT_INFORMATION),
    ]
)
RECORD_COLUMNS: tuple[str, ...] = tuple(f.name for f in RECORD.fields)

#: A message topic as Spark's Kafka source presents it.
TOPIC_MESSAGE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
    ]
)

#: Lines of trade text files with their position and the file's modification time.
FILE_LINE = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("line_number", T.LongType()),
        T.StructField("value", T.StringType()),
        T.StructField("file_time", T.TimestampType()),
    ]
)

#: Records as published on the record topic, with their message position.
PUBLISHED_RECORD = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        *RECORD.fields,
    ]
)

#: The totals changelog topic.
TOTAL_UPDATE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("key", T.StringType()),
        T.StructField("total", T.DoubleType()),
        T.StructField("topic", T.StringType()),
    ]
)

#: The daily counts changelog topic.
COUNT_UPDATE = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("client_key", T.StringType()),
        T.StructField("window_start", T.TimestampType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("txn_count", T.LongType()),
        T.StructField("topic", T.StringType()),
    ]
)

#: Length of the daily count window.
DAY = "1 day"
DAY_SECONDS = 86_400

#: Declared schemas of the tables a data folder holds, so reads infer nothing.
TABLE_SCHEMAS = {
    "feed_messages": TOPIC_MESSAGE,
    "feed_lines": FILE_LINE,
    "trade_records": PUBLISHED_RECORD,
    "total_updates": TOTAL_UPDATE,
    "count_updates": COUNT_UPDATE,
}

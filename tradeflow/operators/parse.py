"""Validate fixed-width trade lines and turn them into typed nested records.

A *feed* is a DataFrame with a ``value`` string column (one trade line) plus
position columns that are carried through unchanged (``timestamp`` and either
``partition``/``offset`` for a topic or ``file_name``/``line_number`` for text
files).  Everything here is a projection or a filter over built-in
expressions, so parsing is one narrow stage and works unchanged on streams.

Two modes exist.  The default reproduces the original parser, defects
included: lenient integers that wrap at 32 bits, expiry month digits read as
minutes, and the account number used as exchange code.  ``corrected=True``
reads strict integers without overflow, real calendar dates and the real
exchange code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeflow.functions.dates import calendar_expiry, legacy_expiry_field_valid, legacy_expiry_text
from tradeflow.functions.keys import client_key, client_product_key
from tradeflow.functions.text import (
    lenient_int,
    lenient_int_ok,
    strict_int,
    strict_int_ok,
    strict_long,
    trimmed,
    utf8_text,
    wrap_int32,
)
from tradeflow.layout import FIELD_SPANS, FIELDS, INVALID_LINE_MESSAGE, LINE_LENGTH, RECORD_COLUMNS

TOPIC_POSITION = ("partition", "offset")
FILE_POSITION = ("file_name", "line_number")

_INTEGER_FIELDS = ("client_number", "account_number", "subaccount_number", "quantity_long", "quantity_short")


def field_text(line: str, name: str) -> str:
    """The untrimmed text of one layout field of a Python string line."""
    start, width = FIELD_SPANS[name]
    return line[start - 1 : start - 1 + width]


def field(name: str, value: Column | str = "value") -> Column:
    """The untrimmed text of one layout field of a line."""
    start, width = FIELD_SPANS[name]
    return F.substring(F.col(value) if isinstance(value, str) else value, start, width)


def feed_from_messages(messages: DataFrame) -> DataFrame:
    """Topic messages to a feed: value decoded as UTF-8, with time, partition and offset.

    The message key and topic are dropped; null values stay null.
    """
    return messages.select(
        utf8_text("value").alias("value"),
        F.col("timestamp"),
        F.col("partition"),
        F.col("offset"),
    )


def feed_from_lines(lines: DataFrame) -> DataFrame:
    """Text-file lines to a feed: the file's modification time becomes the timestamp."""
    return lines.select(
        F.col("value"),
        F.col("file_time").alias("timestamp"),
        F.col("file_name"),
        F.col("line_number"),
    )


def split_fixed_width(feed: DataFrame, keep: tuple[str, ...] = TOPIC_POSITION) -> DataFrame:
    """Split each 176-character line into its 34 untrimmed text fields.

    Lines of any other length are left out.  ``keep`` names the position
    columns carried in front of the fields.
    """
    fields = [F.substring("value", start, end - start + 1).alias(name) for name, start, end in FIELDS]
    return feed.where(F.length("value") == LINE_LENGTH).select(*keep, *fields)


def typed_field_columns(value: Column | str = "value", corrected: bool = False) -> dict[str, Column]:
    """Typed values of the fields the job reads, keyed by column name.

    Text fields are trimmed of characters up to U+0020 with case kept.
    Integers are lenient (default) or strict (corrected); unreadable ones are
    null.  ``expiry`` is the rendered expiry text, null when unreadable.
    """
    read_int = strict_int if corrected else lenient_int
    read_quantity = strict_long if corrected else lenient_int
    return {
        "client_type": trimmed(field("client_type", value)),
        "client_number": read_int(field("client_number", value)),
        "account_number": read_int(field("account_number", value)),
        "account_text": trimmed(field("account_number", value)),
        "subaccount_number": read_int(field("subaccount_number", value)),
        "product_group_code": trimmed(field("product_group_code", value)),
        "exchange_text": trimmed(field("exchange_code", value)),
        "symbol": trimmed(field("symbol", value)),
        "quantity_long": read_quantity(field("quantity_long", value)),
        "quantity_short": read_quantity(field("quantity_short", value)),
        "external_number": trimmed(field("external_number", value)),
        "expiry": (
            F.date_format(calendar_expiry(field("expiration_date", value)), "yyyy-MM-dd")
            if corrected
            else legacy_expiry_text(field("expiration_date", value))
        ),
    }


def typed_fields(feed: DataFrame, keep: tuple[str, ...] = TOPIC_POSITION) -> DataFrame:
    """The fields the job uses as typed values, for lines of exactly 176 characters.

    Integers are read leniently as the original parser does (numeric prefix,
    commas ignored, wrapped to 32 bits), null when unreadable.
    """
    typed = typed_field_columns()
    names = (
        "client_type",
        "client_number",
        "account_number",
        "account_text",
        "subaccount_number",
        "product_group_code",
        "symbol",
        "quantity_long",
        "quantity_short",
        "external_number",
    )
    return feed.where(F.length("value") == LINE_LENGTH).select(*keep, *[typed[n].alias(n) for n in names])


def readable_checks(value: Column | str = "value", corrected: bool = False) -> dict[str, Column]:
    """Whether each integer field and the expiry of a 176-character line can be read.

    These are cheap pattern tests on the untrimmed fields, equivalent to the
    typed value being non-null; filters use them so that validating a line
    does not compute its values.
    """
    if corrected:
        checks = {}
        for name in _INTEGER_FIELDS:
            # A minus and at most nine digits always fit the 32 or 64 bits the field is read into.
            fits = FIELD_SPANS[name][1] <= 9 or name.startswith("quantity")
            checks[name] = strict_int_ok(field(name, value)) if fits else strict_int(field(name, value)).isNotNull()
        checks["expiry"] = calendar_expiry(field("expiration_date", value)).isNotNull()
    else:
        checks = {name: lenient_int_ok(field(name, value)) for name in _INTEGER_FIELDS}
        checks["expiry"] = legacy_expiry_field_valid(field("expiration_date", value))
    return checks


def reject_reason(value: Column | str = "value", corrected: bool = False) -> Column:
    """The first reason a line fails, or null for a valid line.

    ``missing`` (null), ``length`` (not exactly 176 characters, no trimming
    first), ``number`` (an unreadable client, account, subaccount or quantity)
    or ``date`` (an unreadable expiry).
    """
    line = F.col(value) if isinstance(value, str) else value
    checks = readable_checks(line, corrected)
    numbers_ok = F.lit(True)
    for name in _INTEGER_FIELDS:
        numbers_ok = numbers_ok & checks[name]
    return (
        F.when(line.isNull(), F.lit("missing"))
        .when(F.length(line) != LINE_LENGTH, F.lit("length"))
        .when(~numbers_ok, F.lit("number"))
        .when(~checks["expiry"], F.lit("date"))
    )


def with_reason(feed: DataFrame, corrected: bool = False, name: str = "reason") -> DataFrame:
    """Add the reject reason of each line (null when valid)."""
    return feed.withColumn(name, reject_reason(corrected=corrected))


def record_columns(typed: dict[str, Column], corrected: bool = False) -> list[Column]:
    """The record's columns built from typed fields, in the record schema's order."""
    if corrected:
        amount = (typed["quantity_long"] - typed["quantity_short"]).cast("double")
        exchange = typed["exchange_text"]
    else:
        net = typed["quantity_long"].cast("bigint") - typed["quantity_short"].cast("bigint")
        amount = wrap_int32(net).cast("double")
        exchange = typed["account_text"]
    client = F.struct(
        typed["client_type"].alias("clientType"),
        typed["client_number"].alias("clientNumber"),
        typed["account_number"].alias("accountNumber"),
        typed["subaccount_number"].alias("subAccountNumber"),
    )
    product = F.struct(
        exchange.alias("exchangeCode"),
        typed["product_group_code"].alias("productGroupCode"),
        typed["symbol"].alias("symbol"),
        typed["expiry"].alias("expirationDate"),
    )
    return [
        typed["external_number"].alias("externalNumber"),
        amount.alias("transactionAmount"),
        client.alias("clientInformation"),
        product.alias("productInformation"),
    ]


def _typed_projection(feed: DataFrame, corrected: bool, keep: tuple[str, ...]) -> tuple[DataFrame, dict[str, Column]]:
    """Project the typed fields and the reason once, so later steps reuse them."""
    typed = typed_field_columns(corrected=corrected)
    staged = feed.select(
        *keep,
        "value",
        reject_reason(corrected=corrected).alias("reason"),
        *[c.alias(f"_t_{n}") for n, c in typed.items()],
    )
    return staged, {n: F.col(f"_t_{n}") for n in typed}


def _keep(feed: DataFrame, keep: tuple[str, ...] | None) -> tuple[str, ...]:
    return tuple(c for c in feed.columns if c != "value") if keep is None else keep


def classify(feed: DataFrame, corrected: bool = False, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Every line with its reject ``reason`` and, for valid lines, the record columns.

    One projection computes the typed fields once; the record table and the
    dead-letter table are both filters of this result, so a job that needs
    both parses each line once.
    """
    keep = _keep(feed, keep)
    staged, typed = _typed_projection(feed, corrected, keep)
    valid = F.col("reason").isNull()
    outputs = [
        F.when(valid, col).alias(name)
        for col, name in zip(record_columns(typed, corrected), RECORD_COLUMNS, strict=True)
    ]
    return staged.select(*keep, "value", "reason", *outputs)


def parse_transactions(feed: DataFrame, corrected: bool = False, keep: tuple[str, ...] | None = None) -> DataFrame:
    """One typed nested record per valid line; invalid lines are left out.

    Position columns (``keep``, by default every feed column but ``value``)
    come first, then externalNumber, transactionAmount, clientInformation and
    productInformation.  Repeated lines give repeated records.
    """
    keep = _keep(feed, keep)
    staged, typed = _typed_projection(feed, corrected, keep)
    return staged.where(F.col("reason").isNull()).select(*keep, *record_columns(typed, corrected))


def quarantine(feed: DataFrame, corrected: bool = False, keep: tuple[str, ...] | None = None) -> DataFrame:
    """The dead-letter rows: every invalid line with its position, text and first reason."""
    keep = _keep(feed, keep)
    staged, _ = _typed_projection(feed, corrected, keep)
    return staged.where(F.col("reason").isNotNull()).select(*keep, "value", "reason")


def require_valid(feed: DataFrame, corrected: bool = False) -> DataFrame:
    """Pass the feed on unchanged, or fail the job on the first missing or malformed line.

    The check is a filter, not a derived column, so column pruning cannot
    remove it: a later step that reads only some columns still validates
    every line, integers and expiry included.
    """
    guard = F.assert_true(reject_reason(corrected=corrected).isNull(), F.lit(INVALID_LINE_MESSAGE))
    return feed.where(guard.isNull())


def key_by_external_number(records: DataFrame) -> DataFrame:
    """Set each record's message key to its external number; nothing is merged or dropped."""
    return records.select(F.col("externalNumber").alias("key"), *records.columns)


def with_client_key(records: DataFrame, name: str = "client_key") -> DataFrame:
    """Add the daily counts' key: the client struct as JSON text."""
    return records.withColumn(name, client_key(F.col("clientInformation")))


def with_client_product_key(records: DataFrame, name: str = "key") -> DataFrame:
    """Add the running totals' key: client number, ``_``, product group."""
    return records.withColumn(
        name,
        client_product_key(
            F.col("clientInformation.clientNumber"), F.col("productInformation.productGroupCode")
        ),
    )

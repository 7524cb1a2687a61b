import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from tradeflow.layout import FIELD_SPANS, LINE_LENGTH

#: Folder holding the sf0.001, sf0.01 and sf0.1 table folders.
DATA_ROOT = os.environ["TEST_DATA_DIR"]

#: The fields of a valid trade line that are not blank, composed for the tests.
SAMPLE_FIELDS = {
    "record_code": "210",
    "client_type": "CL",
    "client_number": "5208",
    "account_number": "0007",
    "subaccount_number": "0001",
    "opposite_party_code": "OSXCLR",
    "product_group_code": "FU",
    "exchange_code": "OSX",
    "symbol": "TPX",
    "expiration_date": "20271216",
    "currency_code": "EUR",
    "movement_code": "02",
    "buy_sell_code": "B",
    "quantity_long": "0000000001",
    "quantity_short": "0000000000",
    "broker_fee": "000000000145",
    "broker_fee_dc": "C",
    "broker_fee_currency": "EUR",
    "clearing_fee": "000000000020",
    "clearing_fee_dc": "C",
    "clearing_fee_currency": "EUR",
    "commission": "000000000310",
    "commission_dc": "C",
    "commission_currency": "EUR",
    "transaction_date": "20270604",
    "future_reference": "004417",
    "ticket_number": "52",
    "external_number": "731946",
    "transaction_price": "000001843500000",
    "trader_initials": "QRS",
    "open_close_code": "C",
}
SAMPLE_LINE = "".join(SAMPLE_FIELDS.get(name, "").ljust(width) for name, (_, width) in FIELD_SPANS.items())


def data_dir(scale: str) -> str:
    return os.path.join(DATA_ROOT, scale)


def edit(line: str = SAMPLE_LINE, **fields: str) -> str:
    """A copy of ``line`` with the named fields replaced (each padded or cut to its width)."""
    chars = list(line)
    for name, text in fields.items():
        start, width = FIELD_SPANS[name]
        chars[start - 1 : start - 1 + width] = list(text.ljust(width)[:width])
    return "".join(chars)


@pytest.fixture(scope="session")
def spark():
    session = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "4")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None) and not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tradeflow-tests-"))
    assert len(SAMPLE_LINE) == LINE_LENGTH
    yield session


def feed_of(spark, lines, start="2024-01-01 00:00:00"):
    """A topic feed of the given lines at consecutive offsets of partition 0."""
    rows = [(line, i) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "value string, offset bigint")
    from pyspark.sql import functions as F

    return df.select(
        "value",
        (F.to_timestamp(F.lit(start)) + F.make_interval(secs=F.col("offset").cast("double"))).alias("timestamp"),
        F.lit(0).alias("partition"),
        "offset",
    )

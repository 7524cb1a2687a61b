"""Parsing rules on single lines: edits of the made-up sample line, many deliberately broken."""

import pytest

from tests.conftest import SAMPLE_LINE, edit, feed_of
from tradeflow.layout import FIELD_NAMES, INVALID_LINE_MESSAGE
from tradeflow.operators import aggregates, parse


def parse_one(spark, line, corrected=False):
    rows = parse.parse_transactions(feed_of(spark, [line]), corrected).collect()
    return rows[0] if rows else None


def reason_of(spark, line, corrected=False):
    return parse.with_reason(feed_of(spark, [line]), corrected).collect()[0].reason


def test_sample_line_every_field(spark):
    r = parse_one(spark, SAMPLE_LINE)
    assert r.externalNumber == "731946"
    assert r.transactionAmount == 1.0
    assert r.clientInformation.asDict() == {
        "clientType": "CL",
        "clientNumber": 5208,
        "accountNumber": 7,
        "subAccountNumber": 1,
    }
    assert r.productInformation.asDict() == {
        "exchangeCode": "0007",
        "productGroupCode": "FU",
        "symbol": "TPX",
        "expirationDate": "Sat Jan 16 00:12:00 UTC 2027",
    }


def test_sample_line_corrected(spark):
    r = parse_one(spark, SAMPLE_LINE, corrected=True)
    assert r.productInformation.exchangeCode == "OSX"
    assert r.productInformation.expirationDate == "2027-12-16"
    assert r.transactionAmount == 1.0


def test_keys_of_sample_line(spark):
    records = parse.parse_transactions(feed_of(spark, [SAMPLE_LINE]))
    keyed = parse.with_client_key(parse.with_client_product_key(records)).collect()[0]
    assert keyed.key == "5208_FU"
    assert keyed.client_key == '{"clientType": "CL", "clientNumber": 5208, "accountNumber": 7, "subAccountNumber": 1}'


@pytest.mark.parametrize("line, reason", [(None, "missing"), ("", "length"), ("20271216EUR02S 0000000009", "length")])
def test_invalid_lines(spark, line, reason):
    assert reason_of(spark, line) == reason
    assert parse_one(spark, line) is None


def test_require_valid_fails_with_fixed_message(spark):
    feed = feed_of(spark, [SAMPLE_LINE, SAMPLE_LINE[:25]])
    with pytest.raises(Exception, match=INVALID_LINE_MESSAGE):
        parse.require_valid(feed).select("offset").collect()
    assert parse.require_valid(feed_of(spark, [SAMPLE_LINE])).count() == 1


def test_require_valid_checks_numbers_even_when_only_offset_is_read(spark):
    feed = feed_of(spark, [edit(client_number="ABCD")])
    with pytest.raises(Exception, match=INVALID_LINE_MESSAGE):
        parse.require_valid(feed).select("offset").collect()


@pytest.mark.parametrize(
    "expiry, default, corrected",
    [
        ("20100231", "Sun Jan 31 00:02:00 UTC 2010", None),
        ("20101310", "Sun Jan 10 00:13:00 UTC 2010", None),
        ("20260231", "Sat Jan 31 00:02:00 UTC 2026", None),
        ("20106010", None, None),
        ("20100932", None, None),
        ("        ", None, None),
        ("20271216", "Sat Jan 16 00:12:00 UTC 2027", "2027-12-16"),
        ("20240229", "Mon Jan 29 00:02:00 UTC 2024", "2024-02-29"),
        ("20230229", "Sun Jan 29 00:02:00 UTC 2023", None),
    ],
)
def test_expiry_rules(spark, expiry, default, corrected):
    line = edit(expiration_date=expiry)
    r = parse_one(spark, line)
    assert (r.productInformation.expirationDate if r else None) == default
    c = parse_one(spark, line, corrected=True)
    assert (c.productInformation.expirationDate if c else None) == corrected


def test_expiry_ignores_session_time_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert parse_one(spark, SAMPLE_LINE).productInformation.expirationDate == "Sat Jan 16 00:12:00 UTC 2027"
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize(
    "fields, amount, corrected_amount",
    [
        ({"quantity_long_sign": "-"}, 1.0, 1.0),
        ({"buy_sell_code": "S"}, 1.0, 1.0),
        ({"quantity_short": "0000000001"}, 0.0, 0.0),
        ({"quantity_long": "3000000000"}, -1294967296.0, 3000000000.0),
        ({"quantity_long": "0,000,0012"}, 12.0, None),
        ({"quantity_long": "12AB"}, 12.0, None),
    ],
)
def test_net_quantity(spark, fields, amount, corrected_amount):
    line = edit(**fields)
    assert parse_one(spark, line).transactionAmount == amount
    c = parse_one(spark, line, corrected=True)
    assert (c.transactionAmount if c else None) == corrected_amount


@pytest.mark.parametrize(
    "client, key, corrected_key",
    [("12AB", "12_FU", None), ("0042", "42_FU", "42_FU"), ("    ", None, None), ("0O42", "0_FU", None), ("ABCD", None, None)],
)
def test_client_number_reading(spark, client, key, corrected_key):
    for corrected, expected in ((False, key), (True, corrected_key)):
        records = parse.parse_transactions(feed_of(spark, [edit(client_number=client)]), corrected)
        keys = [r.key for r in parse.with_client_product_key(records).collect()]
        assert keys == ([expected] if expected else [])


def test_blank_product_group_and_trimming(spark):
    records = parse.parse_transactions(feed_of(spark, [edit(product_group_code="  ", client_type="\tcl ")]))
    row = parse.with_client_product_key(parse.with_client_key(records)).collect()[0]
    assert row.key == "5208_"
    assert row.clientInformation.clientType == "cl"
    assert row.client_key.startswith('{"clientType": "cl", ')


def test_client_type_with_inner_tab_is_escaped(spark):
    # A client type holding a tab between letters, made up for the test.
    records = parse.parse_transactions(feed_of(spark, [edit(client_type="C\tL")]))
    row = parse.with_client_key(records).collect()[0]
    assert row.client_key.startswith('{"clientType": "C\\tL", ')


def test_length_is_checked_before_trimming(spark):
    assert reason_of(spark, SAMPLE_LINE + " ") == "length"
    assert reason_of(spark, SAMPLE_LINE[:-1]) == "length"


def test_non_ascii_letters_count_as_characters(spark):
    # 176 characters, one of them two bytes in UTF-8; made up for the test.
    line = edit(symbol="NÉ")
    assert len(line) == 176
    assert reason_of(spark, line) is None


def test_reason_order(spark):
    assert reason_of(spark, edit(client_number="ABCD", expiration_date="20100932")) == "number"
    assert reason_of(spark, edit(expiration_date="20100932")) == "date"


def test_accounts_merge_and_repeats_count(spark):
    lines = [SAMPLE_LINE, edit(account_number="0003"), SAMPLE_LINE]
    records = parse.parse_transactions(feed_of(spark, lines))
    totals = aggregates.client_product_totals(records).collect()
    assert [(r.key, r.total) for r in totals] == [("5208_FU", 3.0)]
    counts = sorted(r.txn_count for r in aggregates.client_daily_counts(records).collect())
    assert counts == [1, 2]


def test_split_fixed_width_positions(spark):
    row = parse.split_fixed_width(feed_of(spark, [SAMPLE_LINE, "short"])).collect()
    assert len(row) == 1
    fields = row[0].asDict()
    assert "".join(fields[n] for n in FIELD_NAMES) == SAMPLE_LINE
    assert fields["external_number"] == "731946"
    assert fields["exchange_code"] == "OSX "


def test_classify_puts_each_line_in_one_output(spark):
    lines = [SAMPLE_LINE, None, "", edit(client_number="ABCD"), edit(expiration_date="20101301")]
    classified = parse.classify(feed_of(spark, lines)).collect()
    assert [r.reason for r in classified] == [None, "missing", "length", "number", None]
    assert classified[0].externalNumber == "731946" and classified[1].externalNumber is None
    corrected = parse.classify(feed_of(spark, lines), corrected=True).collect()
    assert [r.reason for r in corrected] == [None, "missing", "length", "number", "date"]


def test_typed_fields_nulls(spark):
    row = parse.typed_fields(feed_of(spark, [edit(client_number="    ", quantity_short="12AB")])).collect()[0]
    assert row.client_number is None
    assert row.quantity_short == 12
    assert row.account_text == "0007"

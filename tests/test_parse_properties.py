"""Spark's parsing agrees with a plain-Python statement of the rules on randomly damaged lines."""

import datetime as dt
import random
import re

import pytest

from tests.conftest import SAMPLE_LINE, edit, feed_of
from tradeflow.operators import parse

TRIM = "".join(chr(c) for c in range(0x21))
WEEKDAYS = ["Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"]


def wrap32(n):
    return (n + 2**31) % 2**32 - 2**31


def lenient(text):
    m = re.match(r"-?[0-9][0-9,]*", text.strip(TRIM))
    return wrap32(int(m.group(0).replace(",", ""))) if m else None


def strict(text, bits):
    t = text.strip(TRIM)
    if not re.fullmatch(r"-?[0-9]+", t):
        return None
    n = int(t)
    return n if -(2 ** (bits - 1)) <= n < 2 ** (bits - 1) else None


def legacy_expiry(text):
    m = re.fullmatch(r"([0-9]{4})([0-5][0-9])(0[1-9]|[12][0-9]|3[01])", text.strip(TRIM))
    if not m or int(m.group(1)) == 0:
        return None
    year, minutes, day = int(m.group(1)), m.group(2), int(m.group(3))
    weekday = WEEKDAYS[dt.date(year, 1, day).weekday()]
    return f"{weekday} Jan {day:02d} 00:{minutes}:00 UTC {year}"


def calendar_expiry(text):
    t = text.strip(TRIM)
    if not re.fullmatch(r"[0-9]{8}", t) or t[:4] == "0000":
        return None
    try:
        return dt.date(int(t[:4]), int(t[4:6]), int(t[6:])).isoformat()
    except ValueError:
        return None


def expected(line, corrected):
    if line is None:
        return "missing", None
    if len(line) != 176:
        return "length", None
    f = {name: parse.field_text(line, name) for name in parse.FIELD_SPANS}
    if corrected:
        ints = [strict(f[n], 32) for n in ("client_number", "account_number", "subaccount_number")]
        ints += [strict(f[n], 64) for n in ("quantity_long", "quantity_short")]
        expiry = calendar_expiry(f["expiration_date"])
    else:
        ints = [lenient(f[n]) for n in ("client_number", "account_number", "subaccount_number", "quantity_long", "quantity_short")]
        expiry = legacy_expiry(f["expiration_date"])
    if any(v is None for v in ints):
        return "number", None
    if expiry is None:
        return "date", None
    client, account, sub, long_q, short_q = ints
    amount = float(long_q - short_q) if corrected else float(wrap32(long_q - short_q))
    key = f"{client}_{f['product_group_code'].strip(TRIM)}"
    return None, (key, amount, expiry, f["client_type"].strip(TRIM), account, sub)


PIECES = ["0", "7", "9", "-", ",", " ", "\t", "A", "O", "é", "3000000000", "0042", "12AB", "  12", "-5", "1,000"]


def damaged_lines(count, seed=11):
    """Copies of the sample line with random field damage, made up for the test."""
    rng = random.Random(seed)
    lines = []
    for _ in range(count):
        fields = {}
        for name in rng.sample(
            ["client_number", "account_number", "subaccount_number", "quantity_long", "quantity_short", "client_type", "product_group_code"],
            rng.randint(0, 3),
        ):
            fields[name] = "".join(rng.choice(PIECES) for _ in range(rng.randint(0, 4)))
        if rng.random() < 0.4:
            year = rng.choice(["2026", "2010", "0000", "1999", "20 6"])
            fields["expiration_date"] = year + rng.choice(["01", "02", "12", "13", "59", "60", "00"]) + rng.choice(["01", "28", "29", "30", "31", "32", "00", " 1"])
        line = edit(SAMPLE_LINE, **fields)
        roll = rng.random()
        if roll < 0.03:
            line = None
        elif roll < 0.06:
            line = line + " "
        elif roll < 0.09:
            line = line[:-1]
        lines.append(line)
    return lines


@pytest.mark.parametrize("corrected", [False, True])
def test_parse_matches_python_rules(spark, corrected):
    lines = damaged_lines(400)
    classified = parse.classify(feed_of(spark, lines), corrected).orderBy("offset").collect()
    keyed = {
        r.offset: r
        for r in parse.with_client_product_key(parse.parse_transactions(feed_of(spark, lines), corrected)).collect()
    }
    for line, row in zip(lines, classified, strict=True):
        reason, values = expected(line, corrected)
        assert row.reason == reason, (line, row.reason, reason)
        if values is None:
            assert row.offset not in keyed
            continue
        key, amount, expiry, client_type, account, sub = values
        record = keyed[row.offset]
        assert record.key == key
        assert record.transactionAmount == amount
        assert record.productInformation.expirationDate == expiry
        assert record.clientInformation.clientType == client_type
        assert (record.clientInformation.accountNumber, record.clientInformation.subAccountNumber) == (account, sub)

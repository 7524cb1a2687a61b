"""Positions, fees, parser impact and recovered trades on a few lines made up for the tests."""

import datetime as dt

from tests.conftest import SAMPLE_LINE, edit, feed_of
from tradeflow.operators import recovery, statements


def test_positions_run_over_trade_dates_with_unreadable_dates_first(spark):
    lines = [
        edit(transaction_date="20270602", quantity_long="0000000005"),
        edit(transaction_date="20270601", quantity_long="0000000002", quantity_short="0000000009"),
        edit(transaction_date="20270631", quantity_long="0000000100"),  # no such day, on purpose
        edit(transaction_date="20270602", quantity_long="0000000005"),
        edit(account_number="0008", transaction_date="20270601", quantity_long="0000000000"),
    ]
    rows = statements.account_positions(feed_of(spark, lines)).collect()
    got = {(r.account_number, r.trade_date): (r.quantity_long, r.quantity_short, r.closing_position) for r in rows}
    assert got == {
        (7, None): (100, 0, 100),
        (7, dt.date(2027, 6, 1)): (2, 9, 93),
        (7, dt.date(2027, 6, 2)): (10, 0, 103),
        (8, dt.date(2027, 6, 1)): (0, 0, 0),
    }


def test_fees_add_up_by_code_and_unreadable_ones_are_counted(spark):
    lines = [SAMPLE_LINE, edit(broker_fee_dc="D"), edit(broker_fee="00000000 145"), edit(broker_fee_dc="X"), edit(broker_fee_currency="")]
    rows = statements.fee_statement(feed_of(spark, lines)).collect()
    got = {(r.fee, r.currency): (r.debit, r.credit, r.unreadable) for r in rows}
    assert got == {("broker", "EUR"): (145, 145, 2), ("broker", ""): (0, 145, 0), ("clearing", "EUR"): (0, 100, 0), ("commission", "EUR"): (0, 1550, 0)}
    assert {(r.client_number, r.month) for r in rows} == {(5208, dt.date(2027, 6, 1))}


def test_only_keys_the_corrected_parser_changes_are_listed(spark):
    lines = [SAMPLE_LINE, edit(client_number="12AB"), edit(client_number="77", quantity_long="3000000000")]
    rows = recovery.parser_impact(feed_of(spark, lines)).collect()
    got = {r.key: (r.records_default, r.records_corrected, r.total_default, r.total_corrected) for r in rows}
    assert got == {"12_FU": (1, 0, 1.0, 0.0), "77_FU": (1, 1, 3_000_000_000.0 - 2**32, 3_000_000_000.0)}


def test_trades_are_recovered_from_padded_and_joined_lines(spark):
    other = edit(client_number="0044")
    lines = [SAMPLE_LINE, SAMPLE_LINE + "  ", other + SAMPLE_LINE + "x" * 176, other + "y", "z" * 352, SAMPLE_LINE[:-1], None]
    rows = recovery.recoverable_trades(feed_of(spark, lines)).collect()
    got = sorted((r.offset, r.piece, r.value, r.already_delivered) for r in rows)
    assert got == [(1, 1, SAMPLE_LINE, True), (2, 1, other, False), (2, 2, SAMPLE_LINE, True)]

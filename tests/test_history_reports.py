"""Line traces, receipt histories, invoices and unusual amounts against values worked out by hand.

All receipts and clients are made up for the tests.
"""

import datetime as dt
from decimal import Decimal

import pytest
from feeds import feed_df, rows

from ledgerkit.operators.cleaning import clean_feed, classify
from ledgerkit.operators.merging import merge_by_priority
from ledgerkit.plans.invoices import far_from_typical, invoice_months
from ledgerkit.plans.tracing import receipt_timeline, trace_lines

JANUARY, FEBRUARY, MARCH = (dt.date(2026, m, 1) for m in (1, 2, 3))
FIRST, CLOSE, LATER = dt.datetime(2026, 2, 7, 23, 59), dt.datetime(2026, 2, 8), dt.datetime(2026, 3, 20)
PRIMARY = (
    rows([("T1", "2026-01-10", "EAST", "C", "100.6"), ("T2", "2026-01-10", "EAST", "C", "50.6"), (" ", "2026-01-10", "EAST", "V", "5")], "a.csv", FIRST)
    + rows([("T1", "2026-01-10", "EAST", "C", "100.6"), ("T3", "2026-02-01", "WEST", "V", "70"), ("T4", "soon", "WEST", "V", "1")], "b.csv", CLOSE)
    + rows([("T2", "2026-01-12", "EAST", "C", "999"), (None, "2026-01-12", "EAST", "C", "9")], "c.csv", LATER)
)
# T2 moves to another client after January's close, and T1 loses its money in March.
CORRECTIONS = rows([("T2", "2026-01-10", "WEST", "C", "50.6")], "d.csv", CLOSE) + rows([("T1 ", "2026-01-10", "EAST", "X", "100.6")], "e.csv", LATER)


@pytest.fixture(scope="module")
def raw(spark):
    # The first file landed twice.
    return feed_df(spark, PRIMARY + PRIMARY[:3], 1).unionByName(feed_df(spark, CORRECTIONS, 2))


def test_every_line_has_one_fate(raw):
    got = {(r["src_file"], r["line_no"]): tuple(r)[3:] for r in trace_lines(classify(raw)).collect()}
    tenth = dt.date(2026, 1, 10)
    assert got == {
        ("a.csv", 2): ("T1", "superseded", None, 2, "e.csv", 2, tenth, "EAST"),
        ("a.csv", 3): ("T2", "superseded", None, 2, "d.csv", 2, tenth, "WEST"),
        ("a.csv", 4): ("", "billed", None, None, None, None, tenth, "EAST"),
        ("b.csv", 2): ("T1", "superseded", None, 2, "e.csv", 2, tenth, "EAST"),
        ("b.csv", 3): ("T3", "billed", None, None, None, None, dt.date(2026, 2, 1), "WEST"),
        ("b.csv", 4): ("T4", "dropped", "invalid_date", None, None, None, None, None),
        ("c.csv", 2): ("T2", "superseded", None, 2, "d.csv", 2, tenth, "WEST"),
        ("c.csv", 3): (None, "dropped", "missing_stt", None, None, None, None, None),
        ("d.csv", 2): ("T2", "billed", None, None, None, None, tenth, "WEST"),
        ("e.csv", 2): ("T1", "billed", None, None, None, None, tenth, "EAST"),
    }


def test_only_changed_values_start_a_period(raw):
    got = sorted((r["stt"], r["valid_from"], r["valid_to"], r["client_code"], r["client_type"]) for r in receipt_timeline(clean_feed(raw)).collect())
    assert got == [
        ("", FIRST, None, "EAST", "V"),
        ("T1", FIRST, LATER, "EAST", "C"),
        ("T1", LATER, None, "EAST", "X"),
        ("T2", FIRST, CLOSE, "EAST", "C"),
        ("T2", CLOSE, None, "WEST", "C"),
        ("T3", CLOSE, None, "WEST", "V"),
    ]


def test_invoices_carry_what_changed_after_a_close(raw):
    got = {(r["client_code"], r["month"]): tuple(r)[2:] for r in invoice_months(receipt_timeline(clean_feed(raw)), 7).collect()}
    # January is invoiced with 151.2; without T2, the day is worth 100.6.
    assert got == {
        ("EAST", JANUARY): (151, 5, 0, 0),
        ("EAST", FEBRUARY): (0, 0, -51, 0),
        ("WEST", FEBRUARY): (0, 70, 50, 0),
        ("EAST", MARCH): (0, 0, -100, 0),
    }


def test_amounts_far_from_the_lower_median(spark):
    amounts = ["7", "70", "70.01", "700", "699.99", "71"]
    feed = [(f"A{i}", "2026-01-10", "EAST", "C", a) for i, a in enumerate(amounts)] + [
        ("B1", "2026-01-10", "EAST", "V", "90000"),
        ("B2", "2026-01-10", "WEST", "C", "0.000001"),
        ("B3", "2026-01-10", "WEST", "C", "0.00001"),
        ("B4", "2026-01-10", "WEST", "C", "0"),
        ("B5", "2026-01-10", "WEST", "X", "900"),
    ]
    ledger = merge_by_priority(clean_feed(feed_df(spark, rows(feed), 1)))
    got = {r["stt"]: (r["amount"], r["typical_amount"]) for r in far_from_typical(ledger, 10).collect()}
    # Of 7, 70, 70.01, 71, 699.99 and 700, the lower middle amount is 70.01.
    assert got == {"A0": (Decimal(7), Decimal("70.01")), "B3": (Decimal("0.00001"), Decimal("0.000001"))}
    assert set(r["stt"] for r in far_from_typical(ledger, 9).collect()) == {"A0", "A3", "A4", "B3"}

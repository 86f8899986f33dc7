"""Account reports, staging compaction and upload billing against values worked out by hand.

All receipts and clients are made up for the tests.
"""

import datetime as dt
import os
from decimal import Decimal

import pytest
from feeds import feed_df, rows, summary_dict

from ledgerkit.operators.cleaning import clean_feed
from ledgerkit.operators.merging import merge_by_priority
from ledgerkit.operators.summary import billing_summary
from ledgerkit.plans.accounts import account_statement, late_rows, same_shipment_receipts
from ledgerkit.plans.uploads import bill_lines

DAY = lambda m, d: dt.date(2026, m, d)
PRIMARY = rows(
    [
        ("P1", "2026-01-30", "EAST", "C", "100.9"),
        ("P2", "2026-01-30", "EAST", "V", "250"),
        ("P3", "2026-02-02", "EAST", "C", "40"),
        ("P4", "2026-02-02", "EAST", "C", "40.0"),
        ("P5", "2026-02-02", "WEST", "C", "40"),
        ("P6", "2026-02-02", "WEST", "X", "7"),
        ("P7", "2026-02-02", "WEST", "X", "7"),
        ("P8", "2026-02-02", "WEST", "C", "0"),
        ("P9", "2026-02-02", "WEST", "C", "0"),
    ],
    received=dt.datetime(2026, 2, 6, 23, 59),
)
# P3 is corrected eight days after its date, so it is late; P1's file came exactly seven days after.
CORRECTION = rows([("P3", "2026-02-02", "EAST", "C", "40")], src="g.csv", received=dt.datetime(2026, 2, 10))


@pytest.fixture(scope="module")
def clean(spark):
    return clean_feed(feed_df(spark, PRIMARY, 1).unionByName(feed_df(spark, CORRECTION, 2)))


def test_balances_carry_over_months(clean):
    got = account_statement(billing_summary(merge_by_priority(clean))).orderBy("client_code", "date").collect()
    assert [tuple(r) for r in got] == [
        ("EAST", DAY(1, 30), 0, 100, 250, -150),
        ("EAST", DAY(2, 2), -150, 80, 0, -70),
        ("WEST", DAY(2, 2), 0, 40, 0, 40),
    ]


def test_only_rows_past_the_limit_are_late(clean):
    got = {r[0]: tuple(r)[1:] for r in late_rows(clean, 7).collect()}
    assert got == {DAY(1, 1): (2, 0, 0, 0), DAY(2, 1): (7, 1, 40, 0)}
    assert {r[0]: r[2] for r in late_rows(clean, 6).collect()} == {DAY(1, 1): 2, DAY(2, 1): 1}


def test_equal_billing_under_two_ids_is_listed(clean):
    got = same_shipment_receipts(merge_by_priority(clean)).orderBy("stt").collect()
    assert [(r["stt"], r["amount"], r["same_receipts"]) for r in got] == [("P3", Decimal(40), 2), ("P4", Decimal(40), 2)]


def test_uploaded_files_are_billed_or_reported(spark, work_dir):
    files = {
        ("a.csv", 1): ["stt,date,client_code,client_type,amount", "U1,2026-03-01,EAST,C,10", "U2,2026-03-01,EAST,V,5"],
        ("b.csv", 1): ["amount,Client Type,client_code,date,number", '"1,250",C,EAST,2026-03-01,U1', "11,C,EAST,2026-03-01,U3"],
        ("c.csv", 2): ["stt,date,client_code,client_type,amount", "U2,2026-02-01,EAST,V,6"],
        ("d.csv", 2): ["stt,date,client_code,client_type", "U3,2026-03-01,EAST,C"],
    }
    lines = [(name, feed, i + 1, line) for (name, feed), text in files.items() for i, line in enumerate(text)]
    frame = spark.createDataFrame(lines, "file_name string, feed int, line_no long, line string")
    report, rejected = os.path.join(work_dir, "report"), os.path.join(work_dir, "rejected")
    # U1's later file has an amount with a thousands comma, which counts as zero.
    want = {("2026-03-01", "EAST"): (2, 11, 0), ("2026-02-01", "EAST"): (1, 0, 6)}
    assert summary_dict(bill_lines(frame, report, rejected)) == want
    assert [(r["file_name"], r["reason"], r["missing"]) for r in spark.read.parquet(rejected).collect()] == [("d.csv", "missing_columns", ["amount"])]
    assert [r["Credit"] for r in spark.read.csv(report, header=True).orderBy("date").collect()] == ["6", "0"]

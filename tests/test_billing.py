import pytest
from feeds import (
    EDGE_DEFAULT,
    EDGE_FEED1,
    EDGE_FEED2,
    EDGE_MAX_SIDE,
    SIMPLE_FEED1,
    SIMPLE_FEED2,
    SIMPLE_SUMMARY,
    feed_df,
    summary_dict,
)
from pyspark.sql import functions as F

from ledgerkit.operators.cleaning import clean_feed, quarantine
from ledgerkit.operators.merging import (
    keyed_upsert,
    latest_per_key,
    merge_by_priority,
    merge_by_recency,
)
from ledgerkit.operators.summary import billing_summary, billing_summary_max_side, totals_by_type
from ledgerkit.sources.feeds import conform_feed


def cleaned(spark, f1, f2):
    return clean_feed(feed_df(spark, f1, 1).unionByName(feed_df(spark, f2, 2)))


def test_override_and_new_receipt(spark):
    ledger = merge_by_priority(cleaned(spark, SIMPLE_FEED1, SIMPLE_FEED2))
    assert summary_dict(billing_summary(ledger)) == SIMPLE_SUMMARY


def test_max_side_counts_only_the_larger_side(spark):
    ledger = merge_by_recency(cleaned(spark, SIMPLE_FEED1, SIMPLE_FEED2))
    got = summary_dict(billing_summary_max_side(ledger), "STT Count", "Debit", "Credit")
    assert got == SIMPLE_SUMMARY | {("2026-03-04", "NORTH"): (2, 715, 9)}


def test_edge_cases_default_policy(spark):
    ledger = merge_by_priority(cleaned(spark, EDGE_FEED1, EDGE_FEED2))
    assert summary_dict(billing_summary(ledger)) == EDGE_DEFAULT


def test_edge_cases_recency_max_side(spark):
    ledger = merge_by_recency(cleaned(spark, EDGE_FEED1, EDGE_FEED2))
    got = summary_dict(billing_summary_max_side(ledger), "STT Count", "Debit", "Credit")
    assert got == EDGE_MAX_SIDE


def test_quarantine_reasons_and_partition(spark):
    raw = feed_df(spark, EDGE_FEED1, 1).unionByName(feed_df(spark, EDGE_FEED2, 2))
    q = {(r["stt"], r["reason"]) for r in quarantine(raw).collect()}
    assert q == {("E10", "invalid_date"), ("E11", "missing_client_code"), ("E02", "missing_amount")}
    assert quarantine(raw).count() + clean_feed(raw).count() == raw.count()


def test_cleaning_values(spark):
    c = {(r["feed"], r["stt"], str(r["amount"]), r["client_type"]) for r in cleaned(spark, EDGE_FEED1, EDGE_FEED2).collect()}
    assert (1, "E05", "0.000000", "C") in c
    assert (2, "E01", "200.000000", "C") in c
    assert (1, "E08", "-1.900000", "V") in c


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2026-01-05", "2026-01-05 00:00:00"),
        ("2026-01-05 10:11:12", "2026-01-05 10:11:12"),
        ("2026-01-05T10:11:12", "2026-01-05 10:11:12"),
        ("1/5/2026", "2026-01-05 00:00:00"),
        ("2026/1/5", "2026-01-05 00:00:00"),
        (" 2026-01-05\t", "2026-01-05 00:00:00"),
        ("2026-02-30", None),
        ("TBD", None),
        ("2026-01-05 junk", None),
        ("2025", None),
    ],
)
def test_parse_date(spark, text, expected):
    from ledgerkit.functions.cleaning import parse_date

    got = spark.createDataFrame([(text,)], "s string").select(parse_date(F.col("s")).alias("d")).first()["d"]
    assert (None if got is None else str(got)) == expected


@pytest.mark.parametrize(
    "text,expected",
    [
        ("1000", "1000.000000"),
        ("1e3", "1000.000000"),
        (" 12.5 ", "12.500000"),
        ("1.2345675", "1.234568"),
        ("-1.9", "-1.900000"),
        ("1,250", "0.000000"),
        ("abc", "0.000000"),
        ("inf", "0.000000"),
        ("NaN", "0.000000"),
        ("Rp 5000", "0.000000"),
        ("99999999999999999999999", "0.000000"),
        ("1e-999999999", "0.000000"),
        ("1e999999999", "0.000000"),
        ("25e-1", "2.500000"),
    ],
)
def test_parse_amount(spark, text, expected):
    from ledgerkit.functions.cleaning import parse_amount

    got = spark.createDataFrame([(text,)], "s string").select(parse_amount(F.col("s")).alias("a")).first()["a"]
    assert str(got) == expected


def test_unicode_whitespace_is_trimmed(spark):
    from ledgerkit.functions.cleaning import strip_ws

    got = spark.createDataFrame([("　\tA1\xa0 ",)], "s string").select(strip_ws(F.col("s"))).first()[0]
    assert got == "A1"


@pytest.mark.parametrize("end", ["", "\n", "\r\n", "\x85", "\u2028", " "])
def test_values_before_a_line_break_are_cleaned_like_others(spark, end):
    from ledgerkit.functions.cleaning import parse_amount, parse_date, strip_ws

    row = spark.createDataFrame([("A1" + end, "2026-03-04" + end, "12.5" + end)], "s string, d string, a string")
    got = row.select(strip_ws(F.col("s")), parse_date(F.col("d")).cast("string"), parse_amount(F.col("a")).cast("string")).first()
    assert tuple(got) == ("A1", "2026-03-04 00:00:00", "12.500000")


def test_missing_columns_are_all_named(spark):
    df = spark.createDataFrame([("1", "A", "C")], "stt string, client_code string, client_type string")
    with pytest.raises(KeyError) as e:
        conform_feed(df, 1)
    assert "date" in str(e.value) and "amount" in str(e.value)


def test_colliding_names_are_rejected(spark):
    df = spark.createDataFrame(
        [("1", "d", "A", "B", "C", "1")],
        "stt string, date string, `Client Code` string, client_code string, client_type string, amount string",
    )
    with pytest.raises(ValueError):
        conform_feed(df, 1)


def test_stt_wins_over_number(spark):
    df = spark.createDataFrame(
        [("N1", "S1", "2025-11-01", "A", "C", "1")],
        "number string, stt string, date string, client_code string, client_type string, amount string",
    )
    assert conform_feed(df, 1).first()["stt"] == "S1"


def test_latest_per_key_tie_goes_to_later_row(spark):
    c = clean_feed(feed_df(spark, EDGE_FEED1, 1))
    e04 = latest_per_key(c).where("stt = 'E04'").first()
    assert str(e04["amount"]) == "7.000000"


def test_keyed_upsert_replaces_whole_rows(spark):
    base = spark.createDataFrame([("a", 1, "x"), ("b", 2, "y")], "stt string, v int, w string")
    upd = spark.createDataFrame([("b", 20, "yy"), ("c", 3, "z")], "stt string, v int, w string")
    got = {tuple(r) for r in keyed_upsert(base, upd).collect()}
    assert got == {("a", 1, "x"), ("b", 20, "yy"), ("c", 3, "z")}


def test_totals_by_type_agree_with_summary(spark):
    ledger = merge_by_priority(cleaned(spark, EDGE_FEED1, EDGE_FEED2))
    t = totals_by_type(ledger)
    assert t.agg(F.sum("stt_count")).first()[0] == ledger.count()


def test_zeros_are_no_coerced_amounts(spark):
    from ledgerkit.functions.cleaning import amount_parses

    texts = {"0e50": True, "1e-999999999": True, "0.0": True, "1e999999999": False, "abc": False, "1e22": False}
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    assert dict(df.select("s", amount_parses(F.col("s"))).collect()) == texts


def test_a_total_beyond_bigint_names_its_group(spark):
    feed = [("B1", "2026-03-04", "HUGE", "C", "100000000000000000000", "f.csv", 2, None)]
    ledger = merge_by_priority(clean_feed(feed_df(spark, feed, 1)))
    with pytest.raises(Exception, match="2026-03-04 HUGE"):
        billing_summary(ledger).collect()


def test_fields_are_split_from_left_to_right(spark):
    from ledgerkit.functions.csv_text import split_fields

    lines = {
        'A1,5" pipe,C,1': ["A1", '5" pipe', "C", "1"],
        '"1,250",,"say ""hi""",': ["1,250", None, 'say "hi"', None],
        ",b": [None, "b"],
        '"open, end': ['"open', " end"],
    }
    df = spark.createDataFrame([(x,) for x in lines], "s string")
    assert {r[0]: r[1] for r in df.select("s", split_fields(F.col("s"))).collect()} == lines
    long = spark.createDataFrame([(",".join(['"a,b"'] * 6000),)], "s string")
    assert long.select(F.size(split_fields(F.col("s")))).first()[0] == 6000

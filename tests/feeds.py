"""Small hand-built feeds used by the tests (all ids and clients are made up for the tests)."""

from __future__ import annotations

import datetime as dt

RAW_SCHEMA = (
    "stt string, date string, client_code string, client_type string, amount string, "
    "src_file string, line_no bigint, received_at timestamp_ntz"
)
T0 = dt.datetime(2025, 11, 6, 8, 0, 0)


def rows(values, src="f.csv", received=T0):
    """Attach file lineage: one file, lines numbered from 2 in the given order."""
    return [(*v, src, i + 2, received) for i, v in enumerate(values)]


# Two days and two clients; one receipt is corrected and one arrives only with the corrections.
SIMPLE_FEED1 = rows(
    [
        ("R10", "2026-03-04", "NORTH", "C", "640"),
        ("R11", "2026-03-04", "NORTH", "C", "75"),
        ("R12", "2026-03-05", "SOUTH", "V", "910"),
        ("R13", "2026-03-05", "NORTH", "V", "20"),
        ("R15", "2026-03-04", "NORTH", "V", "9"),
    ]
)
SIMPLE_FEED2 = rows([("R14", "2026-03-04", "SOUTH", "C", "33"), ("R12", "2026-03-05", "SOUTH", "V", "850")])
SIMPLE_SUMMARY = {
    ("2026-03-04", "NORTH"): (3, 715, 9),
    ("2026-03-04", "SOUTH"): (1, 33, 0),
    ("2026-03-05", "NORTH"): (1, 0, 20),
    ("2026-03-05", "SOUTH"): (1, 0, 850),
}

# Edge cases that separate the two merge policies and exercise cleaning.
EDGE_FEED1 = rows(
    [
        ("E01", "2025-11-05", "A", "C", "100"),
        ("E02", "2025-11-01", "A", "C", "10"),
        ("E03", "2025-11-02", "B", "C", "2"),
        ("E03", "2025-11-01", "B", "C", "1"),
        ("E04", "2025-11-02", "B", "V", "5"),
        ("E04", "2025-11-02", "B", "V", "7"),
        ("E05", "2025-11-03", "K", " c ", "abc"),
        ("E06", "2025-11-03", "K", "C", "0.6"),
        ("E07", "2025-11-03", "K", "C", "0.6"),
        ("E08", "2025-11-03", "K", "V", "-1.9"),
        ("E09", "2025-11-04", "D", "X", "50"),
        ("E10", "not-a-date", "A", "C", "9"),
        ("E11", "2025-11-01", "N/A", "C", "9"),
    ]
)
EDGE_FEED2 = rows(
    [
        (" E01 ", "2025-11-01", "A", "C", "200"),
        ("E02", "2025-11-01", "A", "C", None),
        ("E12", "2025-11-01", " A ", "V", "30"),
    ]
)
EDGE_DEFAULT = {
    ("2025-11-01", "A"): (3, 210, 30),
    ("2025-11-02", "B"): (2, 2, 7),
    ("2025-11-03", "K"): (4, 1, -1),
    ("2025-11-04", "D"): (1, 0, 0),
}
EDGE_MAX_SIDE = {
    ("2025-11-01", "A"): (1, 10, 30),
    ("2025-11-02", "B"): (1, 2, 7),
    ("2025-11-03", "K"): (3, 1, -1),
    ("2025-11-05", "A"): (1, 100, 0),
}


def feed_df(spark, data, feed: int):
    from ledgerkit.sources.feeds import conform_feed

    df = spark.createDataFrame(data, RAW_SCHEMA)
    if feed == 1:
        df = df.withColumnRenamed("stt", "number")
    return conform_feed(df, feed)


def summary_dict(df, count="stt_count", debit="debit", credit="credit"):
    return {
        (str(r["date"])[:10], r["client_code"]): (r[count], r[debit], r[credit])
        for r in df.collect()
    }

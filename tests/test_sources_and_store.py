import os

import pytest
from feeds import EDGE_DEFAULT, EDGE_FEED1, EDGE_FEED2, SIMPLE_FEED1, SIMPLE_FEED2, feed_df, summary_dict

from ledgerkit.cli import main
from ledgerkit.operators.cleaning import clean_feed
from ledgerkit.operators.merging import merge_by_priority
from ledgerkit.operators.summary import billing_summary
from ledgerkit.plans.quality import route_feed_rows
from ledgerkit.sources.feeds import read_feed_csv


def write_csv(path, header, rows, bom=False):
    with open(path, "w", encoding="utf-8-sig" if bom else "utf-8", newline="") as f:
        f.write(",".join(header) + "\n")
        for r in rows:
            f.write(",".join("" if v is None else v for v in r) + "\n")


def test_csv_feeds_give_the_same_summary(spark, work_dir):
    p1, p2 = os.path.join(work_dir, "STT1.csv"), os.path.join(work_dir, "STT2.csv")
    write_csv(p1, [" Number ", "Date", "Client Code", "AMOUNT", "client_type"],
              [(r[0], r[1], r[2], r[4], r[3]) for r in EDGE_FEED1], bom=True)
    write_csv(p2, ["stt", "date", "client_code", "client_type", "amount"], [r[:5] for r in EDGE_FEED2])
    raw = read_feed_csv(spark, p1, 1).unionByName(read_feed_csv(spark, p2, 2))
    got = summary_dict(billing_summary(merge_by_priority(clean_feed(raw))))
    assert got == EDGE_DEFAULT


HEADER = ["stt", "date", "client_code", "client_type", "amount"]


def test_each_csv_file_is_matched_by_its_own_header(spark, work_dir):
    write_csv(os.path.join(work_dir, "a b+{c}.csv"), HEADER, [("S1", "2026-03-04", "A", "C", "100"), ("S2", "2026-03-04", "A")])
    write_csv(os.path.join(work_dir, "z.csv"), ["Amount", "Client Type", "note", "number", "date", "client code"],
              [("250", "V", '"x, y"', "S3", "2026-03-04", "A")])
    raw = read_feed_csv(spark, work_dir, 1)
    assert summary_dict(billing_summary(merge_by_priority(clean_feed(raw)))) == {("2026-03-04", "A"): (2, 100, 250)}
    assert {os.path.basename(r[0]) for r in raw.select("src_file").collect()} == {"a b+{c}.csv", "z.csv"}


def test_bad_csv_files_are_named(spark, work_dir):
    folders = [os.path.join(work_dir, x) for x in ("long", "twice", "short", "broken")]
    for f in folders:
        os.makedirs(f)
    write_csv(f"{folders[0]}/l.csv", HEADER, [("S1", "2026-03-04", "A", "C", "1", "250")])
    with pytest.raises(Exception, match="l.csv"):
        read_feed_csv(spark, folders[0], 1).collect()
    write_csv(f"{folders[1]}/t.csv", [*HEADER, " DATE"], [])
    with pytest.raises(ValueError, match="t.csv.*collide"):
        read_feed_csv(spark, folders[1], 1)
    write_csv(f"{folders[2]}/s.csv", HEADER[:4], [])
    with pytest.raises(KeyError, match="s.csv.*amount"):
        read_feed_csv(spark, folders[2], 1)
    write_csv(f"{folders[3]}/b.csv", HEADER, [("S1", "2026-03-04", '"A\nB"', "C", "7")])
    assert read_feed_csv(spark, folders[3], 1, multi_line=True).first()["client_code"] == "A\nB"


def test_command_writes_the_sorted_report(spark, work_dir):
    paths = [os.path.join(work_dir, x) for x in ("one.csv", "two.csv")]
    for path, feed in zip(paths, (SIMPLE_FEED1, SIMPLE_FEED2), strict=True):
        write_csv(path, HEADER, [r[:5] for r in feed])
    report = os.path.join(work_dir, "report")
    main(["--feed1", paths[0], "--feed2", paths[1], "--report", report])
    text = "".join(open(os.path.join(report, f)).read() for f in sorted(os.listdir(report)) if f.endswith(".csv"))
    assert text.splitlines() == [
        "date,client_code,STT Count,Debit,Credit",
        "2026-03-04,NORTH,3,715,9",
        "2026-03-04,SOUTH,1,33,0",
        "2026-03-05,NORTH,1,0,20",
        "2026-03-05,SOUTH,1,0,850",
    ]


def test_dropped_rows_are_written_apart(spark, work_dir):
    raw = feed_df(spark, EDGE_FEED1, 1)
    clean, quarantined = route_feed_rows(raw, os.path.join(work_dir, "clean"), os.path.join(work_dir, "bad"))
    assert {(r.stt, r.reason) for r in quarantined.collect()} == {("E10", "invalid_date"), ("E11", "missing_client_code")}
    assert clean.count() == len(EDGE_FEED1) - 2

import hashlib
import random

import zstandard
from pyspark.sql import functions as F

from ledgerkit.llm.url_filter import filter_urls
from ledgerkit.llm.warc import read_records, write_bundles

PAGE = "page_id long, url string, html string, digest string, host string"


def test_archives_give_every_page_back(spark):
    big = "<p>é</p>" * 400
    pages = {1: None, 2: "", 3: big, 4: big, 5: "short", 6: "short", 7: "x" * 3_000_000, 9: big, 10: "\r\n\r\nWARC/1.1\r\n"}
    df = spark.createDataFrame([(i, f"http://a.org/{i}\r\nX: y" if i % 2 else None, h, "d", "h") for i, h in pages.items()], PAGE)
    index = write_bundles(df.repartition(2), frame_bytes=2000)
    got = {r.id: r for r in read_records(index).collect()}
    assert set(got) == set(pages)
    for i, html in pages.items():
        raw = (html or "").encode()
        assert got[i].digest == hashlib.sha1(raw).hexdigest()
        assert got[i].refers_to == (9 if i in (3, 4) else None)
        assert got[i].payload == (None if i in (3, 4) else raw)
    assert [r.id for r in read_records(index.where("id = 5")).collect()] == [5]
    file = index.first()["file"].removeprefix("file://")
    with open(file, "rb") as f:  # any reader unpacks the bundle from end to end
        assert zstandard.ZstdDecompressor().stream_reader(f, read_across_frames=True).read().startswith(b"WARC/1.1\r\n")
    assert write_bundles(df.limit(0)).count() == 0


def test_rules_come_first_and_trees_learn_from_labels(spark):
    # Made-up URLs: the bad ones have long hosts with digits and many parameters.
    rng = random.Random(2)
    bad = lambda: f"http://win{rng.randrange(10**6)}-now-{rng.randrange(10**6)}.example.net/a?x={rng.randrange(99)}&y=1&z=2"
    good = lambda: f"https://site{rng.choice('abcdef')}.example.net/text/{rng.choice('uvwxyz')}"
    labelled = spark.createDataFrame([(u(), b) for _ in range(400) for u, b in ((bad, 1), (good, 0))], "url string, bad int")
    rows = [(i, (bad if i % 2 else good)(), "", "", "") for i in range(200)]
    rows += [(1000 + i, u, "", "", "") for i, u in enumerate([None, "no scheme", "HTTP://A.Example.ORG/es/1?q", "x://example.org", "x://myexample.org/es/", ""])]
    rules = {"org/": "allow", "example.org/es/": "block"}
    got = {r.page_id: r for r in filter_urls(spark.createDataFrame(rows, PAGE), rules, labelled).collect()}
    assert sum(got[i].verdict == ("block" if i % 2 else "allow") for i in range(200)) >= 190
    assert [(r.host, r.path, r.rule) for r in (got[1000 + i] for i in range(6))] == [
        ("", "", None), ("", "", None), ("a.example.org", "/es/1", "example.org/es/"), ("example.org", "", None), ("myexample.org", "/es/", "org/"), ("", "", None),
    ]
    none = filter_urls(spark.createDataFrame(rows, PAGE), rules, labelled.limit(0))
    assert {r.verdict for r in none.where(F.col("rule").isNull()).collect()} == {"allow"}


def test_suffixes_are_known_from_all_labels(spark):
    # Made-up URLs that differ in nothing but their suffix; the sample holds about one of each suffix.
    url = lambda site, page: f"http://www.site{site}.net/{page}"
    labelled = spark.createDataFrame([(url(s, p), s % 2) for s in range(100, 500) for p in range(10, 40)], "url string, bad int")
    pages = spark.createDataFrame([(s, url(s, 50), "", "", "") for s in range(100, 500)], PAGE)
    got = filter_urls(pages, {}, labelled, most_labelled=400).collect()
    assert sum(r.verdict == ("block" if r.page_id % 2 else "allow") for r in got) >= 390
    one_bad = labelled.withColumn("bad", (F.col("url") == url(100, 10)).cast("int"))
    assert {r.verdict for r in filter_urls(pages, {}, one_bad, most_labelled=50).collect()} == {"allow"}

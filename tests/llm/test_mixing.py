import re

import numpy as np

from ledgerkit.llm import mixing
from tests.llm.rows import documents, odd_documents


def targets(sizes, weights=(5, 2, 1)):
    """Share by weight again and again until no source is above twice its size."""
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    w = {s: weights[i % 3] for i, s in enumerate(names)}
    left, open_, out = 1.5 * sum(sizes.values()), set(names), {}
    while open_:
        level = left / sum(w[s] for s in open_)
        full = {s for s in open_ if level * w[s] > 2 * sizes[s]}
        if not full:
            return out | {s: level * w[s] for s in open_}
        out |= {s: 2.0 * sizes[s] for s in full}
        left -= sum(2 * sizes[s] for s in full)
        open_ -= full
    return out


def test_targets_and_taken_words(spark, monkeypatch):
    monkeypatch.setattr(mixing, "BUCKET_ROWS", 3)
    rows = odd_documents()
    got = {r.doc_id: r for r in mixing.mix_sources(documents(spark)).collect()}
    assert len(got) == len(rows)
    sizes, taken = {}, {}
    for i, text, _, source, *_ in rows:
        n = len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
        assert got[i].size == n and 0 <= got[i].taken <= 2 * n
        sizes[source] = sizes.get(source, 0) + n
        taken[source] = taken.get(source, 0) + got[i].taken
    want = targets(sizes)
    for i, _, _, source, *_ in rows:
        assert got[i].source_size == sizes[source]
        assert abs(got[i].target - want[source]) < 1e-6
    for s, t in taken.items():
        assert abs(t - want[s]) <= 1
    assert {r.doc_id: r for r in mixing.mix_sources(documents(spark)).collect()} == got


def test_better_documents_are_taken_more_often(spark):
    from pyspark.sql import functions as F

    rows = [(i, "word " * 10, "en", "a" if i % 2 else "b", 0, "", "") for i in range(4000)]
    r = mixing.mix_sources(documents(spark, rows), weights=(1,), total=0.3, quality=F.when(F.col("doc_id") % 4 < 2, 4.0).otherwise(1.0))
    good, bad = (r.where(f"(doc_id % 4 < 2) = {x}").agg(F.sum("taken")).first()[0] for x in ("true", "false"))
    assert good > 2 * bad


def test_buckets_stay_small_whatever_the_quality():
    rng = np.random.default_rng(2)
    for quality in (0.1, 1.0, 4.0, rng.uniform(0.1, 1.1, 200_000)):
        keys = rng.exponential(size=200_000) / quality
        bucket = np.floor(np.log(keys) * mixing.MOST_PER_UNIT * 200_000 / 1000)
        assert np.unique(bucket, return_counts=True)[1].max() < 1200


def test_an_empty_table_gives_no_rows(spark):
    assert mixing.mix_sources(documents(spark, [])).count() == 0

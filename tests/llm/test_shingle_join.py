import random
import re

import pytest
from pyspark.sql import functions as F

from ledgerkit.llm.components import components
from ledgerkit.llm.shingle_join import group_similar
from tests.llm.rows import documents, odd_documents


def shingle_set(text, width=5):
    w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + width]) for i in range(max(1, len(w) - width + 1))} if w else set()


def plain_groups(texts, width=5, percent=75):
    sets = {i: shingle_set(t, width) for i, t in texts.items()}
    root = dict.fromkeys(texts)
    root = {i: i for i in texts}

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(texts)
    for k, a in enumerate(ids):
        for b in ids[k + 1 :]:
            common = len(sets[a] & sets[b])
            if common and 100 * common >= percent * len(sets[a] | sets[b]):
                x, y = sorted((top(a), top(b)))
                root[y] = x
    return {i: (len(sets[i]), top(i)) for i in ids}


def edited(rng, text, share):
    return " ".join(rng.choice(["x", "y", "zz"]) + str(rng.randrange(99)) if rng.random() < share else w for w in text.split(" "))


@pytest.mark.parametrize("exact", [False, True])
def test_groups_match_comparing_all_pairs(spark, exact):
    rng = random.Random(8)
    rows = odd_documents()
    passage = " ".join(f"shared{i}" for i in range(60))
    texts = []
    for size in (5, 6, 7, 9, 12, 20, 40, 80, 300, 900):
        base = " ".join(f"w{rng.randrange(500)}" for _ in range(size))
        texts += [edited(rng, base, s) for s in (0, 0, 0.01, 0.02, 0.03, 0.04, 0.05, 0.06, 0.08)] + [base.upper(), base + " end", f"one more {base}"]
    texts += [passage + " " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.choice((3, 10, 14, 18, 25, 200)))) for _ in range(60)]
    rows += [(len(rows) + i, t, "en", "a", 0, "", "") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in group_similar(documents(spark, rows), exact=exact).collect()}
    assert got == plain_groups({r[0]: r[1] for r in rows})


def test_an_empty_table_gives_no_rows(spark):
    assert group_similar(documents(spark, [])).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    edges = spark.range(200).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    edges = edges.union(spark.range(1000, 1300).select(F.lit(999).alias("a"), F.col("id").alias("b")))
    got = dict(components(edges).collect())
    assert got == dict.fromkeys(range(1, 201), 0) | dict.fromkeys(range(1000, 1300), 999)

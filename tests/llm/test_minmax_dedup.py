import random

import numpy as np

from ledgerkit.llm.minmax_dedup import group_near_copies, parity_sketches, signatures
from tests.llm.rows import documents, odd_documents
from tests.llm.test_shingle_join import edited, plain_groups


def test_groups_match_comparing_all_pairs(spark):
    rng = random.Random(9)
    rows = odd_documents()
    passage = " ".join(f"shared{i}" for i in range(80))
    texts = []
    for size in (2, 3, 5, 9, 14, 20, 40, 80, 300, 900):
        base = " ".join(f"w{rng.randrange(500)}" for _ in range(size))
        texts += [edited(rng, base, s) for s in (0, 0, 0.01, 0.02, 0.03, 0.04, 0.05, 0.06)] + [base.upper(), base + " end", f"one more {base}"]
    texts += [passage + " " + " ".join(f"u{rng.randrange(10**6)}" for _ in range(rng.choice((3, 7, 9, 11, 14, 20, 200)))) for _ in range(60)]
    rows += [(len(rows) + i, t, "en", "a", 0, "", "") for i, t in enumerate(texts)]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in group_near_copies(documents(spark, rows)).collect()}
    want = plain_groups({r[0]: r[1] for r in rows}, width=3, percent=85)
    assert got == {i: (n, first, i == first) for i, (n, first) in want.items()}


def test_values_agree_as_often_as_sets_overlap():
    rng = np.random.default_rng(3)
    shares = []
    for _ in range(100):
        x = rng.integers(0, 1 << 63, 260, np.uint64)
        one, other = signatures([x[:200], x[60:]])  # 140 of 260 in common
        shares.append((one == other).mean())
    assert abs(np.mean(shares) - 140 / 260) < 0.03


def test_sketches_differ_in_no_more_bits_than_sets_do():
    rng = np.random.default_rng(4)
    for common, apart in ((500, 0), (500, 7), (100, 90), (5000, 3000)):
        x = rng.integers(0, 1 << 63, common + apart, np.uint64)
        one, other = parity_sketches([x, x[apart:]])
        bits = np.bitwise_count((one ^ other).view(np.uint64)).sum()
        assert bits <= apart and (apart > 100 or bits >= 0.8 * apart)


def test_an_empty_table_gives_no_rows(spark):
    assert group_near_copies(documents(spark, [])).count() == 0

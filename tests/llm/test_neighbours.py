import numpy as np
from pyspark.sql import functions as F

from ledgerkit.llm.neighbours import search

SCHEMA = "vec_id long, embedding array<float>, label int, rank int"


def best(vectors, q, k):
    score = {i: float((np.float32(v).astype(float) * np.float32(vectors[q]).astype(float)).sum()) for i, v in vectors.items() if i != q}
    return sorted(score.items(), key=lambda x: (-x[1], x[0]))[:k]


def run(spark, rows, **options):
    found = search(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 20 == 0, **options).collect()
    out = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_recall_against_all_pairs(spark):
    rng = np.random.default_rng(2)
    middles = rng.normal(size=(30, 32))
    x = middles[rng.integers(0, 30, 20_000)] + rng.normal(size=(20_000, 32))
    x *= rng.uniform(0.5, 2, size=(20_000, 1))
    vectors = {i: v.tolist() for i, v in enumerate(x)}
    got = run(spark, [(i, v, 0, 0) for i, v in vectors.items()])
    assert len(got) == 1000
    x32 = x.astype(np.float32).astype(float)
    hits = 0
    for q in range(0, 20_000, 20):
        score = x32 @ x32[q]
        score[q] = -np.inf
        hits += len({i for i, _ in got[q]} & set(np.argsort(-score)[:20].tolist()))
    assert hits / 20_000 >= 0.9


def test_odd_vectors_take_no_part_and_ties_go_to_smaller_ids(spark):
    vectors = {i: [1.0, 2.0, float(i // 50)] for i in range(200)}
    odd = [None, [], [0.0] * 3, [1.0, None, 2.0], [float("nan"), 1.0, 1.0], [float("inf"), 1.0, 1.0], [1.0, 2.0]]
    got = run(spark, [(i, v, 0, 0) for i, v in vectors.items()] + [(1000 + 20 * i, v, 0, 0) for i, v in enumerate(odd)])
    assert got == {q: best(vectors, q, 20) for q in range(0, 200, 20)}


def test_few_and_no_vectors(spark):
    assert run(spark, [(0, [1.0, 0.0], 0, 0), (1, [0.5, 0.5], 0, 0)]) == {0: [(1, 0.5)]}
    assert run(spark, []) == {}

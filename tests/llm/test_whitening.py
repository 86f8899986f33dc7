import numpy as np
import pytest

from ledgerkit.llm.whitening import bidiagonalise, row_products, whiten

SCHEMA = "vec_id long, embedding array<float>, n string, component string"


@pytest.mark.parametrize("wanted", [[9, 9, 9, 4, 4, 2, 1, 1e-3, 0, 0, 0, 0], [5] * 12, [3, 0.01] + [0] * 10, np.linspace(1, 2, 12)])
def test_singular_values_with_repeats_and_zeros(wanted):
    rng = np.random.default_rng(1)
    wanted = np.sort(np.array(wanted, float))[::-1]
    turn = np.linalg.qr(rng.normal(size=(12, 12)))[0]
    x = np.linalg.qr(rng.normal(size=(50, 12)))[0] * wanted @ turn
    values, vectors = bidiagonalise(lambda q, left: row_products(x, q, left), 12, 12)
    some = (wanted > 0).sum()
    assert np.abs(values[:some] - wanted[:some]).max() < 1e-9
    assert np.abs(vectors.T @ vectors - np.eye(len(values))).max() < 1e-12
    assert np.abs(np.linalg.norm(x @ vectors[:, :some], axis=0) - wanted[:some]).max() < 1e-7


def rows(x):
    return [(i, [float(c) for c in v], "x", "y") for i, v in enumerate(x)]


def odd_rows():
    """Vectors that cannot take part, made up for this test."""
    return [(900, None), (901, []), (902, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (903, [float("nan")] * 6), (904, [float("inf")] * 6), (905, [0.5] * 3)]


def test_whitened_vectors_match_the_covariance_of_all(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(400, 6)) * [0.5, 0.4, 0.3, 0.2, 0.1, 0]).astype(np.float32)
    x[10:14] = x[10]
    x[20] = 0
    docs = spark.createDataFrame(rows(x) + [(*r, "x", "y") for r in odd_rows()], SCHEMA).repartition(7)
    found = whiten(docs, components=8).collect()
    whole = np.floor(1024 * x.astype(float)).astype(int) + 100_000
    centred = whole - whole.mean(0)
    variances, directions = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(found) == 400 * 5
    for r in found:
        value, direction = variances[-r.component], directions[:, -r.component]
        assert r.n == 400 and r.identity_error < 1e-9
        assert r.deviation == ((400 * whole[r.vec_id] - whole.sum(0)) ** 2).sum()
        assert abs(r.explained - value / variances.sum()) < 1e-12
        assert abs(abs(r.whitened) - abs(centred[r.vec_id] @ direction) / value**0.5) < 1e-9


def test_tables_without_variance_give_no_rows(spark):
    for x in ([], [[0.5, 0.25]], [[0.5, 0.25]] * 30):
        assert whiten(spark.createDataFrame(rows(x), SCHEMA)).count() == 0

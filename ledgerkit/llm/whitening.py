"""Whiten embeddings: principal components by Golub-Kahan-Lanczos bidiagonalisation.

X is the table of vectors, less their mean.  Spark computes Xv and Xᵀu in one pass over the rows,
and this process keeps only numbers by dimension: a left vector u has one entry per row, but it is
always X times some short vector, so that one is kept instead.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.storage import stored

SCALE, SHIFT = 1024, 100_000
LARGEST = 1 << 20
BLOCK_BYTES = 4_000_000
# Singular values below this part of the largest count as zero.
NEGLIGIBLE = 1e-6


def row_products(x: np.ndarray, q: np.ndarray, left: np.ndarray) -> np.ndarray:
    """For some rows of X: Xᵀu of u = Xq, u's product with each earlier left vector, and its square."""
    u = x @ q
    return np.concatenate([x.T @ u, (x @ left.T).T @ u, [u @ u]])


def bidiagonalise(product: Callable[[np.ndarray, np.ndarray], np.ndarray], size: int, steps: int) -> tuple[np.ndarray, np.ndarray]:
    """Singular values of X, falling, and its right singular vectors as columns.

    ``product`` adds up :func:`row_products` over all rows.  Each step makes the next left and
    right vector orthogonal to all earlier ones.  When no direction is left that they lead to, a new
    random one goes on from there, so repeated values are found too; values of under a millionth of
    the largest are left out.  With as many steps as dimensions the result is exact but for rounding.
    """
    rng = np.random.default_rng(13)
    right = np.zeros((0, size))
    left, back = np.zeros((0, size)), np.zeros((0, size))  # p of each u = Xp, and Xᵀu
    matrix = np.zeros((steps, steps))  # Xv in terms of u, bidiagonal but for rounding and new directions
    largest = beta = 0.0
    apart = lambda v: v - right.T @ (right @ v)
    for step in range(steps):
        if beta <= NEGLIGIBLE * largest:
            # Xᵀ(Xr) of a random r has no part in which X is zero.
            r = apart(rng.normal(size=size))
            following = apart(apart(product(r, left)[:size]))
            length = np.linalg.norm(following)
            if length <= NEGLIGIBLE**2 * largest**2 * np.linalg.norm(r) or not length:
                break
            following, beta = apart(following / length), 0.0
        v = following / np.linalg.norm(following)
        right = np.vstack([right, v])
        q = v - beta * left[-1] if beta else v
        t, common, squared = np.split(product(q, left), [size, -1])
        q, t = q - common @ left, t - common @ back
        alpha = np.sqrt(max(squared[0] - common @ common, 0.0))
        matrix[:step, step] = common
        if beta:
            matrix[step - 1, step] += beta
        matrix[step, step] = alpha
        largest = max(largest, alpha, beta)
        if alpha <= NEGLIGIBLE * largest:
            left, back, beta = np.vstack([left, np.zeros(size)]), np.vstack([back, np.zeros(size)]), 0.0
            continue
        left, back = np.vstack([left, q / alpha]), np.vstack([back, t / alpha])
        following = apart(apart(back[-1] - alpha * v))
        beta = np.linalg.norm(following)
    found = len(right)
    _, values, turned = np.linalg.svd(matrix[:found, :found])
    return values, right.T @ turned.T


def _matrices(batch: pa.RecordBatch, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for ids, x in zip(batch.column("ids").to_pylist(), batch.column("x").to_pylist(), strict=True):
        yield np.frombuffer(ids, np.int64), np.frombuffer(x, np.int64).reshape(-1, size)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Many vectors to a row: ``ids`` and ``x`` as the bytes of 64-bit integers."""
    many = max(1, BLOCK_BYTES // (8 * size))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, x = b.column(0).to_numpy(), b.column(1).flatten().to_numpy().reshape(-1, size)
            cuts = range(0, len(ids), many)
            parts = [pa.array([a[i : i + many].tobytes() for i in cuts], pa.binary()) for a in (ids, x)]
            yield pa.RecordBatch.from_arrays(parts, names=["ids", "x"])

    return stored(rows.mapInArrow(pack, "ids binary, x binary"), "whitening-blocks")


def _total(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of the numbers that ``part`` makes of each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for b in batches:
            for _, x in _matrices(b, size):
                total = part(x) if total is None else total + part(x)
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(range(len(total)), pa.int32()), pa.array(total)], names=["at", "value"])

    sums = blocks.mapInArrow(run, f"at int, value {kind}").groupBy("at").agg(F.sum("value").alias("value"))
    return np.array([r.value for r in sums.orderBy("at").collect()])


def whiten(vectors: DataFrame, components: int = 8, steps: int | None = None, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per vector and component: the vector's whitened coordinate, and figures of the fit.

    Entries c become whole numbers, floor(1024 c) + 100000, so sums over any number of rows are
    exact.  Components are the eigenvectors of the covariance of all vectors (divisor n), numbered
    from 1 by falling variance.  Columns: ``id_col``; ``component``; ``n``, the vectors in the fit;
    ``deviation``, n² times the squared distance from the mean, exact, or null if too large for a
    long; ``whitened``, of variance 1; ``explained``, the component's share of all variance; and
    ``identity_error``, by how much the covariance of ``whitened`` differs from the identity at most.

    Vectors that are null, or hold a null, a number that is not finite or one of over a million, take
    no part, and neither do those of another length than most.  Components without variance are left
    out, so equal vectors, a single one or none give no rows.  Ids must be whole numbers; rows
    with equal ids are separate.  Other columns are not carried over.

    Each of the ``steps`` is one pass over the vectors.  By default there are as many as dimensions,
    which is exact; fewer do where the leading variances stand out.
    """
    v = F.col("v")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
    rows = rows.where(v.isNotNull() & F.forall(v, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < LARGEST)))
    usual = rows.where(F.size(v) > 0).groupBy(F.size("v").alias("size")).count().orderBy(F.desc("count"), "size").first()
    kinds = "long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    ddl = f"`{id_col}` {kinds}"
    nothing = vectors.sparkSession.createDataFrame([], ddl)
    if usual is None:
        return nothing
    size, n = usual
    whole = F.transform(v, lambda c: F.floor(SCALE * c) + SHIFT)
    blocks = _blocks(rows.where(F.size(v) == size).select("id", whole.alias("x")), size)
    sums = _total(blocks, size, lambda x: x.sum(0), "long")
    centred = lambda x: (n * x - sums) / n

    def product(q: np.ndarray, left: np.ndarray) -> np.ndarray:
        return _total(blocks, size, lambda x: row_products(centred(x), q, left))

    values, directions = bidiagonalise(product, size, min(steps or size, size))
    keep = int((values[:components] > NEGLIGIBLE * max(values, default=0)).sum())
    if not keep:
        return nothing
    variances = values[:keep] ** 2 / n
    all_variance = _total(blocks, size, lambda x: (centred(x) ** 2).sum(keepdims=True).ravel())[0] / n
    scaled = directions[:, :keep] / np.sqrt(variances)
    mean = _total(blocks, size, lambda x: (centred(x) @ scaled).sum(0)) / n

    def covariance(x: np.ndarray) -> np.ndarray:
        w = centred(x) @ scaled - mean
        return (w.T @ w).ravel()

    error = float(np.abs(_total(blocks, size, covariance).reshape(keep, keep) / n - np.eye(keep)).max())
    explained = variances / all_variance

    def coordinates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for ids, x in _matrices(b, size):
                apart = n * x - sums
                fits = (apart.astype(float) ** 2).sum(1) < 2.0**63 * (1 - 1e-9)
                deviation = pa.array((apart**2).sum(1), mask=~fits)
                rows = np.repeat(np.arange(len(ids)), keep)
                columns = [
                    pa.array(ids[rows]),
                    pa.array(np.tile(np.arange(1, keep + 1, dtype=np.int32), len(ids))),
                    pa.array(np.full(len(rows), n)),
                    deviation.take(pa.array(rows)),
                    pa.array((centred(x) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(ids))),
                    pa.array(np.full(len(rows), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=[id_col, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return blocks.mapInArrow(coordinates, ddl)

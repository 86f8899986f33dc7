"""Approximate nearest neighbours by inner product, giving up on candidates after a few dimensions.

Vectors are dealt to lists by their nearest centre, and each query looks through its nearest lists.
Within a list, vectors and queries are rotated at random and compared one block of dimensions at a
time.  After a rotation, the distance over the first d of D dimensions is close to d/D of the whole,
so a candidate whose partial distance is too large for a hypothesis test at the distance of the
k-th best is abandoned.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.storage import stored

SAMPLE = 20_000
LIST_ROWS, LEAST_LISTS, MOST_LISTS = 16_000, 32, 4_096
BLOCK_VECTORS, BLOCK_QUERIES = 16_000, 256
STEP = 16


def lifted(x: np.ndarray, norm: float) -> np.ndarray:
    """``x`` with one more dimension that makes every length ``norm``.

    Among such vectors, the nearest to a query (lifted with 0) is that of largest inner product.
    """
    rest = np.sqrt(np.maximum(norm**2 - (x**2).sum(1), 0))
    return np.column_stack([x, rest]).astype(np.float32)


def centres(sample: np.ndarray, lists: int, rounds: int = 8) -> np.ndarray:
    """k-means centres of ``sample``."""
    rng = np.random.default_rng(4)
    c = sample[rng.choice(len(sample), min(lists, len(sample)), replace=False)].copy()
    for _ in range(rounds):
        near = nearest_centres(sample, c, 1)[:, 0]
        sums = np.zeros_like(c)
        np.add.at(sums, near, sample)
        n = np.bincount(near, minlength=len(c))
        c[n > 0] = sums[n > 0] / n[n > 0, None]
    return c


def nearest_centres(x: np.ndarray, c: np.ndarray, n: int) -> np.ndarray:
    distance = (c**2).sum(1) - 2 * x @ c.T
    return np.argsort(distance, axis=1, kind="stable")[:, :n]


def scan(ids: np.ndarray, x: np.ndarray, query_id: int, q: np.ndarray, turned: np.ndarray, q_turned: np.ndarray, k: int, doubt: float) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the ``k`` best rows of ``x`` for ``q``, best first, ties by id.

    ``turned`` (dimensions by rows) and ``q_turned`` are the rotated, lifted vectors.  Scores are
    inner products of the original vectors in double precision.
    """
    size = len(turned)
    left = np.flatnonzero(ids != query_id)
    partial = np.zeros(len(left), np.float32)
    bound = None
    for start in range(0, size, STEP):
        if len(left) <= 2 * k:
            break
        stop = min(start + STEP, size)
        partial += ((turned[start:stop, left] - q_turned[start:stop, None]) ** 2).sum(0)
        if bound is None:  # the k that look best so far bound the k-th distance from above
            best = left[np.argpartition(partial, k)[:k]]
            bound = ((turned[:, best] - q_turned[:, None]) ** 2).sum(0).max() * 1.00001 + 1e-6
        stay = partial <= bound * min(1.0, stop / size * (1 + doubt / np.sqrt(stop)) ** 2)
        left, partial = left[stay], partial[stay]
    score = (x[left].astype(np.float64) * q.astype(np.float64)).sum(1)
    order = np.lexsort((ids[left], -score))[:k]
    return ids[left][order], score[order]


def search(
    vectors: DataFrame, is_query, k: int = 20, probed: float = 0.65, doubt: float = 2.1, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` of each query's ``k`` nearest rows.

    Queries are the rows of ``vectors`` where the expression ``is_query`` holds; a query is no
    candidate for itself.  Ids must be whole numbers, each once.  Vectors that are null, zero, of
    another length than most, or hold a null or a number that is not finite take no part.  With
    fewer than ``k`` candidates all that are found are returned, and ties go to the smaller id.

    Each query looks through the share ``probed`` of all lists.  Vectors without clusters need over
    half of them for a recall of 0.9; clustered ones need far less.

    Centres are fitted on at most ``SAMPLE`` vectors chosen by hash; every vector is indexed.  A
    list of any length is cut into blocks of about ``BLOCK_VECTORS``, so one very common vector
    burdens no single task.
    """
    v = F.col("v")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<float>").alias("v"), is_query.alias("asks"))
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.where(v.isNotNull() & finite & F.exists(v, lambda x: x != 0))
    lengths = rows.groupBy(F.size("v").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x.cast("double") * x))).alias("norm")
    )
    usual = lengths.orderBy(F.desc("n"), "size").first()
    if usual is None:
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    size, total, norm = usual
    rows = rows.where(F.size("v") == size)
    sample = np.array([r[0] for r in rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("v").collect()], np.float32)
    middle = centres(lifted(sample, norm), max(LEAST_LISTS, min(MOST_LISTS, total // LIST_ROWS)))
    probes = ceil(probed * len(middle))
    turn = np.linalg.qr(np.random.default_rng(9).normal(size=(size + 1, size + 1)))[0].astype(np.float32)

    def matrix(column: pa.Array) -> np.ndarray:
        return column.flatten().to_numpy(zero_copy_only=False).astype(np.float32).reshape(-1, size)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if not b.num_rows:
                continue
            x, asks = matrix(b.column(1)), b.column(2).to_numpy(zero_copy_only=False).astype(bool)
            own = nearest_centres(lifted(x, norm), middle, 1)
            asked = nearest_centres(np.column_stack([x, np.zeros(len(x), np.float32)])[asks], middle, probes)
            at = np.concatenate([np.arange(len(x)), np.repeat(np.flatnonzero(asks), asked.shape[1])])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([own.ravel(), asked.ravel()]).astype(np.int64)), pa.array(np.arange(len(at)) >= len(x)), b.column(0).take(pa.array(at)), b.column(1).take(pa.array(at))],
                names=["list", "asks", "id", "v"],
            )

    asks = F.coalesce("asks", F.lit(False)).alias("asks")
    placed = stored(rows.select("id", "v", asks).mapInArrow(place, "list long, asks boolean, id long, v array<float>"), "vector-lists")
    counts = placed.groupBy("list", "asks").agg(F.count("*").alias("n"))
    most = F.when(F.col("asks"), BLOCK_QUERIES).otherwise(BLOCK_VECTORS)
    part = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / most)).alias("part")
    blocks = stored(
        placed.join(F.broadcast(counts), ["list", "asks"])  # two rows for each of at most MOST_LISTS lists
        .groupBy("list", "asks", part)
        .agg(F.collect_list("id").alias("ids"), F.flatten(F.collect_list("v")).alias("v")),
        "vector-blocks",
    )
    queries = blocks.where("asks").select("list", F.col("ids").alias("query_ids"), F.col("v").alias("q"))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        worst: dict[int, float] = {}  # the k-th best score of each query so far in this task
        for b in batches:
            for i in range(b.num_rows):
                ids, x, query_ids, q = (b.column(n)[i].values.to_numpy(zero_copy_only=False) for n in ("ids", "v", "query_ids", "q"))
                x, q = x.reshape(-1, size), q.reshape(-1, size)
                turned = np.ascontiguousarray((lifted(x, norm) @ turn).T)
                q_turned = np.column_stack([q, np.zeros(len(q), np.float32)]) @ turn
                # Scaling a query leaves its order; at the vectors' length, distances are comparable.
                q_turned *= norm / np.linalg.norm(q_turned, axis=1, keepdims=True)
                found = []
                for j, n in enumerate(query_ids.tolist()):
                    near, score = scan(ids, x, n, q[j], turned, q_turned[j], k, doubt)
                    keep = score >= worst.get(n, -np.inf)
                    found.append((near[keep], score[keep]))
                    if len(score) == k:
                        worst[n] = max(worst.get(n, -np.inf), float(score[-1]))
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(query_ids, [len(f[0]) for f in found])),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found])),
                    ],
                    names=["query_id", "vec_id", "score"],
                )

    pairs = blocks.where("not asks").select("list", "ids", "v").join(queries, "list").select("ids", "v", "query_ids", "q")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    found = pairs.mapInArrow(compare, "query_id long, vec_id long, score double").withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

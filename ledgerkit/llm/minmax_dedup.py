"""Group near copies by min-max hashing, and keep one document of each group.

Each permutation of the shingles gives two values of a document's signature, the least and the
greatest hash.  Two documents agree in either with a chance equal to the share of shingles that they
have in common, so half the permutations do, and estimates vary less than with as many least hashes.

Documents that agree in all values of a band meet there.  Each also has a parity sketch: every shingle
flips one bit, so two sketches differ in at most as many bits as the sets do in shingles.  Pairs whose
sketches differ too much cannot be linked, and the others are compared by their whole sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.components import components
from ledgerkit.llm.shingles import shingles
from ledgerkit.llm.storage import stored
from ledgerkit.llm.tokens import by_bytes

WIDTH = 3
PERCENT = 85
# A linked pair agrees in none of the bands with a chance of about 6e-9.
BANDS, PERMUTATIONS = 40, 3
SKETCH_BITS = 2048
# Odd factors permute 64-bit numbers.
FACTORS = np.random.default_rng(12).integers(1, 1 << 63, BANDS * PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)
FOLD = np.random.default_rng(21).integers(1, 1 << 63, 2 * PERMUTATIONS, np.uint64) * np.uint64(2) + np.uint64(1)


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The values of each set, which must not be empty: the least and the greatest hash by permutation."""
    every = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.empty((len(sets), 2 * len(FACTORS)), np.uint64)
    for i, factor in enumerate(FACTORS):
        hashes = every * factor
        np.minimum.reduceat(hashes, starts, out=values[:, 2 * i])
        np.maximum.reduceat(hashes, starts, out=values[:, 2 * i + 1])
    return values


def band_keys(values: np.ndarray) -> np.ndarray:
    """One key for the values of each band, by set."""
    mixed = (values ^ (values >> np.uint64(31))).reshape(len(values), BANDS, -1) * FOLD
    return ((mixed ^ (mixed >> np.uint64(29))).sum(2) + np.arange(BANDS, dtype=np.uint64) * FOLD[1]).view(np.int64)


def parity_sketches(sets: list[np.ndarray]) -> np.ndarray:
    """For each set, which bits are flipped an odd number of times, as 64-bit numbers."""
    bit = np.concatenate(sets) % np.uint64(SKETCH_BITS)
    own = np.repeat(np.arange(len(sets)), [len(s) for s in sets]) * SKETCH_BITS
    flips = np.bincount(own + bit.astype(np.int64), minlength=len(sets) * SKETCH_BITS)
    return np.packbits((flips & 1).astype(bool)).view(np.int64).reshape(len(sets), -1)


def _signed(texts: DataFrame) -> DataFrame:
    """Size, digest, band keys and sketch of each document's set of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            at = 0
            for group in by_bytes(b.column(1).to_pylist()):
                ids = b.column(0).slice(at, len(group))
                at += len(group)
                sets = [np.unique(s) for s in shingles(group, WIDTH)]
                full = np.flatnonzero([len(s) for s in sets])
                keys, sketch = np.zeros((len(sets), BANDS), np.int64), np.zeros((len(sets), SKETCH_BITS // 64), np.int64)
                if len(full):
                    some = [sets[i] for i in full]
                    keys[full], sketch[full] = band_keys(signatures(some)), parity_sketches(some)
                sums = [(s.sum(), (s * (s >> np.uint64(17) | np.uint64(1))).sum()) for s in sets]
                d1, d2 = np.array(sums, np.uint64).reshape(-1, 2).T.copy().view(np.int64)
                lists = [pa.FixedSizeListArray.from_arrays(x.ravel(), x.shape[1]).cast(pa.list_(pa.int64())) for x in (keys, sketch)]
                columns = [ids, pa.array([len(s) for s in sets], pa.int64()), pa.array(d1), pa.array(d2), *lists]
                yield pa.RecordBatch.from_arrays(columns, names=["id", "n", "d1", "d2", "keys", "sketch"])

    return stored(texts.mapInArrow(run, "id long, n long, d1 long, d2 long, keys array<long>, sketch array<long>"), "signatures")


def _whole_sets(texts: DataFrame, ids: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [np.unique(s).view(np.int64) for group in by_bytes(b.column(1).to_pylist()) for s in shingles(group, WIDTH)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "set"])

    return stored(texts.join(ids, "id", "left_semi").mapInArrow(run, "id long, set array<long>"), "near-copy-sets")


def _similar(one: str, other: str) -> Column:
    """False for two sets (columns of structs) that cannot be linked, by their sizes and sketches."""
    a, b = F.col(one), F.col(other)
    differing = sum((F.bit_count(a["sketch"][i].bitwiseXOR(b["sketch"][i])) for i in range(SKETCH_BITS // 64)), F.lit(0))
    sizes = 100 * F.least(a["n"], b["n"]) >= PERCENT * F.greatest(a["n"], b["n"])
    # With s elements in both sets and d in only one, (s - d) / (s + d) is their similarity.
    return sizes & ((100 + PERCENT) * differing <= (100 - PERCENT) * (a["n"] + b["n"]))


def _linked(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` whose whole sets are similar enough."""
    one, other = (sets.select(F.col("id").alias(i), F.col("set").alias(s)) for i, s in (("a", "s"), ("b", "t")))
    common = F.size(F.array_intersect("s", "t"))
    return pairs.join(one, "a").join(other, "b").where(100 * common >= PERCENT * (F.size("s") + F.size("t") - common)).select("a", "b")


def group_near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if they share at least 85 % of their distinct three-word shingles, in lower
    case.  ``component_id`` is the smallest id that links lead to, the document's own included, and
    the document that has it is ``kept``.  A text of one or two words is one shingle; null and blank
    texts have none, and are linked with nothing.  Ids must be whole numbers, each once.  Other columns
    are not carried over.

    Equal sets count as one.  Of the documents in a band, each is first compared with the one of
    smallest id, which joins most near copies without comparing all their pairs.  Only documents that
    meet and are still apart are then compared with each other.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = _signed(texts)
    # Equal sets have equal signatures.
    same = [F.any_value(c).alias(c) for c in ("keys", "sketch")]
    classes = stored(found.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("id").alias("id"), *same), "near-copy-classes")
    every = classes.select(F.explode("keys").alias("key"), "id")
    firsts = every.groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("c")).where("c > 1").select("key", "first")
    meet = stored(every.join(firsts, "key"), "near-copy-meetings")
    signature = classes.select("id", F.struct("n", "sketch").alias("signature"))
    side = lambda i, s: signature.select(F.col("id").alias(i), F.col("signature").alias(s))

    stars = meet.where("first < id").select(F.col("first").alias("a"), F.col("id").alias("b")).distinct()
    tried = stored(stars.join(side("a", "x"), "a").join(side("b", "y"), "b").where(_similar("x", "y")).select("a", "b"), "near-copy-pairs")
    sets = _whole_sets(texts, meet.select("id").distinct())
    links = stored(_linked(tried, sets), "near-copy-links")
    roots = components(links)

    placed = meet.select("key", "id").join(roots, "id", "left").withColumn("root", F.coalesce("root", "id"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("key")
    apart = stored(placed.join(mixed, "key").join(signature, "id"), "near-copy-apart")
    other = apart.select("key", F.col("id").alias("b"), F.col("root").alias("other"), F.col("signature").alias("y"))
    rest = apart.withColumnsRenamed({"id": "a", "signature": "x"}).join(other, "key")
    rest = rest.where((F.col("a") < F.col("b")) & (F.col("root") != F.col("other")) & _similar("x", "y")).select("a", "b").distinct()
    links = links.union(_linked(rest.join(tried, ["a", "b"], "left_anti"), sets))
    roots = components(links)

    named = classes.join(roots, "id", "left").select("n", "d1", "d2", F.coalesce("root", "id").alias("component_id"))
    grouped = found.join(named, ["n", "d1", "d2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )
    return grouped.withColumn("kept", F.col(id_col) == F.col("component_id"))

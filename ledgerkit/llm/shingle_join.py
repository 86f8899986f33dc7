"""Group documents that share most of their word shingles: a set-similarity join, then components.

Two sets are linked if they share at least three quarters of their union.  Shingles are put in one
order for all sets, frequent ones last.  Linked sets then share an element within the first quarter
or so of each, and where they first do, enough must follow in both.  So only that is compared:

- small sets list every pair of elements of that prefix, and sets with a pair in common meet at it;
- large sets list single elements, and sets on an element's list meet there.

The size that parts the two is the one with the least estimated work.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.components import components
from ledgerkit.llm.shingles import shingles
from ledgerkit.llm.storage import stored
from ledgerkit.llm.tokens import by_bytes

SLOT_BITS = 18
LARGEST_SMALL_SET = 64
# Chance that a linked pair of large sets shares nothing in the part of the prefix that is kept.
MISSED = 1e-12
# Of the smallest hashes of two linked sets, so many at least are common, with the same chance.
SKETCH, SKETCH_COMMON = 128, 56


def _frequent(docs: DataFrame) -> np.ndarray:
    """For each slot of hashes, 0 if its shingles are no more frequent than others, else a rank.

    Tasks count shingles by slot, so this is of one size for any corpus.  Which slots stand out
    only affects how much is compared, never what is found.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(1 << SLOT_BITS, np.int64)
        for b in batches:
            for texts in by_bytes(b.column(0).to_pylist()):
                every = np.concatenate(shingles(texts))
                seen += np.bincount((every >> np.uint64(64 - SLOT_BITS)).astype(np.int64), minlength=1 << SLOT_BITS)
        slots = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(seen[slots])], names=["slot", "n"])

    counts = stored(docs.select("text").mapInArrow(run, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")), "shingle-slots")
    mean = (counts.agg(F.sum("n")).first()[0] or 0) / (1 << SLOT_BITS)
    high = counts.where(F.col("n") > mean + 8 * mean**0.5 + 20).toPandas()
    ranks = np.zeros(1 << SLOT_BITS, np.int32)
    ranks[high["slot"].to_numpy(int)] = 1 + np.log2(high["n"].to_numpy(float)).astype(int)
    return ranks


def prefix_length(n: int, frequent: int, exact: bool = False) -> int:
    """How many elements of a set of ``n`` a linked set must share one of.

    Of ``n`` elements at least three quarters are common, so one is among the first quarter and
    one more.  Elements that are not frequent are in hash order, that is, at random; among enough of
    them, a common one is missing with a chance of at most ``MISSED``, so large sets need no more unless ``exact``.
    """
    full = n - (3 * n + 3) // 4 + 1
    share = frequent / n
    if share < 0.7 and not exact:
        common = (0.75 - share) / (1 - share)
        enough = ceil(log(MISSED) / log(1 - common))
        if enough <= n - frequent:
            return min(full, enough)
    return full


def _prefixes(docs: DataFrame, ranks: np.ndarray, exact: bool) -> DataFrame:
    """Size, digest and prefix (with one element more) of each document's set of shingles."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            rows = []
            for texts in by_bytes(b.column(1).to_pylist()):
                for s in shingles(texts):
                    s = np.unique(s)
                    rank = ranks[(s >> np.uint64(64 - SLOT_BITS)).astype(np.int64)]
                    frequent = np.flatnonzero(rank)
                    k = prefix_length(len(s), len(frequent), exact) if len(s) else 0
                    order = np.concatenate([s[rank == 0][: k + 1], s[frequent[np.argsort(rank[frequent], kind="stable")]]])[: k + 1]
                    sums = int(s.sum()), int((s * (s >> np.uint64(17) | np.uint64(1))).sum())
                    rows.append((len(s), *np.array(sums, np.uint64).view(np.int64).tolist(), k, order.view(np.int64)))
            n, d1, d2, k, prefix = zip(*rows, strict=True) if rows else ((),) * 5
            yield pa.RecordBatch.from_arrays(
                [b.column(0), pa.array(n, pa.int64()), pa.array(d1, pa.int64()), pa.array(d2, pa.int64()), pa.array(k, pa.int32()), pa.array(prefix, pa.list_(pa.int64()))],
                names=["id", "n", "d1", "d2", "k", "prefix"],
            )

    return stored(docs.mapInArrow(run, "id long, n long, d1 long, d2 long, k int, prefix array<long>"), "shingle-prefixes")


def _small_set_size(sets: DataFrame) -> int:
    """The largest size for which listing pairs costs less than scanning lists."""
    lists = sets.where(F.col("n") <= LARGEST_SMALL_SET).select("n", "k", F.explode(F.slice("prefix", 1, F.col("k"))).alias("x"))
    by_size = lists.groupBy("x", "n").agg(F.count("*").alias("c"))
    total = by_size.groupBy("x").agg(F.sum("c").alias("all"))
    scans = {r[0]: r[1] for r in by_size.join(total, "x").groupBy("n").agg(F.sum(F.col("c") * F.col("all"))).collect()}
    pairs = {r[0]: r[1] for r in sets.where(F.col("n") <= LARGEST_SMALL_SET).groupBy("n").agg(F.sum(F.col("k") * (F.col("k") + 1) / 2)).collect()}
    cost = lambda x: sum(v for n, v in pairs.items() if n <= x) + sum(v for n, v in scans.items() if 4 * n > 3 * x)
    return min(range(LARGEST_SMALL_SET + 1), key=cost)


def _meetings(sets: DataFrame) -> DataFrame:
    """Where sets meet: ``key``, ``id``, ``n`` and ``most``, for keys that at least two sets have.

    ``most`` is what the set can have in common with one it first meets here: what it met, and all
    that follows in its order.
    """
    border = _small_set_size(sets)
    p, n = F.col("prefix"), F.col("n")
    single = F.transform(F.slice(p, 1, F.col("k")), lambda x, i: F.struct(x.alias("key"), (n - i).alias("most")))
    # The later element of a pair stands at i + j + 2, counted from 1.
    after = lambda x, i: F.transform(
        F.slice(p, i + 2, F.size(p)), lambda y, j: F.struct(F.xxhash64(x, y).alias("key"), (n - i - j).alias("most"))
    )
    large = sets.where(4 * n > 3 * border).select("id", "n", F.inline(single))
    small = sets.where(n <= border).select("id", "n", F.inline(F.flatten(F.transform(p, after))))
    every = large.union(small)
    shared = every.groupBy("key").agg(F.count("*").alias("c")).where("c > 1").select("key")
    return stored(every.join(shared, "key"), "shingle-meetings")


def _whole_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            sets = [np.unique(s).view(np.int64) for texts in by_bytes(b.column(1).to_pylist()) for s in shingles(texts)]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(sets, pa.list_(pa.int64()))], names=["id", "set"])

    found = docs.join(ids, "id", "left_semi").mapInArrow(run, "id long, set array<long>")
    return stored(found.withColumn("sketch", F.slice("set", 1, SKETCH)), "shingle-sets")


def _linked(pairs: DataFrame, sets: DataFrame, exact: bool) -> DataFrame:
    """The pairs ``a``, ``b`` whose sets share at least three quarters of their union.

    Most pairs of large sets that only have a passage in common fall at their sketches, so whole
    sets are brought together for few.  If ``exact``, they are for all.
    """

    def both(pairs: DataFrame, what: str) -> DataFrame:
        one, two = (sets.select(F.col("id").alias(k), F.col(what).alias(v)) for k, v in (("a", "s"), ("b", "t")))
        return pairs.join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("s", "t")))

    if not exact:
        smaller = F.least(F.size("s"), F.size("t"))
        alike = both(pairs, "sketch").where((smaller < SKETCH) | (F.col("common") >= SKETCH_COMMON)).select("a", "b")
        pairs = stored(alike, "shingle-alike")
    union = F.size("s") + F.size("t") - F.col("common")
    return both(pairs, "set").where(100 * F.col("common") >= 75 * union).select("a", "b")


def group_similar(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", exact: bool = False) -> DataFrame:
    """One row per document: ``id_col``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included.  A set holds the distinct five-word shingles of the whole text in lower case; a text
    of one to four words is one shingle, and null or blank texts are empty and linked with nothing.
    Ids must be whole numbers, each once.  Other columns are not carried over.

    Equal sets are joined first and then stand as one.  Sets that meet are first compared with
    the smallest id at their meeting place only, which settles groups of near copies without
    comparing all their pairs; then every two that meet and are not yet in one component.

    A link of large sets is missed with a chance of about 1e-12.  With ``exact``, none is, but more
    is compared.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = _prefixes(texts, _frequent(texts), exact)
    classes = found.where("n > 0").groupBy("n", "d1", "d2").agg(F.min("id").alias("id"), F.min(F.struct("k", "prefix")).alias("p"))
    classes = stored(classes.select("id", "n", "d1", "d2", "p.*"), "shingle-classes")
    meet = _meetings(classes)
    sets = _whole_sets(texts, meet.select("id").distinct())
    # Sets of n and m elements are linked if they share at least 3/7 of n + m.
    enough = lambda x, y: 7 * F.least(x["most"], y["most"]) >= 3 * (x["n"] + y["n"])

    first = meet.groupBy("key").agg(F.min(F.struct("id", "n", "most")).alias("f"))
    own = {"n": F.col("n"), "most": F.col("most")}
    stars = meet.join(first, "key").where((F.col("id") > F.col("f.id")) & enough(own, F.col("f")))
    tried = stored(stars.select(F.col("f.id").alias("a"), F.col("id").alias("b")).distinct(), "shingle-pairs")
    links = stored(_linked(tried, sets, exact), "shingle-links")
    roots = components(links)

    placed = meet.join(roots, "id", "left").select("key", "id", "n", "most", F.coalesce("root", "id").alias("root"))
    mixed = placed.groupBy("key").agg(F.min("root").alias("lo"), F.max("root").alias("hi")).where("lo < hi").select("key")
    open_ = stored(placed.join(mixed, "key"), "shingle-open")
    other = open_.select("key", F.col("id").alias("b"), F.col("root").alias("other"), F.struct("n", "most").alias("o"))
    apart = (F.col("id") < F.col("b")) & (F.col("root") != F.col("other")) & enough(own, F.col("o"))
    rest = open_.join(other, "key").where(apart).select(F.col("id").alias("a"), "b").distinct()
    rest = rest.join(tried, ["a", "b"], "left_anti")
    roots = components(links.union(_linked(rest, sets, exact)))

    named = classes.join(roots, "id", "left").select("n", "d1", "d2", F.coalesce("root", "id").alias("component_id"))
    return found.join(named, ["n", "d1", "d2"], "left").select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), F.coalesce("component_id", "id").alias("component_id")
    )

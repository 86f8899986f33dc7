"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.storage import stored


def components(edges: DataFrame) -> DataFrame:
    """``id`` and ``root``, the smallest id it is connected to, for every id but the roots.

    ``edges`` have columns ``a`` and ``b``.  Alternates between linking each node's larger
    neighbours, and then its smaller ones, to its smallest neighbour, until every component is a
    star.  That takes a number of steps that grows with the logarithm of the component's size, and
    each step reads only written tables.
    """
    e = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    e, before = stored(e, "edges"), None
    while True:
        mark = tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
        if mark == before or not mark[0]:
            return e.select(F.col("a").alias("id"), F.col("b").alias("root"))
        before = mark
        both = e.union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
        nearest = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("c"), F.least("a", "m").alias("m"))
        large = both.join(nearest, F.col("a") == F.col("c")).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(smallest.withColumnRenamed("a", "c"), F.col("a") == F.col("c")).where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        e = stored(small.union(smallest.select("a", F.col("m").alias("b"))).distinct(), "edges")

"""Mix sources to target weights by weighted sampling without replacement, epoch by epoch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.storage import stored
from ledgerkit.llm.text import words

BUCKET_ROWS = 5_000
# The logarithm of an exponential variable falls into no unit interval with a higher chance, whatever
# the variable's mean, and so does that of any mixture of them.
MOST_PER_UNIT = 0.37


def source_targets(sources: DataFrame, weights: tuple[float, ...], total: float, most: float) -> DataFrame:
    """Add ``target`` to ``sources`` (one row per source, with ``source`` and ``source_size``).

    Sources in order, null last, take ``weights`` in turn and share ``total`` times all sizes in
    proportion.  None gets over ``most`` times its size; what is over goes to the others by weight.
    With sources sorted by how soon they fill up, the first ones that fill up are a prefix, so
    running sums give the common level directly.
    """
    turn = Window.orderBy(F.col("source").asc_nulls_last())
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), ((F.row_number().over(turn) - 1) % len(weights) + 1).cast("int"))
    ranked = (
        sources.withColumns({"weight": weight, "cap": most * F.col("source_size"), "budget": total * F.sum("source_size").over(everything)})
        .withColumns(
            {
                "filled": F.coalesce(F.sum("cap").over(before), F.lit(0.0)),
                "open": F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)),
            }
        )
        .withColumn("level", (F.col("budget") - F.col("filled")) / F.col("open"))
    )
    # A source fills up if its share at its own level would pass its cap.
    open_level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "filled", "level"))).over(everything)["level"]
    return ranked.withColumn("common", open_level).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("common") * F.col("weight"), F.col("cap"))).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total: float = 1.5,
    most: float = 2.0,
    quality: Column | None = None,
    seed: int = 17,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per row of ``docs``: ``size`` (words), ``source_size``, ``target`` and ``taken``.

    ``taken`` is the words that the mix takes of a document: its size for each whole epoch of its
    source, and once more if it is selected for the last, partial one.  Selection is by exponential
    keys divided by the document's ``quality`` (a positive expression; the default is the share of
    its characters that are letters), smallest first, up to the budget left; the document on the
    border is taken in part.  Keys come from ``seed`` and the id, so reruns agree, and rows with
    equal ids and texts are alike.  Null and blank texts have size 0 and are never taken.

    A source's documents are dealt into buckets by the logarithm of their key, each of at most about
    ``BUCKET_ROWS`` rows whatever their quality, and running sums go through buckets first, so no
    source has to fit into one task.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    if quality is None:
        quality = 0.1 + F.length(F.regexp_replace(text, r"\P{L}+", "")) / F.greatest(F.length(text), F.lit(1))
    uniform = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = stored(
        docs.select(
            F.col(id_col).alias("id"),
            F.col(source_col).alias("source"),
            F.size(words(text)).cast("long").alias("size"),
            (-F.log(uniform) / quality.cast("double")).alias("key"),
        ),
        "mix-rows",
    )
    sources = rows.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n"))
    targets = source_targets(sources, weights, total, most).join(
        sources.select(F.col("source").alias("s"), "n"), F.col("source").eqNullSafe(F.col("s"))
    )
    target = stored(
        targets.select(
            F.col("source").alias("s"),
            "source_size",
            "target",
            (F.col("n") / BUCKET_ROWS).alias("buckets"),
            F.floor(F.col("target") / F.greatest("source_size", F.lit(1))).cast("long").alias("epochs"),
        ),
        "mix-targets",
    )
    dealt = rows.join(target, F.col("source").eqNullSafe(F.col("s"))).withColumn("bucket", F.floor(F.log("key") * MOST_PER_UNIT * F.col("buckets")))
    before = Window.partitionBy("s").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("s", "bucket")
        .agg(F.sum("size").alias("words"))
        .select(F.col("s").alias("s2"), F.col("bucket").alias("b2"), F.coalesce(F.sum("words").over(before), F.lit(0)).alias("ahead"))
    )
    within = Window.partitionBy("s", "bucket").orderBy("key", "id").rowsBetween(Window.unboundedPreceding, -1)
    left = F.round(F.col("target") - F.col("epochs") * F.col("source_size")) - F.col("ahead") - F.coalesce(F.sum("size").over(within), F.lit(0))
    return dealt.join(starts, F.col("s").eqNullSafe(F.col("s2")) & (F.col("bucket") == F.col("b2"))).select(
        F.col("id").alias(id_col),
        "size",
        "source_size",
        "target",
        (F.col("epochs") * F.col("size") + F.least("size", F.greatest(left, F.lit(0)))).cast("long").alias("taken"),
    )

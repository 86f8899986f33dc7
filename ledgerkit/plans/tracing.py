"""Explain bills: what became of every delivered line, and how each receipt's values changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerkit.functions.cleaning import calendar_day
from ledgerkit.operators.merging import VALUE_FIELDS
from ledgerkit.plans.inputs import classified_feeds, clean_feeds

LINE = ("feed", "src_file", "line_no")


def _priority_order(day: Column) -> Column:
    """Ranking of a receipt's rows over both feeds: corrections first, then day and file order."""
    return F.struct("feed", day.alias("day"), "received_at", "src_file", "line_no", *VALUE_FIELDS)


def trace_lines(classified: DataFrame) -> DataFrame:
    """One row per delivered line: ``dropped`` and why, ``superseded`` and by which line, or ``billed``.

    A line that landed twice counts once.  Dropped lines are spread by their place in the file, so
    they do not meet in one task; adaptive execution splits receipts with very many lines.
    """
    values = [F.col(f"c_{c}").alias(c) for c in ("stt", *VALUE_FIELDS)]
    landed = F.max(F.struct("received_at", "reason", calendar_day(F.col("c_date")).alias("day"), *values))
    lines = classified.groupBy(*LINE).agg(landed.alias("r")).select(*LINE, "r.*")
    kept = F.col("reason").isNull()

    billed = lines.where(kept).groupBy("stt").agg(F.max(_priority_order(F.col("day"))).alias("w"))
    place = F.concat_ws(":", "src_file", "line_no")
    keyed = lines.withColumns({"kept": kept, "key": F.when(kept, F.col("stt")).otherwise(place)})
    winners = billed.select(F.col("stt").alias("billed_stt"), "w")
    joined = keyed.join(winners, F.col("kept") & (F.col("key") == F.col("billed_stt")), "left")
    won = (F.col("feed") == F.col("w.feed")) & (F.col("src_file") == F.col("w.src_file")) & (F.col("line_no") == F.col("w.line_no"))
    outcome = F.when(~F.col("kept"), "dropped").when(won, "billed").otherwise("superseded")
    by = {"by_feed": "feed", "by_file": "src_file", "by_line": "line_no"}
    return joined.select(
        *LINE,
        F.when(F.coalesce("reason", F.lit("")) != "missing_stt", F.col("stt")).alias("stt"),
        outcome.alias("outcome"),
        "reason",
        *(F.when(~won, F.col(f"w.{c}")).alias(name) for name, c in by.items()),
        F.col("w.day").alias("bill_date"),
        F.col("w.client_code").alias("bill_client_code"),
    )


def delivered_row_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fate of every line of the current feeds, to answer a sender who misses a receipt."""
    return trace_lines(classified_feeds(spark, tables_dir))


def receipt_timeline(clean: DataFrame) -> DataFrame:
    """The values each receipt was billed with, from when to when.

    Rows are first reduced to the best of each landing moment, so a receipt's history is as long
    as the number of deliveries that carried it, not of its rows.  A row that loses, or wins with
    equal values, starts no period; the last period has no end.
    """
    best = F.max(_priority_order(calendar_day(F.col("date")))).alias("best")
    landed = clean.groupBy("stt", "received_at").agg(best)
    history = Window.partitionBy("stt").orderBy("received_at")
    billed = landed.select("stt", "received_at", F.max("best").over(history).alias("w"))
    values = F.struct(F.col("w.day").alias("date"), *(F.col(f"w.{c}").alias(c) for c in VALUE_FIELDS))
    billed = billed.select("stt", F.col("received_at").alias("valid_from"), values.alias("v"))
    history = Window.partitionBy("stt").orderBy("valid_from")
    changes = billed.withColumn("former", F.lag("v").over(history)).where(~F.col("v").eqNullSafe(F.col("former")))
    return changes.select("stt", "valid_from", F.lead("valid_from").over(history).alias("valid_to"), "v.*")


def receipt_ledger_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger's full history over the current feeds, to explain any past bill."""
    return receipt_timeline(clean_feeds(spark, tables_dir))

"""Feed quality jobs: what cleaning drops or coerces, per feed and per file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.operators.cleaning import (
    amount_coercions,
    classify,
    dropped_rows,
    kept_rows,
    outcome,
)
from ledgerkit.plans.inputs import clean_feeds, classified_feeds, raw_feeds
from ledgerkit.session import new_work_dir


def route_feed_rows(raw: DataFrame, clean_path: str, quarantine_path: str) -> tuple[DataFrame, DataFrame]:
    """Write clean rows and quarantined rows to two separate Parquet folders.

    Returns readers of both.  Each write scans the feeds once; cleaning is a
    per-row projection, so no shuffle is involved.
    """
    classified = classify(raw)
    kept_rows(classified).write.parquet(clean_path)
    dropped_rows(classified).write.parquet(quarantine_path)
    spark = raw.sparkSession
    return spark.read.parquet(clean_path), spark.read.parquet(quarantine_path)


def feed_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row cleaning drops, raw values unchanged, with the first reason.

    They are written apart from the clean rows, both in a new work folder.
    """
    root = new_work_dir(spark, "quarantine")
    _, quarantined = route_feed_rows(raw_feeds(spark, tables_dir), f"{root}/clean", f"{root}/quarantined")
    return quarantined


def coerced_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows whose amount text did not parse and was billed as zero."""
    return amount_coercions(raw_feeds(spark, tables_dir))


def feed_quality_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per feed and cleaning outcome: kept, kept with a zeroed amount, or the drop reason."""
    c = classified_feeds(spark, tables_dir)
    return c.groupBy("feed", outcome(c).alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))


def file_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivered file: rows received, kept and dropped, and the exact kept amount."""
    c = classified_feeds(spark, tables_dir)
    kept = F.col("reason").isNull()
    return c.groupBy("feed", "src_file").agg(
        F.min("received_at").alias("first_received_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(kept).alias("kept_rows"),
        F.count_if(~kept).alias("dropped_rows"),
        F.coalesce(F.sum(F.when(kept, F.col("c_amount"))), F.lit(0))
        .cast("decimal(38,6)")
        .alias("kept_amount"),
    )


def repeated_file_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delivered files landed more than once: some line number occurs on several rows."""
    lines = raw_feeds(spark, tables_dir).groupBy("feed", "src_file", "line_no").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        lines.groupBy("feed", "src_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.col("rows") > F.col("lines"))
        .select("feed", "src_file", "lines", "rows", (F.col("rows") - F.col("lines")).alias("extra_rows"))
    )


def arrival_lag_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept rows per feed by days between the business date and the file's landing."""
    lag = F.datediff(F.col("received_at").cast("date"), F.col("date").cast("date"))
    return clean_feeds(spark, tables_dir).groupBy("feed", lag.cast("int").alias("lag_days")).agg(
        F.count(F.lit(1)).alias("rows")
    )


def approx_receipts_per_client_month(
    spark: SparkSession, tables_dir: str, lg_config_k: int = 14
) -> DataFrame:
    """Estimated distinct receipts per client and month over both cleaned feeds.

    A mergeable HLL sketch per group (DataSketches, ``2**lg_config_k``
    buckets) keeps work and shuffle independent of how many receipts a client
    has.  Small groups stay in the sketch's exact list mode; large ones have a
    relative standard error near ``1.04 / sqrt(2**lg_config_k)`` (0.8% at 14).
    """
    c = clean_feeds(spark, tables_dir)
    # The sketch skips empty strings, but an id of only spaces cleans to ''
    # and is a receipt; a fixed prefix keeps ids distinct and non-empty.
    key = F.concat(F.lit("#"), F.col("stt"))
    return c.groupBy("client_code", F.trunc(F.col("date").cast("date"), "month").alias("month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(key, lg_config_k)).cast("double").alias("est_receipts")
    )

"""Audit jobs: how the correction feed changes the primary feed's receipts.

Most audits compare, per receipt, the latest cleaned row of each feed and the
two merge policies' winners.  All of those come from one grouped aggregation of
the cleaned feeds (:func:`ledgerkit.operators.merging.receipt_candidates`), so
an audit costs one shuffle of the cleaned rows and never joins two large sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.cleaning import is_missing
from ledgerkit.operators.cleaning import classify
from ledgerkit.operators.merging import receipt_candidates
from ledgerkit.plans.inputs import clean_feeds, raw_feed, raw_feeds


def _both_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    cand = receipt_candidates(clean_feeds(spark, tables_dir))
    return cand.where(F.col("f1").isNotNull() & F.col("f2").isNotNull())


def override_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per overridden receipt: every field's primary and correction value.

    ``changed`` lists, in the order date, client_code, client_type, amount,
    the fields that differ (amounts compared as numbers).
    """
    o, n = F.col("f1"), F.col("f2")
    fields = ("client_code", "client_type", "amount")
    changed = F.array_compact(
        F.array(
            F.when(o.day != n.day, F.lit("date")),
            *[F.when(o[c] != n[c], F.lit(c)) for c in fields],
        )
    )
    return _both_feeds(spark, tables_dir).select(
        "stt",
        o.day.alias("old_date"),
        n.day.alias("new_date"),
        *[x for c in fields for x in (o[c].alias(f"old_{c}"), n[c].alias(f"new_{c}"))],
        changed.alias("changed"),
    )


def backdated_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose correction is dated before the primary row (the policies disagree)."""
    return (
        _both_feeds(spark, tables_dir)
        .where(F.col("f2.day") < F.col("f1.day"))
        .select(
            "stt",
            F.col("f1.day").alias("feed1_date"),
            F.col("f2.day").alias("feed2_date"),
            F.datediff(F.col("f1.day"), F.col("f2.day")).alias("days_earlier"),
        )
    )


def client_moves(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrections that move a receipt to another (date, client) billing group."""
    o, n = F.col("f1"), F.col("f2")
    return (
        _both_feeds(spark, tables_dir)
        .where((o.day != n.day) | (o.client_code != n.client_code))
        .select(
            "stt",
            o.day.alias("from_date"),
            o.client_code.alias("from_client"),
            o.amount.alias("from_amount"),
            n.day.alias("to_date"),
            n.client_code.alias("to_client"),
            n.amount.alias("to_amount"),
        )
    )


def policy_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts on which the priority and the recency ledger keep different values.

    Receipts whose winners differ only in the time of day are not listed.
    """
    cand = receipt_candidates(clean_feeds(spark, tables_dir))
    p = F.coalesce(F.col("f2"), F.col("f1"))
    r = F.col("recent")
    differs = (
        (p.day != r.ts.cast("date"))
        | (p.client_code != r.client_code)
        | (p.client_type != r.client_type)
        | (p.amount != r.amount)
    )
    return cand.where(differs).select(
        "stt",
        p.day.alias("p_date"),
        r.ts.alias("r_date"),
        p.client_code.alias("p_client_code"),
        r.client_code.alias("r_client_code"),
        p.client_type.alias("p_client_type"),
        r.client_type.alias("r_client_type"),
        p.amount.alias("p_amount"),
        r.amount.alias("r_amount"),
    )


def _rejected_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dropped feed-2 rows with a usable id, joined to their receipt's candidates."""
    dropped = (
        classify(raw_feed(spark, tables_dir, 2))
        .where(F.col("reason").isNotNull() & ~is_missing(F.col("stt")))
        .select("src_file", "line_no", F.col("c_stt").alias("stt"), "reason")
    )
    cand = receipt_candidates(clean_feeds(spark, tables_dir)).where(
        F.col("f1").isNotNull() & F.col("f2").isNull()
    )
    return dropped.join(cand.select("stt", "f1"), "stt")


def incomplete_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Correction rows rejected by cleaning, so the primary-feed row stands.

    Only receipts with no cleaned correction row at all are listed; the kept
    values are the standing feed-1 row's.
    """
    return _rejected_corrections(spark, tables_dir).select(
        "src_file",
        "line_no",
        "stt",
        "reason",
        F.col("f1.day").alias("kept_date"),
        F.col("f1.amount").alias("kept_amount"),
    )


def merge_overlap_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-line account of how the two feeds overlap and how many corrections took effect.

    One aggregation per trimmed id over both raw feeds gives per-id flags; a
    global aggregation of the flags gives the counts.
    """
    c = classify(raw_feeds(spark, tables_dir)).where(~is_missing(F.col("stt")))
    kept = F.col("reason").isNull()
    per_id = c.groupBy(F.col("c_stt").alias("stt")).agg(
        F.max((F.col("feed") == 1) & kept).alias("c1"),
        F.max((F.col("feed") == 2) & kept).alias("c2"),
        F.max(F.col("feed") == 1).alias("r1"),
        F.max(F.col("feed") == 2).alias("r2"),
        F.max((F.col("feed") == 2) & ~kept).alias("d2"),
    )
    c1, c2 = F.col("c1"), F.col("c2")
    return per_id.agg(
        F.count_if(c1).alias("feed1_receipts"),
        F.count_if(c2).alias("feed2_receipts"),
        F.count_if(F.col("r1") & F.col("r2")).alias("shared_ids"),
        F.count_if(c1 & c2).alias("overrides"),
        F.count_if(F.col("d2") & c1 & ~c2).alias("rejected_corrections"),
        F.count_if(c1 | c2).alias("merged_receipts"),
    )


def in_feed_duplicate_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts appearing more than once within one cleaned feed, and how versions differ.

    Rows are first counted per distinct version, so a receipt repeated many
    times reaches the per-receipt step as a handful of version rows.
    """
    versions = clean_feeds(spark, tables_dir).groupBy(
        "feed", "stt", "date", "client_code", "client_type", "amount"
    ).agg(F.count(F.lit(1)).alias("n"))
    return (
        versions.groupBy("feed", "stt")
        .agg(
            F.sum("n").cast("bigint").alias("rows"),
            F.count(F.lit(1)).alias("versions"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        .where(F.col("rows") > 1)
    )


def trim_collisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt ids written differently that become one receipt after trimming."""
    kept = classify(raw_feeds(spark, tables_dir)).where(F.col("reason").isNull())
    spellings = kept.groupBy(F.col("c_stt").alias("stt"), F.col("stt").alias("raw_id")).agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        spellings.groupBy("stt")
        .agg(
            F.sort_array(F.collect_list("raw_id")).alias("raw_ids"),
            F.sum("n").cast("bigint").alias("rows"),
        )
        .where(F.size("raw_ids") >= 2)
    )

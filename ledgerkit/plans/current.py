"""Jobs over the current feeds: cleaning, ledgers, summaries and statements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.cleaning import truncate_total
from ledgerkit.operators.cleaning import clean_feed as clean_rows
from ledgerkit.operators.merging import (
    latest_per_key,
    merge_by_priority,
    merge_by_recency,
    receipt_candidates,
)
from ledgerkit.operators.summary import (
    billing_summary,
    billing_summary_max_side,
    client_month_billing,
    lookup_client,
    totals_by_type,
)
from ledgerkit.plans.inputs import clean_feeds, raw_feeds


def cleaned_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both delivered feeds cleaned: incomplete and undated rows dropped, values normalised."""
    return clean_feeds(spark, tables_dir)


def latest_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each feed deduplicated to its latest row per receipt."""
    return latest_per_key(clean_feeds(spark, tables_dir))


def priority_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipt ledger: the correction feed overrides the primary feed."""
    return merge_by_priority(clean_feeds(spark, tables_dir))


def recency_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alternative ledger: the latest-dated row of either feed wins."""
    return merge_by_recency(clean_feeds(spark, tables_dir))


def summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt count, debit and credit per date and client from the priority ledger."""
    return billing_summary(priority_merge(spark, tables_dir))


def max_side_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alternative report: recency ledger, larger side counted, sorted."""
    return billing_summary_max_side(recency_merge(spark, tables_dir)).orderBy(
        "date", "client_code"
    )


def side_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact amount total and receipt count per date, client and side."""
    return totals_by_type(priority_merge(spark, tables_dir))


def unbilled_sides(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger receipts whose side is neither debit nor credit: counted, billing nothing."""
    return priority_merge(spark, tables_dir).where(~F.col("client_type").isin("C", "V"))


def monthly_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily billing lines added up per client and calendar month."""
    return client_month_billing(summary(spark, tables_dir))


def client_statement(
    spark: SparkSession,
    tables_dir: str,
    client_code: str = "KN000001",
    start: dt.date = dt.date(2026, 3, 1),
    end: dt.date = dt.date(2026, 3, 31),
) -> DataFrame:
    """One client's billing lines for a date range (a statement query on the summary)."""
    return lookup_client(summary(spark, tables_dir), client_code, start, end)


def billing_as_of(
    spark: SparkSession, tables_dir: str, cutoff: dt.datetime = dt.datetime(2026, 4, 1)
) -> DataFrame:
    """The summary as known at ``cutoff``: only feed rows that landed before it count.

    The filter is on a stored column, so it reaches the Parquet scan.
    """
    landed = raw_feeds(spark, tables_dir).where(
        F.col("received_at") < F.lit(cutoff).cast("timestamp_ntz")
    )
    return billing_summary(merge_by_priority(clean_rows(landed)))


def summary_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Check that the summary adds up to the ledger it came from.

    One aggregation over the ledger and its summary together yields all the
    figures; ``stack`` turns them into one row per check.
    """
    ledger = priority_merge(spark, tables_dir)
    summ = billing_summary(ledger)
    dec = "decimal(38,6)"
    rows = ledger.select(
        F.lit(1).alias("src"),
        "stt",
        F.when(F.col("client_type") == "C", F.col("amount")).alias("c_amt"),
        F.when(F.col("client_type") == "V", F.col("amount")).alias("v_amt"),
        F.lit(None).cast("bigint").alias("stt_count"),
        F.lit(None).cast("bigint").alias("debit"),
        F.lit(None).cast("bigint").alias("credit"),
    ).unionByName(
        summ.select(
            F.lit(2).alias("src"),
            F.lit(None).cast("string").alias("stt"),
            F.lit(None).cast("decimal(28,6)").alias("c_amt"),
            F.lit(None).cast("decimal(28,6)").alias("v_amt"),
            "stt_count",
            "debit",
            "credit",
        )
    )
    t = rows.agg(
        F.count_if(F.col("src") == 1).cast(dec).alias("ledger_rows"),
        F.count_distinct("stt").cast(dec).alias("distinct_stt"),
        F.coalesce(F.sum("c_amt"), F.lit(0)).cast(dec).alias("c_exact"),
        F.coalesce(F.sum("v_amt"), F.lit(0)).cast(dec).alias("v_exact"),
        F.coalesce(F.sum("stt_count"), F.lit(0)).cast(dec).alias("count_sum"),
        F.coalesce(F.sum("debit"), F.lit(0)).cast(dec).alias("debit_sum"),
        F.coalesce(F.sum("credit"), F.lit(0)).cast(dec).alias("credit_sum"),
        F.count_if(F.col("src") == 2).cast(dec).alias("summary_rows"),
    )
    def check(name: str, expected: str, actual: str, passed):
        return F.struct(
            F.lit(name).alias("check_name"),
            F.col(expected).alias("expected"),
            F.col(actual).alias("actual"),
            passed.alias("passed"),
        )

    def within_rows(expected: str, actual: str):
        # Truncation loses less than 1 per summary row.
        return F.abs(F.col(expected) - F.col(actual)) < F.col("summary_rows")

    checks = t.select(
        F.inline(
            F.array(
                check("ledger_unique", "ledger_rows", "distinct_stt",
                      F.col("ledger_rows") == F.col("distinct_stt")),
                check("count_total", "ledger_rows", "count_sum",
                      F.col("ledger_rows") == F.col("count_sum")),
                check("debit_total", "c_exact", "debit_sum", within_rows("c_exact", "debit_sum")),
                check("credit_total", "v_exact", "credit_sum", within_rows("v_exact", "credit_sum")),
            )
        )
    )
    return checks.select(
        "check_name",
        F.col("expected").cast(dec).alias("expected"),
        F.col("actual").cast(dec).alias("actual"),
        "passed",
    )


def policy_summary_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where the default summary and the recency, max-side summary disagree.

    The max-side lines (per timestamp and client) are added up per calendar
    day and client.  Both ledgers come from one per-receipt aggregation; their
    rows, tagged, go through one aggregation per (policy, date or timestamp,
    client) and one per (day, client) that puts both policies side by side,
    so the feeds are scanned once and no join is needed.
    """
    cand = receipt_candidates(clean_feeds(spark, tables_dir))
    p = F.coalesce(F.col("f2"), F.col("f1"))
    r = F.col("recent")

    def tagged(default: bool, key, w) -> Column:
        return F.struct(
            F.lit(default).alias("d"),
            key.cast("timestamp_ntz").alias("key"),
            w.client_code.alias("client_code"),
            w.client_type.alias("client_type"),
            w.amount.alias("amount"),
        )

    rows = cand.select(F.inline(F.array(tagged(True, p.day, p), tagged(False, r.ts, r))))
    is_c, is_v = F.col("client_type") == "C", F.col("client_type") == "V"
    groups = rows.groupBy("d", "key", "client_code").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(is_c).alias("nc"),
        F.count_if(is_v).alias("nv"),
        F.sum(F.when(is_c, F.col("amount"))).alias("sc"),
        F.sum(F.when(is_v, F.col("amount"))).alias("sv"),
    )
    billed = F.col("d") | (F.col("nc") + F.col("nv") > 0)
    lines = groups.where(billed).select(
        "d",
        F.col("key").cast("date").alias("date"),
        "client_code",
        F.when(F.col("d"), F.col("n")).otherwise(F.greatest("nc", "nv")).alias("cnt"),
        truncate_total(F.col("sc")).alias("deb"),
        truncate_total(F.col("sv")).alias("cred"),
    )

    def side(default: bool, prefix: str) -> list:
        mine = F.col("d") == F.lit(default)
        return [
            F.sum(F.when(mine, F.col(c))).cast("bigint").alias(f"{prefix}_{name}")
            for c, name in (("cnt", "stt_count"), ("deb", "debit"), ("cred", "credit"))
        ]

    j = lines.groupBy("date", "client_code").agg(*side(True, "d"), *side(False, "r"))
    same = (
        F.col("d_stt_count").eqNullSafe(F.col("r_stt_count"))
        & F.col("d_debit").eqNullSafe(F.col("r_debit"))
        & F.col("d_credit").eqNullSafe(F.col("r_credit"))
    )
    return j.where(~same).select(
        "date",
        "client_code",
        "d_stt_count",
        "r_stt_count",
        "d_debit",
        "r_debit",
        "d_credit",
        "r_credit",
    )

"""Billing summaries over a ledger.

The default summary is one conditional aggregation per (date, client): Spark
aggregates partially before the shuffle, so the shuffle carries at most one
row per group and map task, however skewed the clients are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.cleaning import truncate_total

SUMMARY_COLUMNS = ("date", "client_code", "stt_count", "debit", "credit")
REPORT_HEADER = ("date", "client_code", "STT Count", "Debit", "Credit")
DEBIT_SIDE = "C"
CREDIT_SIDE = "V"


def _side_total(side: str):
    return F.sum(F.when(F.col("client_type") == side, F.col("amount")))


def billing_summary(ledger: DataFrame) -> DataFrame:
    """Receipt count, debit and credit per business date and client.

    ``stt_count`` counts ledger rows of any side; debit sums side ``C`` and
    credit side ``V``, each truncated toward zero after summing and 0 when
    absent.  Other sides are counted but bill nothing.
    """
    return ledger.groupBy("date", "client_code").agg(
        F.count(F.lit(1)).alias("stt_count"),
        truncate_total(_side_total(DEBIT_SIDE), "date", "client_code").alias("debit"),
        truncate_total(_side_total(CREDIT_SIDE), "date", "client_code").alias("credit"),
    )


def totals_by_type(ledger: DataFrame) -> DataFrame:
    """Exact amount total and receipt count per date, client and side value."""
    return ledger.groupBy("date", "client_code", "client_type").agg(
        F.sum("amount").cast("decimal(38,6)").alias("total_amount"),
        F.count(F.lit(1)).alias("stt_count"),
    )


def billing_summary_max_side(ledger: DataFrame) -> DataFrame:
    """The alternative summary: count only the larger side of each group.

    Groups by the ledger's date as given (with its time of day) and client;
    only sides ``C`` and ``V`` take part.  ``STT Count`` is the larger of the
    two sides' receipt counts; ``Debit`` and ``Credit`` are truncated toward
    zero.  Written as one conditional aggregation instead of a per-side
    aggregation plus a full outer join.
    """
    is_c = F.col("client_type") == DEBIT_SIDE
    is_v = F.col("client_type") == CREDIT_SIDE
    return (
        ledger.where(F.col("client_type").isin(DEBIT_SIDE, CREDIT_SIDE))
        .groupBy("date", "client_code")
        .agg(
            F.greatest(F.count_if(is_c), F.count_if(is_v)).alias("STT Count"),
            truncate_total(_side_total(DEBIT_SIDE)).alias("Debit"),
            truncate_total(_side_total(CREDIT_SIDE)).alias("Credit"),
        )
    )


def to_report(summary: DataFrame) -> DataFrame:
    """Label the summary for export and sort it by date and client."""
    return summary.select(
        "date",
        "client_code",
        F.col("stt_count").alias("STT Count"),
        F.col("debit").alias("Debit"),
        F.col("credit").alias("Credit"),
    ).orderBy("date", "client_code")


def client_month_billing(summary: DataFrame) -> DataFrame:
    """Daily billing lines added up per client and calendar month."""
    return summary.groupBy(
        "client_code", F.trunc("date", "month").alias("month")
    ).agg(
        F.count(F.lit(1)).alias("days"),
        F.sum("stt_count").cast("bigint").alias("stt_count"),
        F.sum("debit").cast("bigint").alias("debit"),
        F.sum("credit").cast("bigint").alias("credit"),
    )


def lookup_client(summary: DataFrame, client_code: str, start, end) -> DataFrame:
    """One client's billing lines between two dates, inclusive; exact, case-sensitive match."""
    return summary.where(
        (F.col("client_code") == F.lit(client_code))
        & F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    )

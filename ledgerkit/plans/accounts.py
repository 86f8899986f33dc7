"""Reports on the billed ledger: client accounts, late receipts and likely double billing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerkit.operators.merging import receipt_candidates
from ledgerkit.plans.current import priority_merge, summary
from ledgerkit.plans.inputs import clean_feeds

SAME_SHIPMENT = ("date", "client_code", "client_type", "amount")


def account_statement(billing: DataFrame) -> DataFrame:
    """Each billing line with the client's balance before and after it.

    A client has at most one line a day, so its running sum stays small however
    many receipts it has.
    """
    change = F.col("debit") - F.col("credit")
    upto = Window.partitionBy("client_code").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    closing = F.sum(change).over(upto)
    return billing.select(
        "client_code",
        "date",
        (closing - change).alias("opening_balance"),
        "debit",
        "credit",
        closing.alias("closing_balance"),
    )


def client_account_statement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Statement of account of every client over the current feeds."""
    return account_statement(summary(spark, tables_dir))


def late_rows(clean: DataFrame, days: int) -> DataFrame:
    """Per business month, ledger receipts and those whose billed row landed over ``days`` late.

    The row that won the merge counts, so a late correction makes its receipt late.
    """
    w = F.coalesce(F.col("f2"), F.col("f1"))
    ledger = receipt_candidates(clean).select(
        w.day.alias("date"), w.received_at.alias("received_at"), w.client_type.alias("client_type"), w.amount.alias("amount")
    )
    late = F.coalesce(F.datediff(F.col("received_at").cast("date"), "date") > days, F.lit(False))

    def late_total(side: str):
        total = F.sum(F.when(late & (F.col("client_type") == side), F.col("amount")))
        return F.coalesce(total, F.lit(0)).cast("decimal(38,6)")

    return ledger.groupBy(F.trunc("date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count_if(late).alias("late_receipts"),
        late_total("C").alias("late_debit"),
        late_total("V").alias("late_credit"),
    )


def late_row_impact(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """How much billing arrives over ``days`` after its business date, to size how long reports stay open."""
    return late_rows(clean_feeds(spark, tables_dir), days)


def same_shipment_receipts(ledger: DataFrame) -> DataFrame:
    """Receipts that bill money and share date, client, side and amount with another receipt.

    Groups are counted before they meet the ledger again, so a large group is
    never gathered in one task.
    """
    billed = ledger.where(F.col("client_type").isin("C", "V") & (F.col("amount") != 0))
    repeated = billed.groupBy(*SAME_SHIPMENT).agg(F.count(F.lit(1)).alias("same_receipts")).where("same_receipts > 1")
    return billed.join(repeated, list(SAME_SHIPMENT)).select("stt", *SAME_SHIPMENT, "same_receipts")


def possible_double_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts that may bill one shipment twice under different ids."""
    return same_shipment_receipts(priority_merge(spark, tables_dir))

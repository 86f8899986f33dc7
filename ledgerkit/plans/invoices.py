"""Invoice clients month by month, and find amounts to look at before they are billed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerkit.functions.cleaning import truncate_total
from ledgerkit.operators.summary import CREDIT_SIDE, DEBIT_SIDE
from ledgerkit.plans.current import priority_merge
from ledgerkit.plans.inputs import clean_feeds
from ledgerkit.plans.tracing import receipt_timeline

SIDES = {"debit": DEBIT_SIDE, "credit": CREDIT_SIDE}
ACCOUNT = ("client_code", "client_type")


def invoice_months(timeline: DataFrame, days: int) -> DataFrame:
    """Each client's invoices: the month as known at its close, and what changed in earlier months.

    A month closes ``days`` days after its end, at midnight.  Every change of a receipt's billed
    values adds an amount to the first invoice that can know of it and takes it off a later one, so
    the work grows with the changes, not with receipts times months.  Days are truncated toward
    zero as in the billing summary.
    """

    def invoice(moment: str) -> Column:
        closing = F.trunc(F.date_sub(F.col(moment).cast("date"), days), "month")
        return F.greatest(closing, F.trunc("date", "month"))

    billed = F.struct(invoice("valid_from").alias("month"), F.col("amount").alias("change"))
    undone = F.struct(invoice("valid_to").alias("month"), (-F.col("amount")).alias("change"))
    changes = (
        timeline.where(F.col("client_type").isin(*SIDES.values()))
        .select("client_code", "date", "client_type", "valid_to", F.inline(F.array(billed, F.when(F.col("valid_to").isNotNull(), undone))))
        .where(F.col("month").isNotNull())
    )
    by_day = changes.groupBy("client_code", "date", "month").agg(
        *(F.sum(F.when(F.col("client_type") == side, F.col("change"))).alias(name) for name, side in SIDES.items())
    )
    invoices = Window.partitionBy("client_code", "date").orderBy("month")
    known = by_day.withColumns({name: F.sum(name).over(invoices) for name in SIDES})
    known = known.withColumns({name: truncate_total(F.col(name), "date", "client_code") for name in SIDES})
    news = known.withColumns({name: F.col(name) - F.lag(name, 1, 0).over(invoices) for name in SIDES})
    own = F.col("month") == F.trunc("date", "month")

    def total(name: str, which: Column) -> Column:
        return F.coalesce(F.sum(F.when(which, F.col(name))), F.lit(0)).cast("bigint")

    columns = {name: total(name, own) for name in SIDES} | {f"adjusted_{name}": total(name, ~own) for name in SIDES}
    lines = news.groupBy("client_code", "month").agg(*(c.alias(name) for name, c in columns.items()))
    return lines.where(" or ".join(f"{name} != 0" for name in columns))


def monthly_invoices(spark: SparkSession, tables_dir: str, days: int = 7) -> DataFrame:
    """Invoices of every client over the current feeds; months close ``days`` days after their end."""
    return invoice_months(receipt_timeline(clean_feeds(spark, tables_dir)), days)


def _middle(counts: DataFrame, group: tuple[str, ...], value: str, rank: Column) -> DataFrame:
    """Per group, the ``value`` that holds row number ``rank``, and how many rows come ``before`` it."""
    upto = F.sum("n").over(Window.partitionBy(*group).orderBy(value))
    total = F.sum("n").over(Window.partitionBy(*group))
    placed = counts.withColumns({"before": upto - F.col("n"), "total": total})
    return placed.where((F.col("before") < rank) & (rank <= F.col("before") + F.col("n")))


def typical_amounts(billed: DataFrame) -> DataFrame:
    """The exact median amount per client and side, the lower one of two middle amounts.

    Amounts must be above 0.  They are first counted by length and leading digits, which is a
    bounded number of rows for any client; only amounts that share those of the median are then
    counted one by one.
    """
    digits = F.ltrim(F.replace(F.col("amount").cast("string"), F.lit("."), F.lit("")), F.lit("0"))
    binned = billed.select(*ACCOUNT, "amount", F.struct(F.length(digits).alias("length"), F.substring(digits, 1, 4).alias("lead")).alias("bin"))
    half = F.floor((F.col("total") + 1) / 2)
    bins = _middle(binned.groupBy(*ACCOUNT, "bin").agg(F.count(F.lit(1)).alias("n")), ACCOUNT, "bin", half)
    near = binned.join(bins.select(*ACCOUNT, "bin", (half - F.col("before")).alias("rank")), [*ACCOUNT, "bin"])
    amounts = near.groupBy(*ACCOUNT, "rank", "amount").agg(F.count(F.lit(1)).alias("n"))
    return _middle(amounts, ACCOUNT, "amount", F.col("rank")).select(*ACCOUNT, F.col("amount").alias("typical_amount"))


def far_from_typical(ledger: DataFrame, factor: int) -> DataFrame:
    """Receipts whose amount is ``factor`` times the client's median for that side or more, or that part of it or less."""
    billed = ledger.where(F.col("client_type").isin(*SIDES.values()) & (F.col("amount") > 0))
    amount, typical = F.col("amount"), F.col("typical_amount")
    far = (amount >= factor * typical) | (factor * amount <= typical)
    return billed.join(typical_amounts(billed), list(ACCOUNT)).where(far).select(*ledger.columns, "typical_amount")


def unusual_receipt_amounts(spark: SparkSession, tables_dir: str, factor: int = 10) -> DataFrame:
    """Receipts to look at before they are billed, such as those with one digit too many."""
    return far_from_typical(priority_merge(spark, tables_dir), factor)

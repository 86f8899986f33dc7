"""Jobs over the staging history, read-only.

The current feeds enter these jobs as *pending* rows: the rows the next run
would stage under the next ``load_id`` (see
:func:`ledgerkit.operators.staging.pending_rows`).  That lets a report show
what the next run will bill without writing anything.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerkit.operators.merging import VALUE_FIELDS, staged_ledger, staged_rank
from ledgerkit.operators.staging import next_load_id, pending_rows
from ledgerkit.plans.inputs import clean_feeds, staged_history, staging


def staged_with_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged history plus the current feeds as the next load, with a ``pending`` flag."""
    load = next_load_id(staging(spark, tables_dir, 1), staging(spark, tables_dir, 2))
    history = staged_history(spark, tables_dir).withColumn("pending", F.lit(False))
    pending = pending_rows(clean_feeds(spark, tables_dir), load).withColumn("pending", F.lit(True))
    return history.unionByName(pending)


def _ledger_fields(w: str) -> list:
    return [F.col(f"{w}.date").alias("date")] + [F.col(f"{w}.{c}").alias(c) for c in VALUE_FIELDS]


def rerun_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger the next run will build: history and current feeds together."""
    return staged_ledger(staged_with_pending(spark, tables_dir))


FIGURES = ("stt_count", "debit", "credit")


def _changed() -> Column:
    """True where any old figure differs from its new one, or only one side is there."""
    return reduce(or_, (~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}")) for c in FIGURES))


def lines_before_and_after(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per date and client, the billing line before (``old_*``) and after (``new_*``) the next run.

    One aggregation per receipt yields its winner over the history and over
    history plus pending rows; both winners, tagged, feed one aggregation per
    (date, client) that computes the old and the new line side by side, so
    the inputs are scanned once and no join is needed.
    """
    rows = staged_with_pending(spark, tables_dir)
    cand = rows.groupBy("stt").agg(
        F.max(F.when(~F.col("pending"), staged_rank())).alias("before"),
        F.max(staged_rank()).alias("after"),
    )
    tagged = cand.select(
        F.inline(
            F.array(
                F.struct(F.lit(True).alias("old"), F.col("before").alias("w")),
                F.struct(F.lit(False).alias("old"), F.col("after").alias("w")),
            )
        )
    ).where(F.col("w").isNotNull())
    side = F.col("w.client_type")
    amount = F.col("w.amount")

    def figures(old: bool, prefix: str) -> list:
        mine = F.col("old") == F.lit(old)
        return [
            F.count_if(mine).alias(f"{prefix}_n"),
            F.sum(F.when(mine & (side == "C"), amount)).alias(f"{prefix}_c"),
            F.sum(F.when(mine & (side == "V"), amount)).alias(f"{prefix}_v"),
        ]

    g = tagged.groupBy(
        F.col("w.date").alias("date"), F.col("w.client_code").alias("client_code")
    ).agg(*figures(True, "o"), *figures(False, "n"))

    def line(prefix: str, out: str) -> list:
        present = F.col(f"{prefix}_n") > 0
        zero = F.lit(0).cast("bigint")
        return [
            F.when(present, F.col(f"{prefix}_n")).alias(f"{out}_stt_count"),
            F.when(present, F.coalesce(F.col(f"{prefix}_c").cast("bigint"), zero)).alias(f"{out}_debit"),
            F.when(present, F.coalesce(F.col(f"{prefix}_v").cast("bigint"), zero)).alias(f"{out}_credit"),
        ]

    return g.select("date", "client_code", *line("o", "old"), *line("n", "new"))


def client_summary_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clients and months whose billed totals the next run changes, with the totals before and after."""
    sides = [f"{side}_{c}" for c in FIGURES for side in ("old", "new")]
    months = (
        lines_before_and_after(spark, tables_dir)
        .groupBy("client_code", F.trunc("date", "month").alias("month"))
        .agg(*(F.sum(c).cast("bigint").alias(c) for c in sides))
    )
    return months.where(_changed())


def summary_change_by_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing lines the next run adds, removes or changes versus the summary before it."""
    status = (
        F.when(F.col("old_stt_count").isNull(), "added")
        .when(F.col("new_stt_count").isNull(), "removed")
        .otherwise("changed")
    )
    return lines_before_and_after(spark, tables_dir).where(_changed()).select(
        "date",
        "client_code",
        status.alias("status"),
        "old_stt_count",
        "new_stt_count",
        "old_debit",
        "new_debit",
        "old_credit",
        "new_credit",
    )


def orphaned_staged_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts billed only because earlier runs staged them; no current file carries them."""
    rows = staged_with_pending(spark, tables_dir)
    per = rows.groupBy("stt").agg(
        F.max(staged_rank()).alias("w"),
        F.max("load_id").alias("last_load_id"),
        F.max("pending").alias("current"),
    )
    return per.where(~F.col("current")).select("stt", *_ledger_fields("w"), "last_load_id")


def stale_override_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts where an old staged correction still overrides a newer primary-feed row."""
    rows = staged_with_pending(spark, tables_dir)
    f1 = F.col("feed") == 1
    f1_rank = F.struct("date", "load_id", "seq", "pos", "amount")
    per = rows.groupBy("stt").agg(
        F.max(staged_rank()).alias("w"),
        F.max(F.when(f1, f1_rank)).alias("f1"),
        F.max(F.when(f1, F.col("load_id"))).alias("f1_max_load"),
    )
    return per.where(
        (F.col("w.feed") == 2) & (F.col("w.load_id") < F.col("f1_max_load"))
    ).select(
        "stt",
        F.col("w.load_id").alias("f2_load_id"),
        F.col("w.date").alias("f2_date"),
        F.col("w.amount").alias("f2_amount"),
        F.col("f1.load_id").alias("f1_load_id"),
        F.col("f1.date").alias("f1_date"),
        F.col("f1.amount").alias("f1_amount"),
    )


def bills_after_each_load(staged: DataFrame) -> DataFrame:
    """The summary each run reported after its load, replayed from staged rows.

    Instead of rebuilding a ledger per load, it tracks when each receipt's
    winner changes: the best row per (receipt, load) is reduced first, a
    running max over a receipt's loads (at most one row per load) gives the
    winner after each load, and every change becomes a +1 for the new group
    and a -1 for the old one.  Running sums of those deltas per group give
    each load's summary line, so the work grows with the changes and the
    output, not with receipts times loads.
    """
    loads = staged.select("load_id").distinct()
    last_load = staged.agg(F.max("load_id")).scalar()

    per_load = staged.groupBy("stt", "load_id").agg(F.max(staged_rank()).alias("best"))
    by_stt = Window.partitionBy("stt").orderBy("load_id")
    running = per_load.select(
        "stt",
        "load_id",
        F.max("best").over(by_stt.rowsBetween(Window.unboundedPreceding, 0)).alias("win"),
    )
    changes = running.select(
        "load_id", "win", F.lag("win").over(by_stt).alias("prev")
    ).where(F.col("prev").isNull() | (F.col("prev") != F.col("win")))

    # Each change is one row for the group it enters and one for the group it leaves.
    moves = changes.select(
        "load_id",
        F.inline(F.array(*(F.struct(F.lit(sign).alias("n"), F.col(w).alias("w")) for sign, w in ((1, "win"), (-1, "prev"))))),
    ).where(F.col("w").isNotNull())
    amount = F.when(F.col("n") > 0, F.col("w.amount")).otherwise(-F.col("w.amount"))
    deltas = moves.groupBy(
        "load_id", F.col("w.date").alias("date"), F.col("w.client_code").alias("client_code")
    ).agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("w.client_type") == "C", amount)).alias("c"),
        F.sum(F.when(F.col("w.client_type") == "V", amount)).alias("v"),
    )
    by_group = Window.partitionBy("date", "client_code").orderBy("load_id")
    upto = by_group.rowsBetween(Window.unboundedPreceding, 0)
    levels = deltas.select(
        "load_id",
        "date",
        "client_code",
        F.sum("n").over(upto).alias("stt_count"),
        F.sum("c").over(upto).alias("c"),
        F.sum("v").over(upto).alias("v"),
        F.coalesce(F.lead("load_id").over(by_group) - 1, last_load).alias("until"),
    )
    spread = levels.where(F.col("stt_count") > 0).select(
        F.explode(F.sequence("load_id", "until")).alias("load_id"),
        "date",
        "client_code",
        F.col("stt_count").cast("bigint").alias("stt_count"),
        F.coalesce(F.col("c").cast("bigint"), F.lit(0).cast("bigint")).alias("debit"),
        F.coalesce(F.col("v").cast("bigint"), F.lit(0).cast("bigint")).alias("credit"),
    )
    return spread.join(loads, "load_id", "left_semi")


def billing_as_of_each_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The summary each earlier run reported after its load."""
    return bills_after_each_load(staged_history(spark, tables_dir))


def run_counts(staged: DataFrame) -> DataFrame:
    """Per load, the rows it staged from each feed, and the ledger's and summary's rows after it."""
    rows = staged.groupBy("load_id").agg(F.count_if(F.col("feed") == 1).alias("stt1_rows"), F.count_if(F.col("feed") == 2).alias("stt2_rows"))
    bills = bills_after_each_load(staged).groupBy("load_id").agg(F.sum("stt_count").alias("merged_rows"), F.count("*").alias("summary_rows"))
    return rows.join(bills, "load_id")


def receipt_version_history(
    spark: SparkSession, tables_dir: str, bucket_rows: int = 1 << 20
) -> DataFrame:
    """Every staged row with its rank among its receipt's versions and the version count.

    Rank 1 is the version the staged ledger keeps (feed 2 first, then latest
    date, greater load, greater seq).  Ranks are computed without gathering a
    receipt's rows in one task: rows are counted per sub-group (receipt, feed,
    date, load, ``seq`` bucket of at most ``bucket_rows`` rows), running counts
    over a receipt's sub-groups give each sub-group's offset, and a window over
    one sub-group adds the position inside it.
    """
    staged = staged_history(spark, tables_dir).drop("pos")
    sub = ["stt", "feed", "date", "load_id", "bucket"]
    rows = staged.withColumn("bucket", F.floor(F.col("seq") / F.lit(bucket_rows)))
    counts = rows.groupBy(*sub).agg(F.count(F.lit(1)).alias("n"))
    order = [F.desc(c) for c in ("feed", "date", "load_id", "bucket")]
    by_stt = Window.partitionBy("stt").orderBy(*order)
    offsets = counts.select(
        *sub,
        F.coalesce(
            F.sum("n").over(by_stt.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ).alias("offset"),
        F.sum("n").over(Window.partitionBy("stt")).alias("versions"),
    )
    inside = Window.partitionBy(*sub).orderBy(F.desc("seq"))
    return rows.join(offsets, sub).select(
        "stt",
        "feed",
        "load_id",
        "seq",
        "date",
        "client_code",
        "client_type",
        "amount",
        (F.col("offset") + F.row_number().over(inside)).cast("int").alias("rank"),
        F.col("versions").cast("bigint").alias("versions"),
    )


def staging_duplicate_loads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per staging load, and how many repeat a row staged by an earlier load."""
    key = ["feed", "stt", "date", "client_code", "client_type", "amount"]
    per = staged_history(spark, tables_dir).groupBy(*key, "load_id").agg(
        F.count(F.lit(1)).alias("n")
    )
    first = per.withColumn("first_load", F.min("load_id").over(Window.partitionBy(*key)))
    return first.groupBy("feed", "load_id").agg(
        F.sum("n").cast("bigint").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("load_id") > F.col("first_load"), F.col("n"))), F.lit(0))
        .cast("bigint")
        .alias("repeated_rows"),
    )

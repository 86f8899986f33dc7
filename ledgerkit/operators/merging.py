"""Resolve receipts to one ledger row each.

Every "keep the best row per receipt" step is written as a grouped ``max`` over
a struct whose leading fields are the ranking key.  Spark aggregates that
partially on the map side before the shuffle, so a receipt id carried by a huge
number of rows is reduced per task before it reaches one reducer; a
``row_number`` window would instead pull all of that key's rows into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.cleaning import calendar_day

LEDGER_COLUMNS = ("stt", "date", "client_code", "client_type", "amount")
VALUE_FIELDS = ("client_code", "client_type", "amount")


def _day_then_file_order() -> Column:
    """Ranking within one feed: latest calendar day, then later row in file order."""
    return F.struct(
        calendar_day(F.col("date")).alias("day"),
        F.col("received_at"),
        F.col("src_file"),
        F.col("line_no"),
        *[F.col(c) for c in VALUE_FIELDS],
    )


def _recency_order() -> Column:
    """Ranking across feeds: latest timestamp, then feed 2, then later row."""
    return F.struct(
        F.col("date").alias("ts"),
        F.col("feed"),
        F.col("received_at"),
        F.col("src_file"),
        F.col("line_no"),
        *[F.col(c) for c in VALUE_FIELDS],
    )


def latest_per_key(clean: DataFrame) -> DataFrame:
    """One row per feed and receipt: the latest calendar day, ties to the later row.

    Output: ``feed, stt, date`` (the winner's calendar day), ``client_code,
    client_type, amount``.
    """
    best = clean.groupBy("feed", "stt").agg(F.max(_day_then_file_order()).alias("w"))
    return best.select(
        "feed",
        "stt",
        F.col("w.day").alias("date"),
        *[F.col(f"w.{c}").alias(c) for c in VALUE_FIELDS],
    )


def receipt_candidates(clean: DataFrame, **more: Column) -> DataFrame:
    """Per receipt, the rows each merge policy can pick, from one aggregation.

    Columns: ``stt``; ``f1`` and ``f2``, the latest row of feed 1 and of
    feed 2 (null when that feed has no cleaned row); ``recent``, the recency
    winner across both feeds.  Each is a struct holding ``day`` or ``ts`` and
    the row's values.  Unused candidates are pruned by the optimizer.  ``more`` names
    further aggregates to compute per receipt.
    """
    order = _day_then_file_order()
    return clean.groupBy("stt").agg(
        F.max(F.when(F.col("feed") == 1, order)).alias("f1"),
        F.max(F.when(F.col("feed") == 2, order)).alias("f2"),
        F.max(_recency_order()).alias("recent"),
        *[c.alias(name) for name, c in more.items()],
    )


def priority_ledger(candidates: DataFrame, *more: str) -> DataFrame:
    """Ledger rows from candidates: feed 2 overrides feed 1 whatever the dates.

    Columns named in ``more`` are kept.
    """
    w = F.coalesce(F.col("f2"), F.col("f1"))
    return candidates.select(
        "stt", w.day.alias("date"), *[w[c].alias(c) for c in VALUE_FIELDS], *more
    )


def recency_ledger(candidates: DataFrame) -> DataFrame:
    """Ledger rows from candidates: the latest-dated row wins, time of day kept."""
    return candidates.select(
        "stt",
        F.col("recent.ts").alias("date"),
        *[F.col(f"recent.{c}").alias(c) for c in VALUE_FIELDS],
        F.col("recent.feed").alias("feed"),
    )


def merge_by_priority(clean: DataFrame) -> DataFrame:
    """One row per receipt, the correction feed overriding the primary feed.

    Within the chosen feed the latest calendar day wins, then the later row in
    file order.  The winner replaces the whole row, so date, client and side
    may change.  An incomplete correction was dropped by cleaning and never
    overrides.
    """
    return priority_ledger(receipt_candidates(clean))


def merge_by_recency(clean: DataFrame) -> DataFrame:
    """One row per receipt: the latest timestamp wins, then feed 2, then the later row."""
    return recency_ledger(receipt_candidates(clean))


def keyed_upsert(base: DataFrame, updates: DataFrame, key: str = "stt") -> DataFrame:
    """Replace whole rows of known keys and insert new keys.

    ``base`` and ``updates`` share a schema and are unique on ``key``.  Written
    as a union and a grouped max on an update flag: one shuffle on the key,
    partially aggregated, instead of an anti-join plus a union.
    """
    cols = [c for c in base.columns if c != key]
    tagged = base.select(key, F.struct(F.lit(0).alias("_u"), *cols).alias("r")).unionByName(
        updates.select(key, F.struct(F.lit(1).alias("_u"), *cols).alias("r"))
    )
    best = tagged.groupBy(key).agg(F.max("r").alias("r"))
    return best.select(key, *[F.col(f"r.{c}").alias(c) for c in cols])


def staged_rank() -> Column:
    """Staged-ledger ranking: feed 2 first, then latest date, greater load, greater seq.

    ``pos`` breaks ties among rows of a load that has no ``seq`` yet (rows about
    to be staged), in file order.
    """
    return F.struct(
        F.col("feed"),
        F.col("date"),
        F.col("load_id"),
        F.col("seq"),
        F.col("pos"),
        *[F.col(c) for c in VALUE_FIELDS],
    )


def staged_winners(staged: DataFrame) -> DataFrame:
    """The best staged row of each receipt, with the ``feed``, ``load_id`` and ``seq`` it won by.

    ``staged`` has ``feed, stt, date, client_code, client_type, amount,
    load_id, seq, pos`` (see :func:`ledgerkit.operators.staging.staged_rows`).
    Winners of some loads can stand for all their rows when later loads join them.
    The aggregation sorts its rows; hashes are quicker to compare than ids that start alike.
    """
    best = staged.groupBy(F.xxhash64("stt").alias("hash"), "stt").agg(F.max(staged_rank()).alias("w"))
    return best.select("stt", *[F.col(f"w.{c}").alias(c) for c in ("date", *VALUE_FIELDS, "feed", "load_id", "seq")])


def staged_ledger(staged: DataFrame) -> DataFrame:
    """The ledger over staged rows of both feeds, one row per receipt."""
    return staged_winners(staged).select(*LEDGER_COLUMNS)

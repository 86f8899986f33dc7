"""Clean conformed feed rows, or route them to quarantine with a reason.

Cleaning never shuffles: every step is a per-row expression, so a feed is
cleaned in the same stage that scans it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.functions.cleaning import (
    amount_parses,
    is_missing,
    normalize_side,
    parse_amount,
    parse_date,
    strip_ws,
)

CLEAN_COLUMNS = (
    "feed",
    "stt",
    "date",
    "client_code",
    "client_type",
    "amount",
    "src_file",
    "line_no",
    "received_at",
)
QUARANTINE_COLUMNS = (
    "feed",
    "src_file",
    "line_no",
    "stt",
    "date",
    "client_code",
    "client_type",
    "amount",
    "reason",
)
# Drop reasons, in the order they are tested; the first that applies is kept.
DROP_REASONS = (
    "missing_stt",
    "missing_date",
    "missing_client_code",
    "missing_client_type",
    "missing_amount",
    "invalid_date",
)


def classify(raw: DataFrame) -> DataFrame:
    """Attach the cleaning outcome to every conformed raw row.

    Keeps the raw text columns and adds ``reason`` (null when the row is kept),
    ``amount_zeroed`` (kept, but the amount text did not parse) and the cleaned
    values ``c_stt``, ``c_date``, ``c_client_code``, ``c_client_type`` and
    ``c_amount``.
    """
    c_date = parse_date(F.col("date"))
    reason = (
        F.when(is_missing(F.col("stt")), "missing_stt")
        .when(is_missing(F.col("date")), "missing_date")
        .when(is_missing(F.col("client_code")), "missing_client_code")
        .when(is_missing(F.col("client_type")), "missing_client_type")
        .when(is_missing(F.col("amount")), "missing_amount")
        .when(c_date.isNull(), "invalid_date")
    )
    return raw.select(
        "*",
        reason.alias("reason"),
        (~amount_parses(F.col("amount"))).alias("amount_zeroed"),
        strip_ws(F.col("stt")).alias("c_stt"),
        c_date.alias("c_date"),
        strip_ws(F.col("client_code")).alias("c_client_code"),
        normalize_side(F.col("client_type")).alias("c_client_type"),
        parse_amount(F.col("amount")).alias("c_amount"),
    )


def kept_rows(classified: DataFrame) -> DataFrame:
    """The cleaned rows of a classified feed, in the cleaned feed schema."""
    return classified.where(F.col("reason").isNull()).select(
        "feed",
        F.col("c_stt").alias("stt"),
        F.col("c_date").alias("date"),
        F.col("c_client_code").alias("client_code"),
        F.col("c_client_type").alias("client_type"),
        F.col("c_amount").alias("amount"),
        "src_file",
        "line_no",
        "received_at",
    )


def dropped_rows(classified: DataFrame) -> DataFrame:
    """The rows cleaning drops, raw values unchanged, with the first reason."""
    return classified.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def clean_feed(raw: DataFrame) -> DataFrame:
    """Drop incomplete or undated rows and normalise ids, dates, amounts and sides.

    A row is dropped when a receipt column is null or exactly an NA token, or
    when its date text is no real calendar date.  Ids and client codes are
    trimmed of Unicode white space with case kept; the side is trimmed and
    upper-cased; amounts that do not parse become 0.  Repeated rows stay.
    """
    return kept_rows(classify(raw))


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows that :func:`clean_feed` drops, with the first reason that applies."""
    return dropped_rows(classify(raw))


def amount_coercions(raw: DataFrame) -> DataFrame:
    """Kept rows whose amount text did not parse and was billed as zero."""
    return (
        classify(raw)
        .where(F.col("reason").isNull() & F.col("amount_zeroed"))
        .select("feed", "src_file", "line_no", "stt", F.col("amount").alias("raw_amount"))
    )


def outcome(classified: DataFrame):
    """Cleaning outcome per row: the drop reason, ``amount_zeroed`` or ``kept``."""
    return F.coalesce(
        F.col("reason"), F.when(F.col("amount_zeroed"), "amount_zeroed"), F.lit("kept")
    )

"""ledgerkit: reconcile shipment-receipt feeds into billing summaries on Spark.

Two delivery feeds describe receipts: a primary feed and a correction feed
whose rows override the primary feed's rows for the same receipt id.  The
library cleans raw feed rows, resolves each receipt to one ledger row (by feed
priority or by recency), and reports the receipt count, debit and credit per
business date and client.  It runs either as a stateless job over the current
feeds or over staging tables that accumulate every run's cleaned rows.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions, so the same code runs in local mode and on a cluster.
"""

from ledgerkit.functions.cleaning import (
    NA_TOKENS,
    WHITESPACE,
    is_missing,
    normalize_side,
    parse_amount,
    parse_date,
    strip_ws,
)

__all__ = [
    "NA_TOKENS",
    "WHITESPACE",
    "is_missing",
    "normalize_side",
    "parse_amount",
    "parse_date",
    "strip_ws",
]

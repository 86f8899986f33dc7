"""Scalar column expressions that turn raw feed text into typed values.

All functions take and return :class:`pyspark.sql.Column` objects and use only
built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field values that count as missing, matched exactly and before trimming.
# This is the default NA list of the pandas CSV reader, which the feeds'
# producers rely on.
NA_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character that Python's str.strip() removes (Unicode White_Space plus
# the four information separators U+001C..U+001F).  Spark's trim() only removes
# the ASCII space, so ids padded with tabs or U+3000 need this explicit set.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Accepted date shapes, tried in order on the trimmed text.
ISO_DATE = r"^(\d{4})-(\d{2})-(\d{2})([ T](\d{2}):(\d{2})(:(\d{2})(\.\d{1,6})?)?)?$"
US_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})$"
SLASH_DATE = r"^(\d{4})/(\d{1,2})/(\d{1,2})$"

# A plain or exponent-notation decimal number.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
# What nearly all values look like; these need no trimming and no further tests.  ``\z`` is the very
# end, whereas ``$`` also matches before a last line break.
PLAIN_TEXT = r"^[!-~](.*[!-~])?\z"
PLAIN_DATE = r"^\d{4}-\d{2}-\d{2}\z"
# No exponent and no leading zero.
PLAIN_DECIMAL = r"^[+-]?[1-9]\d*\.?\d*\z"

AMOUNT_TYPE = "decimal(28,6)"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing Unicode white space; case is kept."""
    return F.when(c.rlike(PLAIN_TEXT), c).otherwise(F.btrim(c, F.lit(WHITESPACE)))


def is_missing(c: Column) -> Column:
    """True when the raw value is null or exactly one of :data:`NA_TOKENS`."""
    return c.isNull() | c.isin(*NA_TOKENS)


def parse_date(raw: Column) -> Column:
    """Parse raw date text to ``TIMESTAMP_NTZ``; null when it is no real date.

    Accepts ``yyyy-MM-dd`` optionally followed by a time after a space or
    ``T``, then ``M/d/yyyy``, then ``yyyy/M/d``.  The time of day is kept.
    Impossible dates such as ``2026-02-30`` give null.
    """
    s = F.btrim(raw, F.lit(WHITESPACE))

    def ymd(y: int, m: int, d: int, pattern: str) -> Column:
        return F.try_make_timestamp_ntz(
            F.regexp_extract(s, pattern, y).cast("int"),
            F.regexp_extract(s, pattern, m).cast("int"),
            F.regexp_extract(s, pattern, d).cast("int"),
            F.lit(0),
            F.lit(0),
            F.lit(0),
        )

    iso = F.replace(s, F.lit("T"), F.lit(" ")).try_cast("timestamp_ntz")
    return (
        F.when(raw.rlike(PLAIN_DATE), raw.try_cast("date").cast("timestamp_ntz"))
        .when(s.rlike(ISO_DATE), iso)
        .when(s.rlike(US_DATE), ymd(3, 1, 2, US_DATE))
        .when(s.rlike(SLASH_DATE), ymd(1, 2, 3, SLASH_DATE))
    )


def _decimal(raw: Column) -> Column:
    """The amount, or null when the text is no decimal below 1e22 in magnitude.

    Zeros with an exponent and exponents of four digits or more are settled from
    the text: casts overflow on them.
    """
    s = F.btrim(raw, F.lit(WHITESPACE))
    zero = s.rlike(r"^[+-]?[0.]+([eE].*)?$") | s.rlike(r"[eE]-0*[1-9][0-9]{3,}$")
    huge = s.rlike(r"[eE][+]?0*[1-9][0-9]{3,}$")
    settled = F.when(zero, F.lit("0")).when(~huge, s)
    return F.when(raw.rlike(PLAIN_DECIMAL), raw).when(s.rlike(DECIMAL_TEXT), settled).try_cast(AMOUNT_TYPE)


def amount_parses(raw: Column) -> Column:
    """True when the amount text is a decimal number below 1e22 in magnitude."""
    return _decimal(raw).isNotNull()


def parse_amount(raw: Column) -> Column:
    """Parse amount text to ``DECIMAL(28,6)``, rounding to 6 places.

    Anything that is not a plain or exponent-notation decimal, and magnitudes
    of 1e22 or more, give 0: the row is kept and bills nothing.
    """
    return F.coalesce(_decimal(raw), F.lit(0).cast(AMOUNT_TYPE))


def normalize_side(raw: Column) -> Column:
    """Upper-case and trim the side code (``C`` debit, ``V`` credit)."""
    return strip_ws(F.upper(raw))


def calendar_day(ts: Column) -> Column:
    """The calendar day of a timestamp, discarding the time of day."""
    return ts.cast("date")


def truncate_total(total: Column, *group: str) -> Column:
    """Truncate a decimal total toward zero to a whole number; 0 when absent.

    A total too large for ``BIGINT`` is an error that gives the values of ``group``.
    """
    whole = total.try_cast("bigint")
    error = F.raise_error(F.concat_ws(" ", F.lit("total too large for a bigint:"), total.cast("string"), *(F.col(c).cast("string") for c in group)))
    checked = F.when(total.isNotNull() & whole.isNull(), error.cast("bigint")).otherwise(whole)
    return F.coalesce(checked, F.lit(0).cast("bigint"))

"""Column expressions that parse raw CSV text lines.

Fields are split on commas from left to right; a field enclosed in double
quotes may hold commas and loses the quotes and a doubled quote inside stands for one quote character.
Everything is a built-in expression, so parsing runs inside generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerkit.functions.cleaning import strip_ws

# One field with the comma before it: either a whole quoted field, or all up to the next comma.
# Possessive quantifiers never go back, so a line takes time in proportion to its length.
FIELD = r',(?:"[^"]*+(?:""[^"]*+)*+"(?=,|$)|[^,]*+)'
QUOTED_FIELD = r'(?s)^"(.*)"$'


def unquote(field: Column) -> Column:
    """Remove enclosing double quotes and undouble inner quotes."""
    inner = F.regexp_replace(F.regexp_extract(field, QUOTED_FIELD, 1), '""', '"')
    return F.when(field.rlike(QUOTED_FIELD), inner).otherwise(field)


def split_fields(line: Column) -> Column:
    """The line's fields as an array of strings, quotes resolved; empty fields are null."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(0))
    return F.transform(raw, lambda f: F.when(f != ",", unquote(F.substring(f, F.lit(2), F.length(f)))))


def header_names(line: Column) -> Column:
    """Normalised header names: BOM dropped, trimmed, lower-cased, spaces to ``_``."""
    no_bom = F.regexp_replace(line, "^\ufeff", "")
    return F.transform(
        split_fields(no_bom),
        lambda f: F.replace(F.lower(strip_ws(F.coalesce(f, F.lit("")))), F.lit(" "), F.lit("_")),
    )

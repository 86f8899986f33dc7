"""Read delivered feeds and conform their columns.

A feed has five receipt columns (``stt`` or ``number``, ``date``,
``client_code``, ``client_type``, ``amount``) whose names may be padded,
capitalised or spelt with spaces, plus optional lineage columns saying which
file and line each row came from and when the file landed.
"""

from __future__ import annotations

import csv
import re
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

REQUIRED = ("stt", "date", "client_code", "client_type", "amount")
LINEAGE = ("src_file", "line_no", "received_at")
RAW_FEED_COLUMNS = ("feed", *REQUIRED, *LINEAGE)
GLOB_CHARACTER = re.compile(r"[\\{}\[\]*?]")


def normalize_name(name: str) -> str:
    """Header normalisation: drop a byte order mark, trim, lower-case, spaces to ``_``."""
    return name.lstrip("\ufeff").strip().lower().replace(" ", "_")


def resolve_columns(names: Iterable[str]) -> dict[str, str]:
    """Map each required and lineage name to the input column that provides it.

    Raises ``ValueError`` when two names collide once normalised and
    ``KeyError`` listing every missing required column.  ``number`` stands for
    ``stt`` only when no ``stt`` column exists.
    """
    names = list(names)
    normalized: dict[str, str] = {}
    collisions = []
    for name in names:
        key = normalize_name(name)
        if key in normalized:
            collisions.append((normalized[key], name))
        normalized[key] = name
    if collisions:
        pairs = ", ".join(f"{a!r} and {b!r}" for a, b in collisions)
        raise ValueError(f"column names collide once normalised: {pairs}")
    if "stt" not in normalized and "number" in normalized:
        normalized["stt"] = normalized["number"]
    missing = [c for c in REQUIRED if c not in normalized]
    if missing:
        raise KeyError(f"required columns are missing: {missing}")
    return {c: normalized[c] for c in (*REQUIRED, *LINEAGE) if c in normalized}


def conform_feed(df: DataFrame, feed: int) -> DataFrame:
    """Select the receipt columns as text, tagged with the feed number.

    Lineage columns pass through when present and are null otherwise.
    Other input columns are dropped.
    """
    mapping = resolve_columns(df.columns)
    cols: list[Column] = [F.lit(feed).cast("int").alias("feed")]
    cols += [F.col(f"`{mapping[c]}`").cast("string").alias(c) for c in REQUIRED]
    types = {"src_file": "string", "line_no": "bigint", "received_at": "timestamp_ntz"}
    for c in LINEAGE:
        src = F.col(f"`{mapping[c]}`") if c in mapping else F.lit(None)
        cols.append(src.cast(types[c]).alias(c))
    return df.select(*cols)


def read_feed_table(spark: SparkSession, path: str, feed: int) -> DataFrame:
    """Read a feed stored as Parquet (one row per delivered data line)."""
    return conform_feed(spark.read.parquet(path), feed)


def plain_path(path: Column) -> Column:
    """A file path from Spark's metadata without its percent encoding."""
    return F.url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))


def _first_lines(spark: SparkSession, path: str) -> list[tuple[str, str, str | list[str]]]:
    """Each different header line of the CSV files in ``path``, one file with it, and where all of them are.

    Files are listed only if headers differ.
    """
    place = F.struct(F.col("_metadata.file_block_start"), F.monotonically_increasing_id())
    lines = spark.read.text(path).select("value", plain_path(F.col("_metadata.file_path")).alias("file"), place.alias("place"))
    first = lines.where("trim(value) != ''").groupBy("file").agg(F.min_by("value", "place").alias("header"))
    first = first.persist()
    try:
        if first.select("header").distinct().count() == 1:
            one = first.first()
            return [(one["header"], one["file"], path)]
        # The paths are handed to Spark's reader, which lists them in this process as well.
        groups = first.groupBy("header").agg(F.collect_list("file")).collect()
        return [(header, files[0], [GLOB_CHARACTER.sub(r"\\\g<0>", f) for f in files]) for header, files in groups]
    finally:
        first.unpersist()


def read_feed_csv(
    spark: SparkSession, path: str, feed: int, multi_line: bool = False
) -> DataFrame:
    """Read delivered CSV files of one feed, every column as text.

    Columns are matched by name in each file, so files of a folder may order
    them differently: Spark's CSV reader takes the files of each header
    together.  A file whose header lacks a column or names one twice raises an
    error at once, and a row with more values than its header when it is read;
    both name the file.  Missing fields at a row's end are null.

    Lineage comes from the file: ``src_file`` is its path, ``received_at`` its
    modification time, and ``line_no`` rises in file order.  Set
    ``multi_line`` for files with quoted line breaks; each file is then read
    by a single task.
    """
    feeds = [_same_header(spark, *group, feed, multi_line) for group in _first_lines(spark, path)]
    if not feeds:
        return conform_feed(spark.createDataFrame([], ", ".join(f"{c} string" for c in REQUIRED)), feed)
    return reduce(DataFrame.unionByName, feeds)


def _same_header(spark: SparkSession, header: str, example: str, paths: str | list[str], feed: int, multi_line: bool) -> DataFrame:
    """The rows of the CSV files in ``paths``, which all start with the line ``header``."""
    names = next(csv.reader([header]))
    try:
        mapping = resolve_columns(names)
    except (KeyError, ValueError) as e:
        raise type(e)(f"{example}: {e.args[0]}") from None
    schema = StructType([StructField(f"c{i}", StringType()) for i in range(len(names) + 1)])
    read = spark.read.schema(schema).options(header="true", escape='"', multiLine=multi_line).csv(paths)
    file = plain_path(F.col("_metadata.file_path"))
    # A value in the spare last column belongs to no name.
    too_long = F.raise_error(F.concat(F.lit("more fields than the header in "), file)).cast("string")
    value = lambda c: F.col(f"c{names.index(mapping[c])}")
    fields = {c: value(c) for c in REQUIRED}
    fields["stt"] = F.when(F.col(f"c{len(names)}").isNotNull(), too_long).otherwise(fields["stt"])
    # One task reads a split in order, and a split starts after at least as many bytes as any
    # earlier task has rows, so its start plus the row's number in the task rises in file order.
    row = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    lineage = {
        "src_file": file,
        "line_no": F.col("_metadata.file_block_start") + row,
        "received_at": F.col("_metadata.file_modification_time").cast("timestamp_ntz"),
    }
    return conform_feed(read.select(*(x.alias(c) for c, x in (fields | lineage).items())), feed)

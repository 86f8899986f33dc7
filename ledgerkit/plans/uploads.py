"""Manually uploaded CSV files, given as raw text lines.

Each uploaded file is validated as a whole before any of its rows load: its
header must name every required column exactly once after normalisation, and
no data line may have more fields than the header.  Accepted files' lines are
split into fields, matched to columns by header name and cleaned exactly like
the delivered feeds.  A rejected file contributes no rows at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.functions.csv_text import header_names, split_fields
from ledgerkit.operators.cleaning import classify, kept_rows
from ledgerkit.operators.merging import merge_by_priority
from ledgerkit.operators.summary import billing_summary
from ledgerkit.plans.inputs import read_table
from ledgerkit.session import new_work_dir
from ledgerkit.sources.feeds import REQUIRED
from ledgerkit.sources.sinks import export_report

INGEST_COLUMNS = (
    "feed",
    "stt",
    "date",
    "client_code",
    "client_type",
    "amount",
    "src_file",
    "line_no",
)


def file_headers(lines: DataFrame) -> DataFrame:
    """Per file: feed, header names, data line count and the widest data line.

    One aggregation over all lines (partial per task, so a huge file is
    reduced before the shuffle).
    """
    is_data = (F.col("line_no") > 1) & (F.col("line") != "")
    per_file = lines.groupBy("file_name").agg(
        F.max("feed").alias("feed"),
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("header"),
        F.count_if(is_data).alias("data_lines"),
        F.max(F.when(is_data, F.size(split_fields(F.col("line"))))).alias("max_fields"),
    )
    return per_file.withColumn("names", header_names(F.coalesce("header", F.lit(""))))


def validate_files(lines: DataFrame) -> DataFrame:
    """One row per file: ``accepted`` or ``rejected`` with the first failing reason.

    Reasons, in order: ``name_collision`` (two names equal once normalised),
    ``missing_columns`` (``missing`` lists them in required order; ``number``
    stands for ``stt`` when there is no ``stt``), ``too_many_fields`` (a
    non-empty data line has more fields than the header).
    """
    h = file_headers(lines)
    names = F.col("names")
    present = F.when(
        F.array_contains(names, "number") & ~F.array_contains(names, "stt"),
        F.array_union(names, F.array(F.lit("stt"))),
    ).otherwise(names)
    absent = F.filter(F.array(*[F.lit(c) for c in REQUIRED]), lambda c: ~F.array_contains(present, c))
    collision = F.size(F.array_distinct(names)) < F.size(names)
    too_wide = F.coalesce(F.col("max_fields") > F.size(names), F.lit(False))
    reason = (
        F.when(collision, "name_collision")
        .when(F.size(absent) > 0, "missing_columns")
        .when(too_wide, "too_many_fields")
    )
    return h.select(
        "file_name",
        F.col("feed").cast("int").alias("feed"),
        F.when(reason.isNull(), "accepted").otherwise("rejected").alias("status"),
        reason.alias("reason"),
        F.when(~collision & (F.size(absent) > 0), absent)
        .otherwise(F.array().cast("array<string>"))
        .alias("missing"),
        F.col("data_lines").cast("bigint").alias("data_lines"),
        "names",
    )


def ingest_lines(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Load the lines of accepted files; return ``(loaded rows, rejected files)``.

    The validation result is joined to the data lines by file name; only
    accepted files take part, so no line of a rejected file is loaded.
    """
    checked = validate_files(lines)
    accepted = checked.where(F.col("status") == "accepted").select("file_name", "names")
    data = lines.where((F.col("line_no") > 1) & (F.col("line") != "")).select(
        "file_name", "feed", "line_no", split_fields(F.col("line")).alias("fields")
    )
    joined = data.join(accepted, "file_name")

    def field(name: str):
        pos = F.array_position(F.col("names"), name)
        if name == "stt":
            pos = F.when(pos > 0, pos).otherwise(F.array_position(F.col("names"), "number"))
        return F.try_element_at(F.col("fields"), pos.cast("int"))

    raw = joined.select(
        F.col("feed").cast("int").alias("feed"),
        *[field(c).alias(c) for c in REQUIRED],
        F.col("file_name").alias("src_file"),
        F.col("line_no").cast("bigint").alias("line_no"),
        F.lit(None).cast("timestamp_ntz").alias("received_at"),
    )
    loaded = kept_rows(classify(raw)).select(*INGEST_COLUMNS)
    rejected = checked.where(F.col("status") == "rejected").drop("names")
    return loaded, rejected


def feed_file_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each uploaded file can be loaded, and why not."""
    return validate_files(read_table(spark, tables_dir, "feed_lines")).drop("names")


def load_lines(lines: DataFrame, rejected_path: str) -> DataFrame:
    """Cleaned rows of the files that pass validation; writes the other files' reasons."""
    loaded, rejected = ingest_lines(lines)
    rejected.write.parquet(rejected_path)
    return loaded


def feed_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned rows of every uploaded file that passes validation, with rejections in a new work folder."""
    return load_lines(read_table(spark, tables_dir, "feed_lines"), f"{new_work_dir(spark, 'ingest')}/rejected")


def bill_lines(lines: DataFrame, report_path: str, rejected_path: str) -> DataFrame:
    """Bill the files that pass validation; write the sorted report and the rejected files' reasons.

    Equally dated rows of a receipt are ranked by file name, then by line.
    """
    rows = load_lines(lines, rejected_path).withColumn("received_at", F.lit(None).cast("timestamp_ntz"))
    billing = billing_summary(merge_by_priority(rows))
    export_report(billing, report_path)
    return billing


def uploaded_files_billing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Billing straight from uploaded CSV files, with report and rejections in a new work folder."""
    root = new_work_dir(spark, "uploads")
    return bill_lines(read_table(spark, tables_dir, "feed_lines"), f"{root}/report", f"{root}/rejected")

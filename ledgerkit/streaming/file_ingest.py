"""Ingest uploaded CSV files as they appear in a landing folder.

The file source reads new files line by line (splittable; files must appear
complete, for example by an atomic rename).  In each batch, line numbers are
rebuilt per file: Spark reads every split of a file in order in one task, so a
row's index inside its split plus the line count of the file's earlier splits
is its line number.  Then every file of the batch is validated whole and only
accepted files load, exactly like :mod:`ledgerkit.plans.uploads`.  Results go
to ``loaded/batch=<id>`` and ``rejected/batch=<id>``, replaced if a batch runs
again, so with the checkpointed file log a restart neither reloads nor skips a
file.

A file is named by its path below the landing folder.  Files that a Spark job
lands with ``partitionBy`` have their name in the folder instead, as in
``upload=<name>/part-0.txt``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.window import Window

from ledgerkit.plans.uploads import INGEST_COLUMNS, ingest_lines
from ledgerkit.session import path_exists
from ledgerkit.sources.feeds import plain_path

LOADED_SCHEMA = (
    "feed int, stt string, date timestamp_ntz, client_code string, client_type string, "
    "amount decimal(28,6), src_file string, line_no bigint"
)
REJECTED_SCHEMA = (
    "file_name string, feed int, status string, reason string, missing array<string>, "
    "data_lines bigint"
)
# The feed a file belongs to is named by a folder such as ".../feed2/...".
FEED_FOLDER = r"(?:^|/)feed(\d+)/"
# The folder that names a file landed by a Spark job; the writer escapes the name.
NAME_FOLDER = r"(?:^|/)upload=([^/]+)/[^/]+$"


def number_lines(rows: DataFrame, landing_dir: str) -> DataFrame:
    """Turn ``line, path, block, pos`` rows into ``file_name, feed, line_no, line``.

    ``pos`` is Spark's monotonically increasing id taken right after the scan
    (consecutive within a split); ``rows`` must be persisted so it is stable.
    """
    marker = landing_dir.rstrip("/").split("://")[-1].removeprefix("file:") + "/"
    splits = rows.groupBy("path", "block").agg(
        F.count(F.lit(1)).alias("n"), F.min("pos").alias("first")
    )
    earlier = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "path", "block", "first", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )
    below = F.substring_index(plain_path(F.col("path")), marker, -1)
    file_name = F.when(below.rlike(NAME_FOLDER), plain_path(F.regexp_extract(below, NAME_FOLDER, 1))).otherwise(below)
    return rows.join(offsets, ["path", "block"]).select(
        file_name.alias("file_name"),
        F.regexp_extract(file_name, FEED_FOLDER, 1).cast("int").alias("feed"),
        (F.col("before") + F.col("pos") - F.col("first") + 1).cast("bigint").alias("line_no"),
        "line",
    )


class IngestSink:
    """``foreachBatch`` sink: number lines, validate files, load accepted ones."""

    def __init__(self, landing_dir: str, root: str):
        self.landing_dir = landing_dir
        self.root = root.rstrip("/")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("line", "path", "block", F.monotonically_increasing_id().alias("pos"))
        rows = rows.persist()
        try:
            loaded, rejected = ingest_lines(number_lines(rows, self.landing_dir))
            rejected.write.mode("overwrite").parquet(f"{self.root}/rejected/batch={batch_id}")
            loaded.write.mode("overwrite").parquet(f"{self.root}/loaded/batch={batch_id}")
        finally:
            rows.unpersist()


def start_file_ingest(
    spark: SparkSession,
    landing_dir: str,
    root: str,
    available_now: bool = True,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    reader = spark.readStream.format("text").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (
        reader.load(landing_dir)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("path"),
            F.col("_metadata.file_block_start").alias("block"),
        )
        .writeStream.option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .foreachBatch(IngestSink(landing_dir, root))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch bigint").parquet(path).drop("batch")


def loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, f"{root.rstrip('/')}/loaded", LOADED_SCHEMA).select(*INGEST_COLUMNS)


def rejected_files(spark: SparkSession, root: str) -> DataFrame:
    return _read(spark, f"{root.rstrip('/')}/rejected", REJECTED_SCHEMA)

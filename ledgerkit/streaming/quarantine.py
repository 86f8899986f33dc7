"""Route feed rows as they land: clean rows onward, bad rows to quarantine.

A ``foreachBatch`` sink writes each batch's clean and quarantined rows to two
separate folders under ``batch=<id>``, replacing that batch's folder if it is
run again after a failure; together with the checkpointed source offsets every
input row lands in exactly one of the two outputs, once.

Each output reads the batch for itself.  Finding the bad rows takes little work,
while keeping a large batch's classified rows for both would take more than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerkit.operators.cleaning import (
    CLEAN_COLUMNS,
    QUARANTINE_COLUMNS,
    classify,
    dropped_rows,
    kept_rows,
)
from ledgerkit.session import path_exists

CLEAN_SCHEMA = (
    "feed int, stt string, date timestamp_ntz, client_code string, client_type string, "
    "amount decimal(28,6), src_file string, line_no bigint, received_at timestamp_ntz"
)
QUARANTINE_SCHEMA = (
    "feed int, src_file string, line_no bigint, stt string, date string, "
    "client_code string, client_type string, amount string, reason string"
)


class RouteSink:
    """``foreachBatch`` sink writing clean and quarantined rows apart."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def __call__(self, raw: DataFrame, batch_id: int) -> None:
        classified = classify(raw)
        kept_rows(classified).write.mode("overwrite").parquet(f"{self.root}/clean/batch={batch_id}")
        dropped_rows(classified).write.mode("overwrite").parquet(f"{self.root}/quarantine/batch={batch_id}")


def start_quarantine_stream(
    raw_stream: DataFrame, root: str, available_now: bool = True
) -> StreamingQuery:
    writer = (
        raw_stream.writeStream.option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .foreachBatch(RouteSink(root))
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _read_batches(spark: SparkSession, path: str, schema: str, columns) -> DataFrame:
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch bigint").parquet(path).select(*columns)


def routed_clean(spark: SparkSession, root: str) -> DataFrame:
    return _read_batches(spark, f"{root.rstrip('/')}/clean", CLEAN_SCHEMA, CLEAN_COLUMNS)


def routed_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return _read_batches(
        spark, f"{root.rstrip('/')}/quarantine", QUARANTINE_SCHEMA, QUARANTINE_COLUMNS
    )

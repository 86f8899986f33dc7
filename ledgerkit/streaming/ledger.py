"""Continuous receipt ledger and billing summary.

Feed rows arrive as a stream in any batching.  A ``foreachBatch`` sink reduces each batch to the
best cleaned row per receipt and writes those rows with what they rank by.  Both this and the
comparison with the ledger come from one grouping by receipt.  The ledger is each
receipt's best row of all batches, so a batch costs what it holds, nothing is kept in memory
between batches, and rows landing weeks late still count.

For the summary, a batch is also compared with the ledger before it: per changed receipt, minus its
old ledger row's contribution and plus its new one, so a correction that moves a receipt to another
date or client leaves the old group; groups left with no receipts disappear.

Readers put the changes on top of the last whole tables, which are written anew
after a number of batches.  Every batch has folders of its own, so a batch
replayed after a failure writes the same rows again: the sink is idempotent and
a restart neither loses nor doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerkit.operators.cleaning import clean_feed
from ledgerkit.operators.merging import LEDGER_COLUMNS, VALUE_FIELDS
from ledgerkit.session import path_exists

# After the receipt, a ledger row's columns are in the order by which rows of a receipt are ranked.
SCHEMAS = {
    "ledger": "stt string, feed int, date date, received_at timestamp_ntz, src_file string, line_no bigint, "
    "client_code string, client_type string, amount decimal(28,6)",
    "levels": "date date, client_code string, stt_count bigint, debit_exact decimal(38,6), credit_exact decimal(38,6)",
}


RANKED = [c.split(" ")[0] for c in SCHEMAS["ledger"].split(", ")][1:]
REPLACED = "replaced struct<date:date,client_code:string,client_type:string,amount:decimal(28,6)>"


def receipt_updates(raw: DataFrame) -> DataFrame:
    """Per receipt, the best cleaned row of each feed."""
    order = F.struct(
        F.col("date").cast("date").alias("day"),
        "received_at",
        "src_file",
        "line_no",
        *VALUE_FIELDS,
    )
    return clean_feed(raw).groupBy("stt").agg(
        F.max(F.when(F.col("feed") == 1, order)).alias("f1"),
        F.max(F.when(F.col("feed") == 2, order)).alias("f2"),
    )


def ranked_rows(raw: DataFrame) -> DataFrame:
    """The cleaned rows in the ledger's columns, several per receipt."""
    return clean_feed(raw).withColumn("date", F.col("date").cast("date")).select("stt", *RANKED)


def _winners(updates: DataFrame) -> DataFrame:
    """Ledger rows from updates, whose rows need not tell where they came from."""
    w = F.coalesce(F.col("f2"), F.col("f1"))
    known = updates.schema["f1"].dataType.names
    values = {c: w[c] if c in known else F.lit(None) for c in RANKED}
    values |= {"feed": F.when(F.col("f2").isNotNull(), 2).otherwise(1), "date": w.day}
    rows = updates.select("stt", *(v.alias(c) for c, v in values.items()))
    return rows.to(StructType.fromDDL(SCHEMAS["ledger"]))


def _contributions(ledger_rows: DataFrame, sign: int) -> DataFrame:
    amt = F.col("amount") * sign
    return ledger_rows.select(
        "date",
        "client_code",
        F.lit(sign).cast("bigint").alias("stt_count"),
        F.when(F.col("client_type") == "C", amt).alias("debit_exact"),
        F.when(F.col("client_type") == "V", amt).alias("credit_exact"),
    )


def _newest(ledger_rows: DataFrame) -> DataFrame:
    """Each receipt's best row."""
    best = ledger_rows.groupBy("stt").agg(F.max(F.struct(*RANKED)).alias("r"))
    return best.select("stt", "r.*")


def _changes(ledger_rows: DataFrame, batch: DataFrame) -> DataFrame:
    """Each receipt's best row of ``batch``, if it enters the ledger, with the values it replaces."""
    row = F.struct(*RANKED)
    sides = ledger_rows.select("stt", row.alias("old"), F.lit(None).cast(batch.select(row).schema[0].dataType).alias("new"))
    sides = sides.unionByName(batch.select("stt", row.alias("new")), allowMissingColumns=True)
    best = sides.groupBy("stt").agg(F.max("old").alias("old"), F.max("new").alias("new"))
    replaced = F.when(F.col("old").isNotNull(), F.struct(*(F.col(f"old.{c}").alias(c) for c in LEDGER_COLUMNS[1:])))
    return best.where("new > old OR old IS NULL").select("stt", "new.*", replaced.alias("replaced"))


def _added_up(levels: DataFrame) -> DataFrame:
    exact = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("decimal(38,6)").alias(c)
    return levels.groupBy("date", "client_code").agg(
        F.sum("stt_count").cast("bigint").alias("stt_count"), exact("debit_exact"), exact("credit_exact")
    )


class LedgerSink:
    """``foreachBatch`` sink keeping the ledger, and optionally the summary, as changes by batch.

    After ``whole_after`` batches, the tables are written whole, so readers meet a bounded number
    of changes.
    """

    def __init__(self, root: str, with_summary: bool, whole_after: int = 20):
        self.root = root.rstrip("/")
        self.with_summary = with_summary
        self.whole_after = whole_after

    def path(self, table: str, kind: str, batch_id: int) -> str:
        return f"{self.root}/{table}/{kind}/v={batch_id}"

    def rows(self, spark: SparkSession, table: str, batch_id: int) -> DataFrame:
        """The last whole table up to ``batch_id`` and all changes since."""
        whole = latest_version(spark, f"{self.root}/whole", batch_id)
        paths = [self.path(table, "whole", whole)] if whole >= 0 else []
        paths += [self.path(table, "changes", i) for i in range(whole + 1, batch_id + 1)]
        if not paths:
            return spark.createDataFrame([], SCHEMAS[table])
        return spark.read.schema(SCHEMAS[table]).parquet(*paths)

    def __call__(self, updates: DataFrame, batch_id: int) -> None:
        """Take up a batch given as :func:`receipt_updates`."""
        self.add(_winners(updates), batch_id)

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Take up a batch of rows in the ledger's columns; a receipt may have several."""
        spark = rows.sparkSession
        if batch_id - 1 - latest_version(spark, f"{self.root}/whole", batch_id - 1) >= self.whole_after:
            self._write_whole(spark, batch_id - 1)
        path = self.path("ledger", "changes", batch_id)
        if self.with_summary:
            _changes(self.rows(spark, "ledger", batch_id - 1), rows).write.mode("overwrite").parquet(path)
            written = spark.read.schema(f"{SCHEMAS['ledger']}, {REPLACED}").parquet(path)
            replaced = written.where("replaced IS NOT NULL").select("replaced.*")
            levels = _contributions(written, 1).unionByName(_contributions(replaced, -1))
            _added_up(levels).write.mode("overwrite").parquet(self.path("levels", "changes", batch_id))
        else:
            _newest(rows).write.mode("overwrite").parquet(path)
        record_version(spark, self.root, batch_id)

    def _write_whole(self, spark: SparkSession, batch_id: int) -> None:
        _newest(self.rows(spark, "ledger", batch_id)).write.mode("overwrite").parquet(self.path("ledger", "whole", batch_id))
        if self.with_summary:
            levels = _added_up(self.rows(spark, "levels", batch_id)).where("stt_count > 0")
            levels.write.mode("overwrite").parquet(self.path("levels", "whole", batch_id))
        record_version(spark, f"{self.root}/whole", batch_id)


def start_ledger_stream(
    raw_stream: DataFrame,
    root: str,
    with_summary: bool = False,
    available_now: bool = True,
    query_name: str | None = None,
    whole_after: int = 20,
) -> StreamingQuery:
    """Start the ledger (and summary) maintenance query; tables and progress live in ``root``."""
    sink = LedgerSink(root, with_summary, whole_after)
    writer = (
        raw_stream.writeStream.option("checkpointLocation", f"{root.rstrip('/')}/_checkpoint")
        .foreachBatch(lambda raw, batch_id: sink.add(ranked_rows(raw), batch_id))
    )
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def record_version(spark: SparkSession, root: str, batch_id: int) -> None:
    """Note that everything written for ``batch_id`` is complete."""
    spark.createDataFrame([(batch_id,)], "batch_id bigint").write.mode("append").parquet(
        f"{root.rstrip('/')}/_versions"
    )


def latest_version(spark: SparkSession, root: str, upto: int | None = None) -> int:
    """The newest complete version id, of those up to ``upto`` if given (-1 if there is none)."""
    path = f"{root.rstrip('/')}/_versions"
    if not path_exists(spark, path):
        return -1
    versions = spark.read.schema("batch_id bigint").parquet(path)
    if upto is not None:
        versions = versions.where(F.col("batch_id") <= upto)
    v = versions.agg(F.max("batch_id")).first()[0]
    return -1 if v is None else int(v)


def ledger_version(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The ledger as of ``batch_id``."""
    return _newest(LedgerSink(root, False).rows(spark, "ledger", batch_id)).select(*LEDGER_COLUMNS)


def summary_version(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """The published billing summary as of ``batch_id`` (totals truncated toward zero)."""
    levels = _added_up(LedgerSink(root, True).rows(spark, "levels", batch_id)).where("stt_count > 0")
    return levels.select(
        "date",
        "client_code",
        "stt_count",
        F.col("debit_exact").cast("bigint").alias("debit"),
        F.col("credit_exact").cast("bigint").alias("credit"),
    )

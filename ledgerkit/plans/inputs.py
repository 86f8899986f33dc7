"""Load the input tables of a billing job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerkit.operators.cleaning import classify, kept_rows
from ledgerkit.operators.staging import staged_rows
from ledgerkit.sources.feeds import read_feed_table

FEED_TABLES = {1: "stt_feed1", 2: "stt_feed2"}
STAGING_TABLES = {1: "stt1_staged", 2: "stt2_staged"}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def raw_feed(spark: SparkSession, tables_dir: str, feed: int) -> DataFrame:
    """One feed's rows, conformed to text columns and tagged with the feed number."""
    return read_feed_table(spark, table_path(tables_dir, FEED_TABLES[feed]), feed)


def raw_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds' conformed rows in one DataFrame (cleaning is per row)."""
    return raw_feed(spark, tables_dir, 1).unionByName(raw_feed(spark, tables_dir, 2))


def classified_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    return classify(raw_feeds(spark, tables_dir))


def clean_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both feeds cleaned, each row tagged with its feed."""
    return kept_rows(classified_feeds(spark, tables_dir))


def staging(spark: SparkSession, tables_dir: str, feed: int) -> DataFrame:
    return read_table(spark, tables_dir, STAGING_TABLES[feed])


def staged_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of both staging tables in the common staged-row shape."""
    return staged_rows(staging(spark, tables_dir, 1), 1).unionByName(
        staged_rows(staging(spark, tables_dir, 2), 2)
    )

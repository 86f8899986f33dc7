"""Each batch job against its reference SQL (DuckDB) over the given tables."""

import os

import pytest
from compare import diff

from ledgerkit.plans import  history, oracles, quality, uploads
SQL = oracles.oracle_queries()


def test_rerun_ledger_summary_matches_sql(spark, data_root):
    from ledgerkit.operators.summary import billing_summary

    tables = os.path.join(data_root, "sf0.001")
    got = billing_summary(history.rerun_ledger(spark, tables))
    assert diff(got, tables, oracles.ACCUMULATED_BILLING_RERUN_SQL) is None


def test_uploads_validation(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    v = {r["file_name"].split("/")[-1]: (r["status"], r["reason"], list(r["missing"])) for r in uploads.feed_file_validation(spark, tables).collect()}
    assert v["upload-000-0006.csv"] == ("rejected", "name_collision", [])
    assert v["upload-000-0005.csv"] == ("rejected", "missing_columns", ["amount"])
    assert v["upload-000-0003.csv"] == ("rejected", "too_many_fields", [])
    assert v["upload-000-0004.csv"][0] == "accepted"
    loaded = uploads.feed_file_ingest(spark, tables)
    rejected = {k for k, s in v.items() if s[0] == "rejected"}
    assert loaded.where(loaded.src_file.rlike("|".join(rejected))).count() == 0


def test_approx_receipts_within_ten_percent(spark, data_root):
    from pyspark.sql import functions as F

    from ledgerkit.plans.inputs import clean_feeds

    tables = os.path.join(data_root, "sf0.01")
    est = quality.approx_receipts_per_client_month(spark, tables)
    exact = clean_feeds(spark, tables).groupBy(
        "client_code", F.trunc(F.col("date").cast("date"), "month").alias("month")
    ).agg(F.count_distinct("stt").alias("n"))
    j = est.join(exact, ["client_code", "month"], "full_outer")
    assert j.where(F.col("n").isNull() | F.col("est_receipts").isNull()).count() == 0
    assert j.where(F.abs(F.col("est_receipts") - F.col("n")) > 0.1 * F.col("n")).count() == 0

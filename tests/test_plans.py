"""Physical plan properties of the default billing job."""

import os

from ledgerkit.plans import current


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_summary_plan_has_two_shuffles_and_no_python(spark, data_root):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(current.summary(spark, os.path.join(data_root, "sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Python" not in plan and "ArrowEval" not in plan


def test_cutoff_filter_reaches_the_scan(spark, data_root):
    plan = _plan(current.billing_as_of(spark, os.path.join(data_root, "sf0.001")))
    assert "PushedFilters: [IsNotNull(received_at), LessThan(received_at" in plan


def test_result_does_not_depend_on_partitioning(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    one = current.summary(spark, tables).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "13")
    many = current.summary(spark, tables).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(one) == sorted(many)

import os

import pytest
from feeds import EDGE_FEED1, EDGE_FEED2, RAW_SCHEMA, feed_df

from pyspark.sql import functions as F

from ledgerkit.operators.cleaning import clean_feed, quarantine
from ledgerkit.operators.merging import VALUE_FIELDS, merge_by_priority
from ledgerkit.operators.summary import billing_summary
from ledgerkit.sources.feeds import conform_feed
from ledgerkit.streaming import ledger, quarantine as routing


def _stream(spark, landing):
    parts = []
    for feed in (1, 2):
        s = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{landing}/feed{feed}")
        parts.append(conform_feed(s, feed))
    return parts[0].unionByName(parts[1])


def _land(spark, landing, feed, rows):
    spark.createDataFrame(rows, RAW_SCHEMA).coalesce(1).write.mode("append").parquet(f"{landing}/feed{feed}")


@pytest.mark.parametrize("whole_after", [1, 20])
def test_ledger_and_summary_survive_restart(spark, work_dir, whole_after):
    landing, root = os.path.join(work_dir, "landing"), os.path.join(work_dir, "out")
    # The correction lands first, the primary rows after a restart.
    _land(spark, landing, 2, EDGE_FEED2)
    _land(spark, landing, 1, EDGE_FEED1[:4])
    ledger.start_ledger_stream(_stream(spark, landing), root, with_summary=True, whole_after=whole_after).awaitTermination()
    _land(spark, landing, 1, EDGE_FEED1[4:])
    ledger.start_ledger_stream(_stream(spark, landing), root, with_summary=True, whole_after=whole_after).awaitTermination()
    v = ledger.latest_version(spark, root)
    raw = feed_df(spark, EDGE_FEED1, 1).unionByName(feed_df(spark, EDGE_FEED2, 2))
    want_ledger = merge_by_priority(clean_feed(raw))
    got_ledger = ledger.ledger_version(spark, root, v)
    assert got_ledger.exceptAll(want_ledger).count() == 0 and want_ledger.exceptAll(got_ledger).count() == 0
    want = billing_summary(want_ledger)
    got = ledger.summary_version(spark, root, v)
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
    # A batch replayed after a stop changes nothing, and whole tables are written only when due.
    replayed = spark.read.schema(ledger.SCHEMAS["ledger"]).parquet(f"{root}/ledger/changes/v={v}").withColumn("day", F.col("date"))
    values = F.struct("day", *VALUE_FIELDS)
    updates = replayed.select("stt", values.alias("f1"), values.alias("f2"))
    ledger.LedgerSink(root, True, whole_after)(spark.createDataFrame(updates.collect(), updates.schema), v)
    again = ledger.summary_version(spark, root, v)
    assert again.exceptAll(want).count() == 0 and want.exceptAll(again).count() == 0
    assert os.path.exists(f"{root}/ledger/whole") == (whole_after == 1)


def test_quarantine_routes_each_row_once(spark, work_dir):
    landing, root = os.path.join(work_dir, "landing"), os.path.join(work_dir, "out")
    _land(spark, landing, 1, EDGE_FEED1)
    _land(spark, landing, 2, EDGE_FEED2)
    routing.start_quarantine_stream(_stream(spark, landing), root).awaitTermination()
    routing.start_quarantine_stream(_stream(spark, landing), root).awaitTermination()
    raw = feed_df(spark, EDGE_FEED1, 1).unionByName(feed_df(spark, EDGE_FEED2, 2))
    assert routing.routed_quarantine(spark, root).exceptAll(quarantine(raw)).count() == 0
    assert routing.routed_quarantine(spark, root).count() == quarantine(raw).count()
    assert routing.routed_clean(spark, root).count() == clean_feed(raw).count()


def test_the_ledger_stream_keeps_no_receipts_between_batches(spark, work_dir):
    landing, root = os.path.join(work_dir, "landing"), os.path.join(work_dir, "out")
    _land(spark, landing, 2, EDGE_FEED2)
    for rows in (EDGE_FEED1[4:], EDGE_FEED1[:4]):
        _land(spark, landing, 1, rows)
    ledger.start_ledger_stream(_stream(spark, landing), root).awaitTermination()
    got = ledger.ledger_version(spark, root, ledger.latest_version(spark, root))
    want = merge_by_priority(clean_feed(feed_df(spark, EDGE_FEED1, 1).unionByName(feed_df(spark, EDGE_FEED2, 2))))
    assert sorted(got.collect()) == sorted(want.collect())
    assert not os.path.exists(f"{root}/_checkpoint/state")


def test_a_batch_may_hold_a_receipt_several_times(spark, work_dir):
    sink = ledger.LedgerSink(work_dir, with_summary=True)
    raw = feed_df(spark, EDGE_FEED1, 1).unionByName(feed_df(spark, EDGE_FEED2, 2))
    sink.add(ledger.ranked_rows(raw), 0)
    sink.add(ledger.ranked_rows(raw.unionByName(raw)), 1)
    want = merge_by_priority(clean_feed(raw))
    assert sorted(ledger.ledger_version(spark, work_dir, 1).collect()) == sorted(want.collect())
    assert sorted(ledger.summary_version(spark, work_dir, 1).collect()) == sorted(billing_summary(want).collect())


def test_quarantine_keeps_no_batch_in_memory(spark, work_dir, monkeypatch):
    raw = feed_df(spark, EDGE_FEED1, 1)
    kept = []
    monkeypatch.setattr(type(raw), "persist", lambda self, *level: kept.append(self) or self)
    routing.RouteSink(work_dir)(raw, 0)
    assert routing.routed_quarantine(spark, work_dir).count() == quarantine(raw).count() > 0
    assert not kept

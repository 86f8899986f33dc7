"""The stages from documents to training sequences, on texts and keys made up for these tests."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline
from tests.llm.rows import documents, odd_documents


def stories(n, sources=("a", "b", "c")):
    rng = random.Random(6)
    words = [f"word{i}" for i in range(300)]
    return [(i, " ".join(rng.choices(words, k=rng.randrange(60, 200))), "en", sources[i % 10 % len(sources)], 0, "x", "y") for i in range(n)]


def test_repeated_documents_are_not_side_by_side(spark):
    mixed = pipeline.mix(spark, documents(spark, stories(300)), "")
    times = mixed.groupBy("doc_id").count()
    assert times.where("count = 2").count() > 50
    pieces = pipeline.pack_sequences(spark, mixed.coalesce(1), "")
    again = pieces.where("start = 0").groupBy("sequence_id", "doc_id").count().where("count > 1")
    assert again.isEmpty()
    assert pieces.where("start = 0").count() == mixed.count()


def test_one_of_each_group_stays(spark):
    rows = stories(20)
    copies = [(100 + i, text + " end", *rest) for i, text, *rest in rows[:5]] + [(200, None, "en", "a", 0, "", ""), (201, " ", "en", "a", 0, "", "")]
    kept = pipeline.keep_one_of_each_group(spark, documents(spark, rows + copies), "")
    assert {r.doc_id for r in kept.collect()} == {*range(20), 200, 201}


def test_secrets_are_masked_in_place(spark):
    key = "AKIA" + "QX7" * 6
    rows = [(1, f"é first {key} last", "en", "a", 0, "", ""), (2, None, "en", "a", 7, "", ""), (3, "clean", "en", "a", 0, "", "")]
    got = {r.doc_id: (r.text, r.n_chars) for r in pipeline.hide_secrets(spark, documents(spark, rows), "").collect()}
    assert got == {1: ("é first <secret> last", 21), 2: (None, None), 3: ("clean", 5)}


@pytest.mark.parametrize("name, stage", pipeline.STAGES[:-1])
def test_stages_keep_all_columns_and_take_odd_rows(spark, name, stage):
    docs = documents(spark, odd_documents() + [(900 + i, *r[1:]) for i, r in enumerate(stories(5))])
    for c in ("secrets", "times", "turn", "score", "lang_pred", "copy", "taken", "found"):
        docs = docs.withColumn(c, F.concat(F.lit(c), F.col("doc_id").cast("string")))
    out = stage(spark, docs, "")
    assert out.schema.names == docs.schema.names
    for r in out.collect():
        assert (r.secrets, r.times, r.score, r.lang_pred) == tuple(f"{c}{r.doc_id}" for c in ("secrets", "times", "score", "lang_pred"))
    assert stage(spark, docs.limit(0), "").count() == 0

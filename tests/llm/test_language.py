import random

from pyspark.sql import functions as F

from corpus_pipeline import keep_known_languages
from ledgerkit.llm.language import identify_languages, learn_languages
from tests.llm.rows import documents, odd_documents

WORDS = {"aa": "kara tolu mene sipo ruva nalo".split(), "bb": "schtrum pfelk grünz knarst wölk drupf".split()}


def text(rng, lang, n):
    return " ".join(rng.choice(WORDS[lang]) + rng.choice(WORDS[lang]) for _ in range(n))


def test_held_out_accuracy_and_mixtures(spark):
    rng = random.Random(1)
    make = lambda ids: [(i, text(rng, lang := ("aa", "bb")[i % 2], 20), lang, "s", 0, "", "") for i in ids]
    counts = learn_languages(documents(spark, make(range(200))))
    odd = [(1000 + i, t, None, "s", 0, "", "") for i, t in enumerate([None, "", "12 ...", text(rng, "aa", 300) + " " + text(rng, "bb", 100)])]
    got = {r.doc_id: r for r in identify_languages(documents(spark, make(range(200, 300)) + odd), counts).collect()}
    assert sum(got[i].lang_pred == ("aa", "bb")[i % 2] for i in range(200, 300)) >= 98
    assert [(got[i].lang_pred, got[i].score) for i in (1000, 1001, 1002)] == [("und", 0.0)] * 3
    assert got[1003].lang_pred == "aa" and 0.6 < got[1003].score < 0.85 and set(got[1003].languages) == {"aa", "bb"}


def test_nothing_learned_and_no_rows(spark):
    empty = learn_languages(documents(spark, []))
    found = identify_languages(documents(spark), empty)
    assert {r.lang_pred for r in found.collect()} == {"und"} and found.count() == len(odd_documents())
    assert identify_languages(documents(spark, []), empty).where(F.col("score") > 0).count() == 0


def test_corpus_learns_languages_of_a_single_document(spark):
    # Made-up languages, each with its own three letters and one document.
    rng = random.Random(4)
    letters = [chr(ord("a") + 3 * i) + chr(ord("b") + 3 * i) + chr(ord("c") + 3 * i) for i in range(8)]
    rows = [(i, " ".join("".join(rng.choices(abc, k=5)) for _ in range(60)), abc, "s", 0, "", "") for i, abc in enumerate(letters)]
    got = keep_known_languages(spark, documents(spark, rows), "").collect()
    assert {r.doc_id: r.lang for r in got} == dict(enumerate(letters))

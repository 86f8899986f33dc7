import random
import re

from ledgerkit.llm.quality import fit_votes, judge_quality
from tests.llm.rows import documents, odd_documents


def measures(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
    count = {}
    for x in windows:
        count[x] = count.get(x, 0) + 1
    covered = {i + k for i, x in enumerate(windows) if count[x] > 1 for k in range(3)}
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_measures_match_a_plain_count(spark):
    got = {r.doc_id: r for r in judge_quality(documents(spark)).collect()}
    for i, text, *_ in odd_documents():
        r, want = got[i], measures(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want, i
        assert r.base_failed == (want[0] < 50 or 100 * want[4] > 50 * want[0])
        assert r.kept in (True, False) and not (r.kept and r.base_failed)


def test_an_empty_table_gives_no_rows(spark):
    assert judge_quality(documents(spark, [])).count() == 0


def test_votes_reveal_which_rules_are_right(spark):
    # Made-up votes: 70 % good texts; rule a is right 95 %, b 80 %, c 60 % of the time.
    rng = random.Random(3)
    rows = []
    for _ in range(20_000):
        good = rng.random() < 0.7
        vote = lambda p: None if rng.random() < 0.2 else int(good == (rng.random() < p))
        rows.append((vote(0.95), vote(0.8), vote(0.6)))
    model = fit_votes(spark.createDataFrame(rows, "a int, b int, c int"), ["a", "b", "c"], rounds=60)
    assert abs(model.prior - 0.7) < 0.08
    assert model.weight("a", "good") > model.weight("b", "good") > model.weight("c", "good")
    assert model.weight("a", "bad") < model.weight("b", "bad") < model.weight("c", "bad")


def test_rules_that_only_speak_against_texts_are_judged_too(spark):
    # Made-up votes: rule x fires on 60 % of the bad texts and 1 % of the good ones, y on 30 % of all.
    rng = random.Random(7)
    rows = []
    for _ in range(20_000):
        good = rng.random() < 0.8
        against = lambda on_good, on_bad: 0 if rng.random() < (on_good if good else on_bad) else None
        both = lambda p: None if rng.random() < 0.3 else int(good == (rng.random() < p))
        rows.append((against(0.01, 0.6), against(0.3, 0.3), both(0.9), both(0.8)))
    model = fit_votes(spark.createDataFrame(rows, "x int, y int, a int, b int"), ["x", "y", "a", "b"])
    assert model.weight("x", "bad") < -2.5 and abs(model.weight("y", "bad")) < 0.2

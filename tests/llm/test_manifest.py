from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ledgerkit.llm import manifest
from tests.llm.rows import documents, odd_documents

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(record):
    texts = [None if v is None else str(v) for v in record]
    return digest(*("-" if t is None else f"{len(t.encode())}:{t}" for t in texts))


def whole_tree(leaves):
    """The root, and each leaf's siblings from the bottom up, by building every level in full."""
    level, below, siblings = leaves, [[i] for i in range(len(leaves))], [[] for _ in leaves]
    while len(level) > 1:
        runs = [range(i, min(i + 8, len(level))) for i in range(0, len(level), 8)]
        for run in runs:
            for i in run:
                for k in below[i]:
                    siblings[k] += [level[j] for j in run if j != i]
        below = [[k for i in run for k in below[i]] for run in runs]
        level = [digest(*(level[i] for i in run)) for run in runs]
    return level[0], siblings


def plain(rows):
    """``leaf, subroot, root, proof`` by id, for rows of the fields above."""
    groups = {}
    for r in sorted(rows, key=lambda r: r[0]):
        groups.setdefault(r[2], []).append(r)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: whole_tree([leaf(r) for r in groups[g]]) for g in names}
    root, above = whole_tree([trees[g][0] for g in names])
    return {
        r[0]: (leaf(r), trees[g][0], root, digest(*trees[g][1][i], *above[k]))
        for k, g in enumerate(names)
        for i, r in enumerate(groups[g])
    }


@pytest.mark.parametrize("levels", [2, 4])
def test_digests_match_a_tree_built_whole(spark, monkeypatch, levels):
    monkeypatch.setattr(manifest, "LEVELS", levels)
    langs = [None, "", "de", "en", "en", "en", "é"]
    rows = [(i * 7 % 1000, "s", langs[i % 7], i, text) for i, (_, text, *_) in enumerate(odd_documents() * 4)]
    rows += [(2000 + i, None, f"alone{i}", None, "Same Text") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars long, text string").repartition(5)
    changed = docs.withColumn("arrived_text", F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text")))
    got = {r.doc_id: r for r in manifest.verify_received(changed, FIELDS, {"text": "arrived_text"}).collect()}
    want = plain(rows)
    assert {i: (r.leaf, r.subroot, r.root, r.proof_sha256) for i, r in got.items()} == want
    for i, *_, text in rows:
        same = i % 3 or text is None or text.lower() == text
        assert got[i].verified == bool(same) == (got[i].folded_root == got[i].root)


def test_a_lone_record_is_the_root(spark):
    row = manifest.prove(spark.createDataFrame([(1, "x", "ab")], "doc_id long, lang string, leaf string")).first()
    assert (row.subroot, row.root, row.witness) == ("ab", "ab", [])


def test_repeated_ids_clashing_names_and_an_empty_table(spark):
    rows = documents(spark, odd_documents() + odd_documents()).selectExpr("doc_id", "lang", "sha2(text, 256) AS leaf", "id AS root", "id AS tree", "id AS kept", "id AS `at`")
    rows = rows.fillna({"leaf": "00"})
    got = manifest.prove(rows)
    assert got.columns == ["doc_id", "lang", "leaf", "tree", "kept", "at", "subroot", "root", "witness"]
    assert got.count() == rows.count() and got.select("root").distinct().count() == 1
    assert got.where(manifest.folded(F.col("leaf"), F.col("witness")) != F.col("root")).isEmpty()
    assert manifest.prove(rows.limit(0)).count() == 0

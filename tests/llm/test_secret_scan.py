import hashlib
import re

from pyspark.sql import functions as F

from ledgerkit.llm.secret_scan import find_secrets, mask_secrets
from tests.llm.rows import documents, odd_documents

# Every credential below is made up for these tests.
KEY = "AKIA" + "B7Q2ZK4M9X1C8V5N"
BARE = "x9Kd83jfQpL02mZv7TtRw41cYhNb65Ge"
TEXTS = [
    (f'😀 password=abc123 Token : "zz" API_KEY=\'q1w2e3r4\' {KEY}', "a"),
    ("secret: token=abcdef token: token: abcdefgh", "a"),
    ("0123456789abcdef0123456789abcdef " * 3 + "deadbeef", "b"),
    (f"api-key = no, apikey={BARE} x", "a"),
    (f"bare {BARE}9 here", "a"),
    *[(f"copied {BARE}7 example, passwd=changeme", s) for s in ("a", "b", "c", None)],
    ("AKIAAKIA" + "A" * 20 + " AKIASHORT", "c"),
]


def base_spans(text):
    found = []
    for k, (kind, pattern, group, least) in enumerate(
        [
            ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
            ("access", r"AKIA[A-Z0-9]+", 0, 20),
            ("hex", r"[0-9a-f]+", 0, 24),
        ]
    ):
        found += [(m.start(), k, m.end(), kind) for m in re.finditer(pattern, text or "", re.A) if len(m[group]) >= least]
    return sorted(found)


def rows():
    odd = odd_documents()
    return odd + [(len(odd) + i, t, "en", s, 0, "", "") for i, (t, s) in enumerate(TEXTS)]


def test_announced_spans_match_a_plain_search(spark):
    got = {r.doc_id: r.secrets for r in find_secrets(documents(spark, rows())).collect()}
    assert len(got) == len(rows())
    for i, text, *_ in rows():
        assert [(s.start, s.rank, s.end, s.kind) for s in got[i] if s.kind != "bare"] == base_spans(text), text[:60]


def test_bare_tokens_count_only_while_few_owners_have_them(spark):
    got = {r.doc_id: r.secrets for r in find_secrets(documents(spark, rows())).collect()}
    start = len(odd_documents())
    assert [s.kind for s in got[start + 4]] == ["bare"]
    assert [(s.kind, s.example) for s in got[start + 5]] == [("assign", True)]


def test_masks_replace_whole_spans(spark):
    d = documents(spark, rows())
    masked = d.join(find_secrets(d), "doc_id").select("doc_id", "text", mask_secrets(F.col("text"), F.col("secrets")).alias("new"))
    got = {r.doc_id: (r.text, r.new) for r in masked.collect()}
    assert got[0] == (None, None)
    start = len(odd_documents())
    assert got[start][1] == '😀 <secret> Token : "zz" <secret>\' <secret>'
    assert all(not base_spans(new) for _, new in got.values())


def test_a_long_list_of_checksums_is_scanned_and_masked(spark):
    sums = [hashlib.sha256(str(i).encode()).hexdigest() for i in range(60_000)]
    text = "\n".join(f"é {s}  file{i} token={BARE}" for i, s in enumerate(sums))
    d = documents(spark, [(1, text, "en", "a", 0, "", "")])
    found = d.join(find_secrets(d), "doc_id").select("secrets", mask_secrets(F.col("text"), F.col("secrets")).alias("new")).first()
    assert [(s.start, s.rank, s.end, s.kind) for s in found.secrets] == base_spans(text)
    assert found.new == "\n".join(f"é <secret>  file{i} <secret>" for i in range(len(sums)))


def test_an_empty_table_gives_no_rows(spark):
    assert find_secrets(documents(spark, [])).count() == 0

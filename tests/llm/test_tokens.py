import os

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerkit.llm.packing import SEQUENCE, cheapest_cuts, pack
from ledgerkit.llm.token_counts import count_tokens, safe_parts
from ledgerkit.llm.tokens import PieceTokenizer, by_bytes
from tests.llm.rows import documents, odd_documents

EXTRA = ["a<|endoftext|>b  c ", "don't DON'T..\x1c b\x85 x,,y 4.0!", "é e\u0301, ΑΣ İ ß", "x" * 3000, "漢字 かな\n\n\nB"]


def rows():
    odd = odd_documents()
    return odd + [(len(odd) + i, t, "en", "a", 0, "", "") for i, t in enumerate(EXTRA)]


def vocabulary(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_counts_equal_the_librarys(spark, name):
    spec = vocabulary(name)
    plain = Tokenizer.from_str(spec)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(documents(spark, rows()), spec).collect()}
    for i, text, *_ in rows():
        assert got[i] == (len((text or "").encode()), len(plain.encode(text or "", add_special_tokens=False).ids)), i


def test_long_texts_are_cut_without_loss():
    for text in ("word " * 1000, "x" * 500, "", "a  b\n" * 99):
        parts = safe_parts(text, 100)
        assert "".join(parts) == text and all(len(p) <= 110 for p in parts if "x" not in p)


def test_batches_are_alike_in_bytes_whatever_the_script():
    assert by_bytes(["漢" * 10, None, "漢" * 10, "x" * 30, "é" * 15, "y"], 60) == [["漢" * 10, "", "漢" * 10], ["x" * 30, "é" * 15], ["y"]]


def test_text_without_spaces_is_not_remembered():
    spec = vocabulary("byte_bpe_50k.json")
    plain, known = Tokenizer.from_str(spec), PieceTokenizer(spec)
    rng = np.random.default_rng(6)
    texts = ["".join(map(chr, rng.integers(0x4E00, 0x9FA5, 1000))) + " and more" for _ in range(300)]
    for text, ids in zip(texts, known.ids(texts), strict=True):
        assert np.frombuffer(ids, np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids
    assert sum(len(p) + len(ids) for p, ids in known.known.items()) < 1000


def test_packed_pieces_give_every_document_back(spark):
    spec = vocabulary("word_bpe_49k.json")
    plain, got, ends = Tokenizer.from_str(spec), {}, {}
    pieces = pack(documents(spark, rows()), spec, 1, size=256, at_once=5000).collect()
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends.get(p.sequence_id, 0) and len(p.ids) == 4 * p.length
        ends[p.sequence_id] = p.offset + p.length
    for p in sorted(pieces, key=lambda p: (p.doc_id, p.start)):
        assert p.start == len(got.setdefault(p.doc_id, []))
        got[p.doc_id] += np.frombuffer(p.ids, "<u4").tolist()
    assert got == {i: [*plain.encode(t or "", add_special_tokens=False).ids, 1] for i, t, *_ in rows()}
    assert max(ends.values()) <= 256
    padding = sum(0 if n & (n - 1) == 0 else 256 - n for n in ends.values())
    assert padding < 0.06 * sum(ends.values())


def test_cuts_cost_no_more_than_any_other():
    rng = np.random.default_rng(3)
    for _ in range(60):
        places = np.concatenate([[0], np.cumsum(rng.integers(1, 17, rng.integers(1, 25)))])
        penalty = rng.choice([0, 2, 7], len(places))
        cost = lambda a, b: (0 if (n := int(places[b] - places[a])) & (n - 1) == 0 else 16 - n) + penalty[b] + SEQUENCE
        best = [0]
        for j in range(1, len(places)):
            best.append(min(best[i] + cost(i, j) for i in range(j) if places[j] - places[i] <= 16))
        cuts = cheapest_cuts(places, penalty, 16)
        assert sum(cost(a, b) for a, b in zip(cuts, cuts[1:])) == best[-1]

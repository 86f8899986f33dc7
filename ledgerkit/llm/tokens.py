"""Exact token ids of whole texts from a vocabulary file, with a memory of pieces seen before."""

from __future__ import annotations

import os
import re
from array import array
from collections import ChainMap
from itertools import batched, chain

from tokenizers import Tokenizer

# Unicode's White_Space characters, which is what the vocabularies' own split patterns mean by \s.
WHITE_SPACE = " \t-\r\x85\xa0  -     　"
LONGEST_KEPT = 40
# Places where a text may be cut, because no token of the supported vocabularies (byte-level and
# word-end BPE) reaches across them and the split pattern looks no further back: before white space
# that follows something else, and between a word of Latin letters or digits and the punctuation
# after it.  The ids of the pieces, joined, are those of the text.
PIECE = re.compile(
    f"[{WHITE_SPACE}]*(?:[0-9A-Za-zÀ-ÖØ-öø-ÿ]+(?=[{WHITE_SPACE}.,;:!?]|$)|[^{WHITE_SPACE}]+)|[{WHITE_SPACE}]+"
)


# Single words, which the split patterns leave whole.
WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")
# How byte-level vocabularies write bytes: printable Latin-1 characters stand for themselves, the
# others for the characters from 256 on.
_SHOWN = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARS = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in _SHOWN)}


def _spaced(word: str) -> str:
    return word.encode().decode("latin-1").translate(BYTE_CHARS)


def _lowered(word: str) -> str:
    return _spaced(word.strip().lower())


class PieceTokenizer:
    """Token ids (unsigned 32-bit, in the machine's byte order) of texts, encoded piece by piece.

    ``spec`` is the text of a ``tokenizers`` JSON file.  Pieces of up to ``LONGEST_KEPT`` characters
    are remembered, at most about ``remember`` of them; then the memory starts anew.  Longer ones, such
    as lines of text without spaces, seldom come back and are encoded each time.
    """

    def __init__(self, spec: str, remember: int = 1_200_000) -> None:
        self.tokenizer = Tokenizer.from_str(spec)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.merge = self.tokenizer.model.tokenize
        self.remember = remember
        self.known: dict[str, bytes] = {}
        # Single words can go straight to the merge model, four times as fast, if one of the two
        # ways of writing them gives what the whole tokenizer gives.
        probes = (" Word", "Élan", " straße", "xyZzy", " don")
        self.written = next((w for w in (_spaced, _lowered) if all(self._merged(w(p)) == self._whole(p) for p in probes)), None)

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _merged(self, written: str) -> bytes:
        return array("I", [t.id for t in self.merge(written)]).tobytes()

    def _encoded(self, pieces: set[str]) -> dict[str, bytes]:
        """The ids of ``pieces``."""
        words = {p for p in pieces if WORD.fullmatch(p)} if self.written else set()
        ids = {p: self._merged(self.written(p)) for p in words}
        for group in batched(pieces - words, 4096):
            found = self.tokenizer.encode_batch_fast(list(group), add_special_tokens=False)
            ids.update((p, array("I", e.ids).tobytes()) for p, e in zip(group, found, strict=True))
        return ids

    def ids(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        pieces = [PIECE.findall(t) for t in texts]
        if len(self.known) > self.remember:
            self.known.clear()
        missing = set(chain.from_iterable(pieces)).difference(self.known)
        long = {p for p in missing if len(p) > LONGEST_KEPT}
        self.known.update(self._encoded(missing - long))
        known = ChainMap(self.known, self._encoded(long)).__getitem__ if long else self.known.__getitem__
        return [b"".join(map(known, p)) for p in pieces]


_loaded: dict[int, PieceTokenizer] = {}


def shared_tokenizer(spec: str) -> PieceTokenizer:
    """One tokenizer for each vocabulary and Python process, so tasks share its memory."""
    # A task has one core, so batches are encoded without further threads.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = hash(spec)
    if key not in _loaded:
        _loaded[key] = PieceTokenizer(spec)
    return _loaded[key]


def by_bytes(texts: list[str | None], most: int = 2_000_000) -> list[list[str]]:
    """Consecutive texts (null: empty) in batches of at most ``most`` UTF-8 bytes; a longer text is alone."""
    out: list[list[str]] = [[]]
    size = 0
    for t in texts:
        t = t or ""
        n = len(t.encode())
        if size and size + n > most:
            out.append([])
            size = 0
        out[-1].append(t)
        size += n
    return out

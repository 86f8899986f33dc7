"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

import numpy as np

U = np.uint64
WIDTH = 5
# Texts are lower-cased in ASCII only; words are parted by space and the controls 9 to 13.
_SPACE = np.zeros(256, bool)
_SPACE[[32, *range(9, 14)]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE = np.random.default_rng(20).integers(1, 1 << 63, 256, np.uint64)[_LOWER] * U(2) + U(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> U(30))) * U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U(27))) * U(0x94D049BB133111EB)
    return x ^ (x >> U(31))


def _word_hashes(text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and 64-bit hash of each word of ``text`` (bytes).

    The hash is a polynomial in the word's bytes.  Sums over prefixes of the whole text give that
    of every word by one subtraction; the odd base has an inverse, which takes the position out.
    """
    n = len(text)
    powers = np.cumprod(np.full(n + 1, _BASE, np.uint64))
    inverses = np.cumprod(np.full(n + 1, _INVERSE, np.uint64))
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_BYTE[text] * powers[:n], out=sums[1:])
    space = np.concatenate([[True], _SPACE[text], [True]])
    edges = np.flatnonzero(space[1:] != space[:-1])
    start, end = edges[::2], edges[1::2]
    return start, _mix((sums[end] - sums[start]) * inverses[start])


def shingles(texts: list[str], width: int = WIDTH) -> list[np.ndarray]:
    """The hashes of each text's shingles of ``width`` words, in order and with repeats.

    A text of fewer words has one shingle, all its words; one without words has none.
    """
    raw = [t.encode("utf-8", "replace") for t in texts]
    start, words = _word_hashes(np.frombuffer(b"\n".join(raw), np.uint8))
    firsts = np.searchsorted(start, np.cumsum([0, *(len(r) + 1 for r in raw)]))
    joined = words[: max(0, len(words) - width + 1)]
    for k in range(1, width):
        joined = _mix(joined * U(3) + words[k : len(words) - width + 1 + k])
    out = []
    for a, b in zip(firsts[:-1].tolist(), firsts[1:].tolist(), strict=True):
        if b - a >= width or a == b:
            out.append(joined[a : max(a, b - width + 1)])
        else:
            whole = np.full(1, b - a, np.uint64)
            for w in words[a:b]:
                whole = _mix(whole * U(5) + w)
            out.append(whole)
    return out

"""Name the languages of a text and their shares, from letter triples."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 15
UNDETERMINED = "und"
LETTERS = np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool)


def letter_triples(text: str) -> np.ndarray:
    """A slot for each three neighbouring characters, where anything but a letter counts as a space.

    Runs of such characters count as one; a text without letters has no triples.
    """
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), "<u4")
    letter = LETTERS[codes]
    if not letter.any():
        return np.empty(0, np.int64)
    codes = np.where(letter, codes, 32).astype(np.uint64)
    codes = np.concatenate([[32], codes[letter | np.concatenate([[False], letter[:-1]])], [32]]).astype(np.uint64)
    mixed = codes[:-2] * np.uint64(0x9E3779B97F4A7C15) ^ codes[1:-1] * np.uint64(0xC2B2AE3D27D4EB4F) ^ codes[2:] * np.uint64(0x165667B19E3779F9)
    return ((mixed * np.uint64(0xD6E8FEB86659FD93)) >> np.uint64(49)).astype(np.int64)


def learn_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> pd.DataFrame:
    """How often each slot occurs in each language: one column per language, ``SLOTS`` rows.

    All rows with a text and a language count.  Tasks add up their own rows first, so what is
    shuffled and returned depends on the number of languages, not of documents.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[str, np.ndarray] = {}
        for b in batches:
            for lang, text in zip(b.column(0).to_pylist(), b.column(1).to_pylist(), strict=True):
                seen.setdefault(lang, np.zeros(SLOTS, np.int64))
                seen[lang] += np.bincount(letter_triples(text), minlength=SLOTS)
        for lang, n in seen.items():
            slots = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(slots), pa.string()), pa.array(slots), pa.array(n[slots])], names=["lang", "slot", "n"]
            )

    rows = docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
    counts = rows.mapInArrow(run, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toPandas()
    table = counts.pivot(index="slot", columns="lang", values="n").reindex(range(SLOTS)).fillna(0)
    return table[sorted(table.columns)]


def fit_shares(likelihood: np.ndarray, counts: np.ndarray, rounds: int = 20) -> tuple[np.ndarray, float]:
    """Shares of the columns of ``likelihood`` (by expectation-maximisation) and the log-likelihood."""
    shares = np.full(likelihood.shape[1], 1 / likelihood.shape[1])
    for _ in range(rounds):
        shares = shares * ((counts / (likelihood @ shares)) @ likelihood) / counts.sum()
    return shares, float(counts @ np.log(likelihood @ shares))


def languages_of(slots: np.ndarray, likelihood: np.ndarray, log_likelihood: np.ndarray, penalty: float) -> dict[int, float]:
    """The languages (columns) of a text and their shares.

    Starts from the likeliest single language and adds one at a time while the log-likelihood gains
    more than ``penalty`` times the logarithm of the text's length.  The log-likelihood is concave
    in the shares, so its slope bounds the gain, and most texts need no further step.
    """
    counts = np.bincount(slots, minlength=len(likelihood))
    at = np.flatnonzero(counts)
    counts = counts[at].astype(float)
    single = counts @ log_likelihood[at]
    chosen, shares = [int(single.argmax())], np.ones(1)
    value, price = float(single.max()), penalty * np.log(len(slots) + 1)
    rows = likelihood[at]
    while len(chosen) < likelihood.shape[1]:
        slope = (counts / (rows[:, chosen] @ shares)) @ rows - counts.sum()
        slope[chosen] = 0
        following = int(slope.argmax())
        if slope[following] <= price:
            break
        more, gained = fit_shares(rows[:, [*chosen, following]], counts)
        if gained - value <= price:
            break
        chosen, shares, value = [*chosen, following], more, gained
    return dict(zip(chosen, shares.tolist(), strict=True))


def identify_languages(docs: DataFrame, counts: pd.DataFrame, penalty: float = 6.0, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred``, its share ``score`` and ``languages`` (all shares) to ``docs``.

    ``counts`` come from ``learn_languages``.  The whole text counts, whatever its length.  Null
    texts, texts without a letter and all texts if no language was learned are ``und`` with score
    0.  Columns of those names in ``docs`` are replaced; all others are kept.
    """
    names = list(counts.columns)
    smooth = (counts.to_numpy(float) + 0.5) / (counts.to_numpy(float).sum(0) + 0.5 * SLOTS)
    logs = np.log(smooth)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            best, scores, shares = [], [], []
            for text in b.column(text_col).to_pylist():
                slots = letter_triples(text or "")
                found = languages_of(slots, smooth, logs, penalty) if len(slots) and names else {}
                top = max(found, key=found.get, default=None)
                best.append(UNDETERMINED if top is None else names[top])
                scores.append(min(1.0, found.get(top, 0.0)))
                shares.append([(names[k], v) for k, v in found.items()])
            yield pa.RecordBatch.from_arrays(
                [*b.columns, pa.array(best, pa.string()), pa.array(scores, pa.float64()), pa.array(shares, pa.map_(pa.string(), pa.float64()))],
                names=[*b.schema.names, "lang_pred", "score", "languages"],
            )

    rows = docs.drop("lang_pred", "score", "languages")
    added = "lang_pred string, score double, languages map<string,double>"
    schema = rows.limit(0).selectExpr("*", *(f"cast(null as {x.split(' ')[1]}) as {x.split(' ')[0]}" for x in added.split(", "))).schema
    return rows.mapInArrow(run, schema)

"""Pack token streams into training sequences, in order, cutting where it hurts least."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.tokens import by_bytes, shared_tokenizer

# Costs in tokens: what a cut adds to the padding it avoids.
DOCUMENT_END, SENTENCE_END, ANYWHERE, SEQUENCE = 0, 2, 40, 16
SENTENCE_MARKS = (".", "!", "?")


def cheapest_cuts(places: np.ndarray, penalty: np.ndarray, size: int) -> list[int]:
    """Indexes into ``places`` of the cuts with the least padding plus penalties.

    ``places`` are rising token positions, from 0 to the end, no two further apart than ``size``.
    A sequence from one cut to the next is padded to ``size``, or not at all if its length is a
    power of two.  The padding is linear in the start, so the best start for each end is the
    minimum of a sliding window, kept in a monotone queue; powers of two are looked up besides.
    """
    n = len(places)
    exact: dict[int, list[int]] = {}
    for power in range(size.bit_length() - 1):
        at = np.searchsorted(places, places - (1 << power))
        for j in np.flatnonzero((places[at] == places - (1 << power)) & (at < np.arange(n))).tolist():
            exact.setdefault(j, []).append(int(at[j]))
    pos, cost = places.tolist(), penalty.tolist()
    best, back = [0] * n, [0] * n
    queue: deque[tuple[int, int]] = deque([(pos[0], 0)])  # (cost so far + position, index)
    for j in range(1, n):
        while pos[j] - pos[queue[0][1]] > size:
            queue.popleft()
        value, i = queue[0]
        value += size - pos[j]
        for k in exact.get(j, ()):
            if best[k] < value:
                value, i = best[k], k
        best[j], back[j] = value + cost[j] + SEQUENCE, i
        entry = best[j] + pos[j]
        while queue and queue[-1][0] >= entry:
            queue.pop()
        queue.append((entry, j))
    cuts = [n - 1]
    while cuts[-1]:
        cuts.append(back[cuts[-1]])
    return cuts[::-1]


def _places(ids: np.ndarray, ends: np.ndarray, marks: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places to cut and their penalties: document ends, sentence ends, and others where none is near."""
    sentences = np.flatnonzero(np.isin(ids, marks)) + 1
    grid = np.arange(0, len(ids), size // 8)
    good = np.union1d(sentences, ends)
    gap = np.searchsorted(good, grid) == np.searchsorted(good, grid + size // 8)
    places = np.union1d(np.union1d(good, grid[gap]), [0, len(ids)])
    cost = np.full(len(places), ANYWHERE)
    cost[np.isin(places, sentences)] = SENTENCE_END
    cost[np.isin(places, ends)] = DOCUMENT_END
    return places, cost


def pack(
    docs: DataFrame,
    spec: str,
    end_id: int,
    size: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    at_once: int = 400_000,
) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``size`` tokens (a power of two).

    ``spec`` is the text of the vocabulary's JSON file; each document's ids are followed by
    ``end_id``, so null and empty texts are one token.  Columns: ``id_col``, ``start`` (ids of the
    document before the piece), ``length``, ``ids`` (little-endian unsigned 32-bit), ``doc_tokens``,
    ``sequence_id`` and ``offset`` in the sequence.  Documents keep the order of the input; a
    repeated row is packed again.  Each task packs its own part of the input, ``at_once`` tokens at
    a time, carrying the open end on, so memory is bounded and no rows are shuffled.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(spec)
        marks = np.unique([np.frombuffer(x, "<u4")[-1] for m in SENTENCE_MARKS for x in tokenizer.ids([m, f"a{m}"])])
        task = TaskContext.get()
        number = (task.partitionId() if task else 0) << 33
        end = np.array([end_id], "<u4").tobytes()
        # Documents not yet packed: id, ids, ids packed before.
        wait: list[tuple[object, bytes, int]] = []
        waiting = 0

        def packed(last: bool) -> pa.RecordBatch:
            nonlocal wait, waiting, number
            raw = b"".join(x[skip * 4 :] for _, x, skip in wait)
            ids = np.frombuffer(raw, "<u4")
            ends = np.cumsum([len(x) // 4 - skip for _, x, skip in wait])
            places, penalty = _places(ids, ends, marks, size)
            cuts = places[cheapest_cuts(places, penalty, size)]
            if not last:  # the last cuts depend on what follows
                cuts = cuts[: max(2, np.searchsorted(cuts, len(ids) - 4 * size))]
            bounds = np.union1d(cuts, ends[ends < cuts[-1]])
            first, after = bounds[:-1], bounds[1:]
            owner = np.searchsorted(ends, first, side="right")
            begins = np.concatenate([[0], ends[:-1]])
            skips = np.array([skip for *_, skip in wait])
            sequence = np.searchsorted(cuts, first, side="right") - 1
            out = pa.RecordBatch.from_arrays(
                [
                    pa.array([wait[i][0] for i in owner.tolist()], kind),
                    pa.array(first - begins[owner] + skips[owner], pa.int64()),
                    pa.array(after - first, pa.int64()),
                    pa.array([raw[a * 4 : b * 4] for a, b in zip(first.tolist(), after.tolist())], pa.binary()),
                    pa.array([len(wait[i][1]) // 4 for i in owner.tolist()], pa.int64()),
                    pa.array(number + sequence, pa.int64()),
                    pa.array(first - cuts[sequence], pa.int64()),
                ],
                names=["id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
            )
            number += len(cuts) - 1
            done = int(np.searchsorted(ends, cuts[-1], side="right"))
            wait = wait[done:]
            if wait:
                doc, x, skip = wait[0]
                wait[0] = (doc, x, skip + int(cuts[-1] - begins[done]))
            waiting = len(ids) - int(cuts[-1])
            return out

        kind = None
        for b in batches:
            kind, at = b.column(0).type, 0
            names = b.column(0).to_pylist()
            for group in by_bytes(b.column(1).to_pylist()):
                for x in tokenizer.ids(group):
                    wait.append((names[at], x + end, 0))
                    waiting += len(x) // 4 + 1
                    at += 1
                    while waiting >= at_once:
                        yield packed(last=False)
        if wait:
            yield packed(last=True)

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
    return rows.mapInArrow(run, schema).withColumnRenamed("id", id_col)

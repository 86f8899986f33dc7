"""Count the tokens of whole texts without ever holding their ids in a table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.tokens import PIECE, by_bytes, shared_tokenizer

CUT = 200_000


def safe_parts(text: str, size: int = CUT) -> list[str]:
    """``text`` in parts of about ``size`` characters, cut only where no token reaches across.

    A stretch without such a place stays whole, however long.
    """
    parts, start = [], 0
    if len(text) > size:
        for piece in PIECE.finditer(text):
            if piece.end() - start >= size:
                parts.append(text[start : piece.end()])
                start = piece.end()
    return [*parts, text[start:]]


def count_tokens(docs: DataFrame, spec: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: ``id_col``, ``n_bytes`` of its UTF-8 text and ``n_tokens``.

    ``spec`` is the text of the vocabulary's JSON file, which travels with the tasks.  No begin or
    end tokens are added; special tokens written in a text count as one token, the library's
    default.  Null and empty texts have 0 bytes and 0 tokens; repeated rows are counted each.
    Tasks hand texts over in batches of similar size in bytes, and long texts in parts.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(spec)
        for b in batches:
            counts: list[int] = []
            parts: list[str] = []
            owners: list[int] = []
            for i, text in enumerate(b.column(1).to_pylist()):
                counts.append(0)
                for part in safe_parts(text or ""):
                    parts.append(part)
                    owners.append(i)
            ids = (x for group in by_bytes(parts) for x in tokenizer.ids(group))
            for i, x in zip(owners, ids, strict=True):
                counts[i] += len(x) // 4
            yield pa.RecordBatch.from_arrays(
                [b.column(0), b.column(2), pa.array(counts, pa.int64())], names=["id", "n_bytes", "n_tokens"]
            )

    rows = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).alias("text"),
        F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"),
    )
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(run, f"id {kind}, n_bytes long, n_tokens long").withColumnRenamed("id", id_col)

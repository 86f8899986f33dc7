"""Merkle manifests: one root digest for a whole table, and a witness for each of its rows.

Rows are leaves.  Each group of rows is a tree of its own, and the groups' roots are the leaves of
one more tree.  A row's witness holds its siblings' digests up to the root, so a single row can be
checked against the root without the rest of the table.

Blocks of consecutive leaves are closed in parallel.  Within a block, leaves are appended in order:
each open subtree keeps the partial witnesses of its leaves, and every run of siblings that is
complete extends them.  The roots of the blocks are then appended in the same way, as leaves of the
levels above, until one is left.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerkit.llm.storage import stored

WIDTH = 8
LEVELS = 4  # of the part of a tree that one task closes
WITNESS = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
WITNESS_DDL = "array<struct<before:string,after:string>>"


def record_digest(*fields: Column) -> Column:
    """SHA-256 (lower-case hex) of a record: each field's length in UTF-8 bytes, a colon and its text.

    A null field is written ``-``, so it differs from an empty one.
    """
    texts = [f.cast("string") for f in fields]
    shown = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*shown), 256)


def folded(digest: Column, witness: Column) -> Column:
    """The root that ``digest`` leads to, given the siblings in ``witness``."""
    return F.aggregate(witness, digest, lambda d, w: F.sha2(F.concat(w["before"], d, w["after"]), 256))


class OpenSubtrees:
    """The lowest ``levels`` levels of a tree, built by appending leaves from left to right."""

    def __init__(self, levels: int) -> None:
        self.runs: list[list[tuple[str, int, int]]] = [[] for _ in range(levels + 1)]
        self.witnesses: list[list[dict[str, str]]] = []

    def append(self, digest: str) -> None:
        leaf = len(self.witnesses)
        self.witnesses.append([])
        self.runs[0].append((digest, leaf, leaf + 1))
        for level in range(len(self.runs) - 1):
            if len(self.runs[level]) < WIDTH:
                break
            self._close(level)

    def _close(self, level: int) -> None:
        """Join the run of siblings at ``level``; the leaves below each get the others as witnesses."""
        run, self.runs[level] = self.runs[level], []
        digests = [digest for digest, *_ in run]
        for i, (_, first, end) in enumerate(run):
            siblings = {"before": "".join(digests[:i]), "after": "".join(digests[i + 1 :])}
            for witness in self.witnesses[first:end]:
                witness.append(siblings)
        self.runs[level + 1].append((sha256("".join(digests).encode()).hexdigest(), run[0][1], run[-1][2]))

    def finish(self) -> list[list[dict[str, str]]]:
        """Close the runs that are not full, and return each leaf's witness."""
        for level in range(len(self.runs) - 1):
            if self.runs[level]:
                self._close(level)
        return self.witnesses


def height(leaves: int) -> int:
    """Levels above ``leaves`` leaves; a lone one is its own root."""
    levels = 0
    while WIDTH**levels < leaves:
        levels += 1
    return levels


def _closing(levels: int) -> Callable[[pa.Table], pa.Table]:
    """A function that adds ``witness`` to the nodes of one block, which has at most ``levels`` levels."""

    def close(block: pa.Table) -> pa.Table:
        block = block.sort_by("at")
        subtrees = OpenSubtrees(min(levels, height(block["n"][0].as_py())))
        for digest in block["digest"].to_pylist():
            subtrees.append(digest)
        return block.append_column("witness", pa.array(subtrees.finish(), WITNESS))

    return close


def _numbered(rows: DataFrame) -> DataFrame:
    """Add ``at``, a row's place in its tree by ``id`` and digest, and ``n``, the tree's rows.

    Rows are sorted across tasks, so a tree of any size is numbered in parallel.
    """
    order = ["tree", "id", "digest"]
    row = F.monotonically_increasing_id()  # the task's number, then the row's within the task
    placed = stored(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("row", row), "manifest-order")
    placed = placed.withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("t")
    before = tree.orderBy("p").rowsBetween(Window.unboundedPreceding, -1)
    parts = placed.groupBy(F.col("tree").alias("t"), F.col("part").alias("p")).agg(F.min("row").alias("first"), F.count("*").alias("rows"))
    starts = parts.select("t", "p", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("ahead"), "first", F.sum("rows").over(tree).alias("n"))
    at = (F.col("row") - F.col("first") + F.col("ahead")).alias("at")
    return placed.join(starts, F.col("tree").eqNullSafe(F.col("t")) & (F.col("part") == F.col("p"))).select("tree", at, "n", "digest", "kept")


def _witnessed(nodes: DataFrame) -> DataFrame:
    """Add ``witness``, up to the root of each node's tree, and that ``root``."""
    size = WIDTH**LEVELS
    blocks = nodes.withColumn("block", F.floor(F.col("at") / size))
    fields = [(f.name, f.dataType.simpleString()) for f in blocks.schema]
    ddl = ", ".join(f"`{name}` {kind}" for name, kind in [*fields, ("witness", WITNESS_DDL)])
    closed = stored(blocks.groupBy("tree", "block").applyInArrow(_closing(LEVELS), ddl), "manifest-blocks")
    root = folded(F.col("digest"), F.col("witness")).alias("root")
    if closed.where(F.col("n") > size).isEmpty():
        return closed.select("tree", "at", "digest", "kept", "witness", root)
    tops = closed.where(F.col("at") % size == 0).select(
        "tree", F.col("block").alias("at"), F.ceil(F.col("n") / size).alias("n"), root.alias("digest"), F.lit(None).cast("int").alias("kept")
    )
    above = _witnessed(tops).select(F.col("tree").alias("t"), F.col("at").alias("b"), "root", F.col("witness").alias("rest"))
    return closed.join(stored(above, "manifest-tops"), F.col("tree").eqNullSafe(F.col("t")) & (F.col("block") == F.col("b"))).select(
        "tree", "at", "digest", "kept", F.concat("witness", "rest").alias("witness"), "root"
    )


def prove(records: DataFrame, digest_col: str = "leaf", id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """The rows of ``records`` with ``subroot``, ``root`` and ``witness``.

    ``digest_col`` holds each record's digest as hex text (see :func:`record_digest`).  The rows of
    each group are the leaves of one tree, in the order of ``id_col``; nulls come first, and rows
    with equal ids are ordered by digest.  Every eight consecutive nodes have one parent, whose
    digest is that of theirs joined; a last run may be shorter.  The roots of the groups
    (``subroot``), ordered by group with null first, form one more tree, whose root is ``root``.

    ``witness`` holds, for each level from the leaf to ``root``, the digests of the siblings before
    and after, so ``folded(leaf, witness)`` is ``root`` only for an unchanged record.  Input columns
    named like these three are replaced.  An empty table gives no rows.
    """
    names = [c for c in records.columns if c not in ("subroot", "root", "witness")]
    quoted = [F.col(f"`{c}`") for c in names]
    leaves = records.select(
        F.col(f"`{group_col}`").alias("tree"), F.col(f"`{id_col}`").alias("id"), F.col(f"`{digest_col}`").alias("digest"), F.struct(*quoted).alias("kept")
    )
    trees = _witnessed(_numbered(stored(leaves, "manifest-leaves")))
    groups = trees.where("at = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("id"), F.col("root").alias("digest"), F.struct(F.col("tree").alias("g")).alias("kept"))
    top = stored(_witnessed(_numbered(groups)).select("kept.g", F.col("digest").alias("subroot"), F.col("root").alias("whole"), F.col("witness").alias("rest")), "manifest-groups")
    return trees.join(top, F.col("tree").eqNullSafe(F.col("g"))).select(
        "kept.*", "subroot", F.col("whole").alias("root"), F.concat("witness", "rest").alias("witness")
    )


def verify_received(
    docs: DataFrame, fields: tuple[str, ...], received: dict[str, str], id_col: str = "doc_id", group_col: str = "lang"
) -> DataFrame:
    """Check received records against the manifest of the original ones.

    ``docs`` holds the original ``fields`` of each record and, for those that ``received`` names,
    the column with the value that arrived.  Returns ``id_col``; ``leaf``, ``subroot`` and ``root`` of
    the originals; ``proof_sha256``, a digest of the siblings in the witness; ``folded_root``, to
    which the received record leads; and ``verified``, whether that is the root.
    """
    digest = lambda names: record_digest(*(F.col(f"`{c}`") for c in names))
    leaves = docs.select(
        F.col(id_col).alias("id"), F.col(group_col).alias("group"), digest(fields).alias("leaf"), digest([received.get(c, c) for c in fields]).alias("arrived")
    )
    siblings = F.array_join(F.transform("witness", lambda w: F.concat(w["before"], w["after"])), "")
    proofs = prove(leaves, "leaf", "id", "group").select(
        F.col("id").alias(id_col), "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"), folded(F.col("arrived"), F.col("witness")).alias("folded_root")
    )
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))

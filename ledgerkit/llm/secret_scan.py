"""Find credentials in texts, and tell widely copied examples from keys that one owner holds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerkit.llm.storage import stored

# Kind, pattern of the whole match with the secret itself as the last group, and its least length.
# Group numbers count from the one that ``_pieces`` puts around the whole match.
PATTERNS = (
    ("assign", r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    ("access", r"(AKIA[A-Z0-9]+)", 20),
    ("hex", r"([0-9a-f]{24,})", 24),
)
# Long tokens of mixed letters and digits that nothing announces.  They count as secrets only while
# few owners have them.
BARE = ("bare", r"([A-Za-z0-9+/_-]{32,})", 32)
ANY = r"(?i:password|passwd|secret|token|api_?key)[\x22']?\x20*[:=]|AKIA[A-Z0-9]{16}|[0-9a-f]{24}|[A-Za-z0-9+/_-]{32}"

# Masking looks texts up in blocks of 2**BLOCK_BITS characters.
BLOCK_BITS = 10


def _pieces(text: Column, rank: int, kind: str, pattern: str, least: int) -> Column:
    """The text cut behind each leftmost match; matches do not overlap.

    \\G ties each match to the end of the one before, so what lies between them is matched too, and
    the sizes of the pieces add up to positions.
    """
    full = rf"\G([\s\S]*?)({pattern})"
    return F.transform(
        F.regexp_extract_all(text, F.lit(full), F.lit(0)),
        lambda p, i: F.struct(
            F.lit(rank).alias("rank"),
            F.lit(kind).alias("kind"),
            i.alias("place"),
            F.length(p).alias("size"),
            F.length(F.regexp_extract(p, full, 2)).alias("whole"),
            F.regexp_extract(p, full, 3).alias("value"),
            F.lit(least).alias("least"),
        ),
    )


def _spans(pieces: DataFrame) -> DataFrame:
    """Spans in code points, ends exclusive, without bare tokens that overlap an announced secret.

    Running totals over a text's pieces keep the work in step with its length, however many
    matches it has.
    """
    end = F.sum("size").over(Window.partitionBy("id", "rank").orderBy("place")).cast("int")
    found = (
        pieces.repartition("id")
        .withColumn("end", end)
        .where("listed")
        .select("id", "repo", "owner", (F.col("end") - F.col("whole")).alias("start"), "rank", "end", "kind", "hash")
    )
    announced = F.col("rank") < len(PATTERNS)
    reached = F.max(F.when(announced, F.col("end"))).over(Window.partitionBy("id").orderBy("start", "rank"))
    following = F.expr(f"lead(if(rank < {len(PATTERNS)}, start, null)) ignore nulls over (partition by id order by start, rank)")
    placed = found.withColumns({"reached": reached, "following": following})
    apart = (F.coalesce("reached", F.lit(0)) <= F.col("start")) & (F.coalesce("following", "end") >= F.col("end"))
    return placed.where(announced | apart).drop("reached", "following")


def find_secrets(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    repo_col: str = "source",
    owner_col: str = "source",
    example_owners: int = 3,
) -> DataFrame:
    """One row per row of ``docs``: ``id_col`` and ``secrets``, its spans by start.

    Each span has ``start`` and ``end`` (code points, end exclusive), ``kind``, ``example``,
    ``rank``, the order of kinds, and ``since``, where the spans before it end.  A value is an example if at least ``example_owners`` distinct
    owners or repositories have it anywhere in ``docs``.  Announced secrets (``assign``,
    ``access``, ``hex``) are always listed; bare tokens only if they are no example, mix capitals,
    small letters and digits, and overlap no announced one.  Null and empty texts have no spans; a
    null owner counts as one owner.  ``id_col`` must be unique; other columns are not carried over.
    """
    text, value = F.col("text"), F.col("value")
    mixed = value.rlike(r"^(?=.*[A-Z])(?=.*[a-z])(?=.*[0-9])")
    pieces = (
        docs.select(
            F.col(id_col).alias("id"),
            F.col(text_col).alias("text"),
            F.coalesce(F.col(repo_col).cast("string"), F.lit("")).alias("repo"),
            F.coalesce(F.col(owner_col).cast("string"), F.lit("")).alias("owner"),
        )
        .where(text.rlike(ANY))
        .select("id", "repo", "owner", F.inline(F.concat(*(_pieces(text, k, *p) for k, p in enumerate((*PATTERNS, BARE))))))
        .withColumn("listed", (F.length(value) >= F.col("least")) & ((F.col("kind") != BARE[0]) | mixed))
        .withColumn("hash", F.xxhash64(value))
        .drop("value", "least")
    )
    found = stored(_spans(pieces), "secret-spans")
    # Copies are counted once for each owner before anything is counted for a value.
    spread = (
        found.groupBy("hash", "repo", "owner")
        .agg(F.lit(1).alias("one"))
        .groupBy("hash")
        .agg(F.greatest(F.count_distinct("repo"), F.count_distinct("owner")).alias("owners"))
        .select("hash", (F.col("owners") >= example_owners).alias("example"))
    )
    before = Window.partitionBy("id").orderBy("start", "rank").rowsBetween(Window.unboundedPreceding, -1)
    listed = (
        found.join(spread, "hash")
        .where((F.col("kind") != BARE[0]) | ~F.col("example"))
        .withColumn("since", F.coalesce(F.max("end").over(before), F.lit(0)))
        .groupBy("id")
        .agg(F.sort_array(F.collect_list(F.struct("start", "rank", "end", "kind", "example", "since"))).alias("secrets"))
    )
    empty = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,example:boolean,since:int>>")
    return (
        docs.select(F.col(id_col).alias("id"))
        .join(listed, "id", "left")
        .select(F.col("id").alias(id_col), F.coalesce("secrets", empty).alias("secrets"))
    )


def mask_secrets(text: Column, secrets: Column) -> Column:
    """``text`` with each span of ``secrets`` replaced: ``<secret>``, or ``<example-secret>`` for examples.

    Spans that overlap get one mask, that of the first.
    """

    def between(blocks: Column, start: Column, end: Column) -> Column:
        first = F.shiftright(start, BLOCK_BITS)
        around = F.array_join(F.slice(blocks, first + 1, F.shiftright(end, BLOCK_BITS) - first + 1), "")
        return F.substring(around, start - F.shiftleft(first, BLOCK_BITS) + 1, end - start)

    def masked(blocks: Column) -> Column:
        mask = lambda s: F.when(s["example"], "<example-secret>").otherwise("<secret>")
        pieces = F.transform(secrets, lambda s: F.when(s["start"] >= s["since"], F.concat(between(blocks, s["since"], s["start"]), mask(s))).otherwise(""))
        last = F.array_max(F.transform(secrets, lambda s: s["end"]))
        return F.concat(F.array_join(pieces, ""), between(blocks, last, F.length(text)))

    # As an argument of a lambda, the blocks are cut once for each text, not once for each span.
    blocks = F.regexp_extract_all(text, F.lit(rf"[\s\S]{{1,{1 << BLOCK_BITS}}}"), F.lit(0))
    return F.when(F.size(secrets) > 0, F.transform(F.array(blocks), masked)[0]).otherwise(text)

"""From raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote.  All but the last return the columns of
``documents``, so stages can be left out or run alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.jobs import END_OF_DOCUMENT, SEQUENCE_TOKENS, table, vocabulary
from ledgerkit.llm.language import UNDETERMINED, identify_languages, learn_languages
from ledgerkit.llm.mixing import mix_sources
from ledgerkit.llm.packing import pack
from ledgerkit.llm.secret_scan import find_secrets, mask_secrets
from ledgerkit.llm.shingle_join import group_similar
from ledgerkit.llm.storage import stored


def unused(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``docs`` has it."""
    while name in docs.columns:
        name += "_"
    return name


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents in which no language can be told, and name the language of the others.

    Languages are learned from all labelled documents, so that rare ones are known too.  Null texts
    and those without a letter go.
    """
    aside = {c: unused(docs, c) for c in ("lang_pred", "score", "languages") if c in docs.columns}
    judged = identify_languages(docs.withColumnsRenamed(aside), learn_languages(docs)).where(F.col("lang_pred") != UNDETERMINED)
    named = judged.withColumn("lang", F.col("lang_pred")).drop("lang_pred", "score", "languages")
    return named.withColumnsRenamed({new: c for c, new in aside.items()}).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies; texts without words are in none."""
    first = group_similar(docs).where("component_id = doc_id").select("doc_id")
    return docs.join(first, "doc_id", "left_semi").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace credentials in texts; the rest of each document stays, and so do null and empty texts."""
    spans = unused(docs, "secrets")
    found = find_secrets(docs).where(F.size("secrets") > 0).withColumnRenamed("secrets", spans)
    masked = F.when(F.col(spans).isNull(), F.col("text")).otherwise(mask_secrets(F.col("text"), F.col(spans)))
    return docs.join(found, "doc_id", "left").withColumn("text", masked).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their share of words.

    A document taken twice is in the result twice; one taken in part stays if at least half is, and
    one without words goes.  Each copy comes in a pass of its own over the documents, which are in
    random order within it, so that training sequences do not repeat a document.
    """
    times, turn = unused(docs, "times"), unused(docs, "turn")
    taken = mix_sources(docs).select("doc_id", F.round(F.try_divide("taken", "size")).cast("int").alias(times)).where(F.col(times) > 0)
    copies = docs.join(taken, "doc_id").withColumn(turn, F.explode(F.sequence(F.lit(1), F.col(times))))
    return copies.orderBy(turn, F.xxhash64("doc_id", turn)).select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut the documents' tokens into training sequences; an empty text is only its end."""
    return pack(docs, vocabulary("word_bpe_49k.json"), END_OF_DOCUMENT, SEQUENCE_TOKENS)


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_of_each_group),
    ("secrets", hide_secrets),
    ("mix", mix),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` in ``tables_dir``."""
    docs = table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), f"corpus-{name.replace(' ', '-')}")
    return docs

"""The corpus operators applied to the tables of a folder, with the settings used in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerkit.llm.language import identify_languages, learn_languages
from ledgerkit.llm.minmax_dedup import group_near_copies
from ledgerkit.llm.mixing import mix_sources
from ledgerkit.llm.neighbours import search
from ledgerkit.llm.packing import pack
from ledgerkit.llm.quality import judge_quality
from ledgerkit.llm.secret_scan import PATTERNS, find_secrets
from ledgerkit.llm.shingle_join import group_similar
from ledgerkit.llm.token_counts import count_tokens
from ledgerkit.llm.url_filter import filter_urls
from ledgerkit.llm.warc import read_records, write_bundles
from ledgerkit.llm.whitening import whiten

URL_RULES = {
    "org/": "allow",
    "example.org/es/": "block",
    "example.org/en/1": "block",
    "com/fr/": "allow",
    "com/de/": "block",
}
CONTEXT_TOKENS = 1024
SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    """The text of a vocabulary file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are good enough to train on, and the counts behind each decision."""
    return judge_quality(table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality"
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to crawl again.

    Pages live at ``/<language>/<document number>``, so the labels of documents (bad quality, or
    toxic) label the URLs that the trees learn from.
    """
    pages = table(spark, tables_dir, "pages")
    number = F.expr("try_cast(regexp_extract(url, '://[^/?#]*/[^/?#]*/([0-9]+)', 1) as bigint)")
    bad = F.greatest(1 - F.col("quality"), F.col("toxic"))
    labels = table(spark, tables_dir, "labels").select(F.col("doc_id").alias("number"), bad.alias("bad"))
    labelled = pages.select("url", number.alias("number")).join(labels, "number").select("url", "bad")
    return filter_urls(pages, URL_RULES, labelled)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive all pages, read the archives back, and report what each record holds."""
    records = read_records(write_bundles(table(spark, tables_dir, "pages")))
    sizes = records.select("id", "type", "digest", "refers_to", F.octet_length("payload").cast("long").alias("bytes"), F.sha1("payload").alias("sha1"))
    sizes = sizes.select("*", F.coalesce("refers_to", "id").alias("holder"))
    held = sizes.where("type = 'response'").select(F.col("id").alias("holder"), F.col("bytes").alias("payload_bytes"), F.col("sha1").alias("payload_digest"))
    return sizes.join(held, "holder").select(
        F.col("id").alias("page_id"), "payload_bytes", "payload_digest", F.col("type").alias("record_type"), "refers_to"
    )


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts, and which documents exceed the context."""
    counts = count_tokens(table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def held_out(doc_id: Column) -> Column:
    """A quarter of the documents, by checksum of the id, never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main language of each document, learned from the labelled ones that are not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang").withColumn("held_out", held_out(F.col("doc_id")))
    counts = learn_languages(docs.where("not held_out"))
    return identify_languages(docs.drop("lang"), counts).select("doc_id", "held_out", "lang_pred", "score")


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where documents hold credentials, with a digest of the spans that fixed patterns find."""
    announced = F.filter("secrets", lambda s: s["rank"] < len(PATTERNS))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    n = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(table(spark, tables_dir, "documents")).select(
        "doc_id",
        *(n(kind) for kind, *_ in PATTERNS),
        F.sha2(listed(announced).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
        F.exists("secrets", lambda s: ~s["example"]).alias("live"),
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mix_sources(table(spark, tables_dir, "documents"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in the packed training sequences."""
    pieces = pack(table(spark, tables_dir, "documents"), vocabulary("word_bpe_49k.json"), END_OF_DOCUMENT, SEQUENCE_TOKENS)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are near copies of each other."""
    return group_similar(table(spark, tables_dir, "documents"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents repeat another almost word for word, and which one of each group to keep."""
    return group_near_copies(table(spark, tables_dir, "documents"))


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return search(table(spark, tables_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector's coordinates on the eight main components, whitened."""
    return whiten(table(spark, tables_dir, "embeddings"))

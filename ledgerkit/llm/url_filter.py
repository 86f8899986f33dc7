"""Allow or block URLs: fixed rules first, then boosted trees on how the URL is written."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.storage import stored

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
FEATURES = (
    "url_length", "host_length", "host_labels", "depth", "longest_label", "digit_ratio", "hyphens", "other_marks",
    "entropy", "parameters", "secure", "suffix_count", "suffix_bad",
)


def host(url: Column) -> Column:
    """What follows the first ``://``, up to a slash, question mark or hash, in lower case (ASCII)."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), ascii_uppercase, ascii_lowercase)


def path(url: Column) -> Column:
    """What follows the host, up to a question mark or hash."""
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[str]) -> Column:
    """The longest of ``rules`` (host, then start of the path) that fits the host or a parent of it.

    Equally long rules are tried in alphabetical order.  The rules become one expression, so this
    is for lists of up to some hundreds.
    """
    fits = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda r: (-len(r), r), reverse=True):
        domain, slash, start = rule.partition("/")
        within = (host == domain) | host.endswith("." + domain)
        fits = F.when(within & path.startswith(slash + start), rule).otherwise(fits)
    return fits


def lexical_features(urls: DataFrame) -> DataFrame:
    """Add the features that need the URL alone to a table with ``url``, ``host`` and ``path``."""
    url = F.coalesce("url", F.lit(""))
    count = lambda text, chars: F.length(F.regexp_replace(text, f"[^{chars}]", "")).cast("double")
    size = F.greatest(F.length(url), F.lit(1)).cast("double")
    shares = F.transform(
        F.array_distinct(F.split(url, "")), lambda c: (F.length(url) - F.length(F.replace(url, c, F.lit("")))) / size
    )
    return urls.withColumns(
        {
            "url_length": F.length(url).cast("double"),
            "host_length": F.length("host").cast("double"),
            "host_labels": count(F.col("host"), ".") + 1,
            "depth": count(F.col("path"), "/"),
            "longest_label": F.array_max(F.transform(F.split("host", r"\."), F.length)).cast("double"),
            "digit_ratio": count(url, "0-9") / size,
            "hyphens": count(F.col("host"), r"\-"),
            "other_marks": count(url, "%@_~!$*+"),
            "entropy": F.aggregate(shares, F.lit(0.0), lambda a, p: a - F.when(p > 0, p * F.log2(p)).otherwise(0.0)),
            "parameters": F.size(F.regexp_extract_all(url, F.lit("[?&][^?&#]+"), F.lit(0))).cast("double"),
            "secure": url.startswith("https:").cast("double"),
            "suffix": F.regexp_extract("host", r"([^.]*\.)?[^.]*$", 0),
        }
    )


def _parts(urls: DataFrame, url_col: str) -> DataFrame:
    return urls.withColumns({"host": host(F.col(url_col)), "path": path(F.col(url_col))})


def filter_urls(
    pages: DataFrame,
    rules: dict[str, str],
    labelled: DataFrame,
    most_labelled: int = 50_000,
    trees: int = 20,
    depth: int = 4,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """One row per row of ``pages``: ``host``, ``path``, ``rule``, ``bad`` and ``verdict``.

    ``rules`` map a host and path start, such as ``example.org/shop/``, to ``allow`` or ``block``.
    Where none fits, boosted trees decide: ``block`` if the URL's probability ``bad`` is over one
    half.  They are fitted to at most ``most_labelled`` distinct URLs of ``labelled`` (``url``,
    ``bad`` as 0 or 1), chosen by hash.  Besides the URL's own features they see how often its
    suffix (the last two labels of the host) was labelled and how often bad, counted over all of
    ``labelled``, without the URL's own label while training.  If all labels agree, or there are
    none, URLs without a rule get the common label, or ``allow``.  Null URLs have an empty host and
    path.
    """
    known = stored(
        labelled.where("url is not null and bad is not null")
        .groupBy("url")
        .agg(F.max("bad").cast("double").alias("bad")),
        "labelled-urls",
    )
    all_known, all_bad = known.agg(F.count("*"), F.coalesce(F.sum("bad"), F.lit(0.0))).first()
    urls = _parts(pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url")), "url")
    if 0 < all_bad < all_known:
        by_suffix = lexical_features(_parts(known, "url")).groupBy("suffix")
        suffixes = stored(by_suffix.agg(F.count("*").alias("n"), F.sum("bad").alias("n_bad")), "labelled-suffixes")
        sample = stored(known.orderBy(F.xxhash64("url"), "url").limit(most_labelled), "training-urls")
        train = lexical_features(_parts(sample, "url"))
        prior = all_bad / all_known

        def with_suffix(df: DataFrame, own: Column, own_bad: Column) -> DataFrame:
            n = F.coalesce("n", F.lit(0)) - own
            rate = (F.coalesce("n_bad", F.lit(0.0)) - own_bad + 5 * prior) / (n + 5)
            joined = df.join(suffixes, "suffix", "left").withColumns({"suffix_count": n.cast("double"), "suffix_bad": rate})
            return VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(joined)

        trainer = GBTClassifier(labelCol="bad", maxIter=trees, maxDepth=depth, minInstancesPerNode=20, seed=11, stepSize=0.2)
        model = trainer.fit(with_suffix(train, F.lit(1), F.col("bad")).select("features", "bad"))
        judged = model.transform(with_suffix(lexical_features(urls), F.lit(0), F.lit(0.0)))
        judged = judged.withColumn("bad", vector_to_array("probability")[1])
    else:
        judged = urls.withColumn("bad", F.lit(1.0 if all_bad else 0.0))
    rule = matching_rule(F.col("host"), F.col("path"), list(rules))
    verdict = F.lit(None).cast("string")
    for r, v in rules.items():
        verdict = F.when(F.col("rule") == r, v).otherwise(verdict)
    return judged.withColumn("rule", rule).select(
        F.col("id").alias(id_col),
        "host",
        "path",
        "rule",
        "bad",
        F.coalesce(verdict, F.when(F.col("bad") > 0.5, "block").otherwise("allow")).alias("verdict"),
    )

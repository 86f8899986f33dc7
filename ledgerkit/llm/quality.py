"""Judge text quality by weak supervision: rules vote, and their accuracies are estimated from the votes."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from math import log
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerkit.llm.storage import stored
from ledgerkit.llm.text import WORD_CHAR, words


@dataclass(frozen=True)
class Rule:
    """A vote on one measure: bad outside ``fair``, good within ``good`` and none otherwise.

    Without ``good`` the rule only speaks against texts.
    """

    name: str
    measure: str
    fair: tuple[float, float]
    good: tuple[float, float] | None = None

    def vote(self) -> Column:
        x = F.expr(self.measure)
        vote = F.when(~x.between(*self.fair), 0)
        return vote.when(x.between(*self.good), 1) if self.good else vote


# Measures are SQL over the columns of ``text_measures``.
RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.1), good=(0, 0.02)),
    Rule("marks", "try_divide(n_marks, n_words)", (0, 0.45), good=(0, 0.3)),
    Rule("small_letters", "try_divide(n_small, word_chars)", (0.8, 1), good=(0.88, 1)),
    Rule("capitals", "try_divide(n_capitals, word_chars)", (0, 0.3)),
    Rule("word_length", "try_divide(word_chars, n_words)", (2, 15)),
    Rule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", (0, 0.3)),
    Rule("repeated_words", "try_divide(n_repeat_words, n_words)", (0, 0.4)),
)


def text_measures(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts over each whole text; null texts have no words.

    ``n_repeat_words`` counts the words in three-word windows found twice or more in the text.
    Windows are compared by a 64-bit hash, sorted within the row, so long texts stay near linear.
    """
    w, s = F.col("w"), F.col("s")
    windows = F.transform(
        F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(F.xxhash64(w[i], w[i + 1], w[i + 2]).alias("h"), i.alias("at"))
    )

    def twice(x: Column, i: Column) -> Column:
        return F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False))

    covered = F.aggregate(
        F.sort_array(F.transform(F.filter(s, twice), lambda x: x["at"])),
        F.struct(F.lit(-3).alias("last"), F.lit(0).alias("n")),
        lambda a, at: F.struct(at.alias("last"), (a["n"] + F.least(F.lit(3), at - a["last"])).alias("n")),
        lambda a: a["n"],
    )
    without = lambda chars: (F.length("text") - F.length(F.regexp_replace("text", chars, ""))).cast("long")
    return (
        docs.select(F.col(id_col), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
        .select(
            id_col,
            words(F.col("text")).alias("w"),
            without(r"[#*$%&|<>]").alias("n_symbols"),
            without(r"[^\p{L}\p{M}\p{N}\x20\x09-\x0D]+").alias("n_marks"),
            without(r"\p{Lu}+").alias("n_capitals"),
            without(r"\p{Ll}+").alias("n_small"),
            F.filter(F.split("text", "\n", -1), lambda x: x.rlike(WORD_CHAR)).alias("lines"),
        )
        .select(
            "*",
            F.size("w").cast("long").alias("n_words"),
            F.length(F.array_join("w", "")).cast("long").alias("word_chars"),
            F.when(F.size(w) >= 3, F.sort_array(windows)).alias("s"),
        )
        .select(
            id_col,
            "n_words",
            "word_chars",
            "n_symbols",
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
            F.size("lines").cast("long").alias("n_lines"),
            "n_marks",
            "n_capitals",
            "n_small",
        )
    )


GOOD, BAD, NONE = "good", "bad", "none"
# How often a rule votes before anything is known, on good and on bad texts.
START = {True: {GOOD: 0.6, BAD: 0.05, NONE: 0.35}, False: {GOOD: 0.2, BAD: 0.4, NONE: 0.4}}


@dataclass(frozen=True)
class VoteModel:
    """The share of good texts, and how often each rule votes good, bad or not at all on either kind."""

    prior: float
    on_good: dict[str, dict[str, float]]
    on_bad: dict[str, dict[str, float]]

    def weight(self, rule: str, vote: str) -> float:
        """What a vote adds to the log-odds that a text is good.

        A vote never counts against what it says: at worst it counts nothing, like abstaining.
        """
        gain = log(self.on_good[rule][vote] / self.on_bad[rule][vote])
        return max(0.0, gain) if vote == GOOD else min(0.0, gain)

    def posterior(self) -> Column:
        """The probability that a text is good, from its columns of votes."""
        odds = [
            F.when(F.col(r) == 1, self.weight(r, GOOD)).when(F.col(r) == 0, self.weight(r, BAD)).otherwise(0.0)
            for r in self.on_good
        ]
        return 1 / (1 + F.exp(-reduce(add, odds, F.lit(log(self.prior / (1 - self.prior))))))


def fit_votes(votes: DataFrame, rules: list[str], rounds: int = 50) -> VoteModel:
    """Estimate the model by expectation-maximisation over the counts of vote patterns.

    There are at most 3 patterns to the power of the rules, whatever the number of texts.  Votes
    are counted against all texts of a kind, those on which the rule abstains included, so a rule that
    only ever speaks against texts is judged by how much more often it does so on bad ones.
    """
    patterns = stored(votes.groupBy(*rules).agg(F.count("*").alias("n")).coalesce(1), "vote-patterns")
    model = VoteModel(0.8, dict.fromkeys(rules, START[True]), dict.fromkeys(rules, START[False]))
    shares = {"g": F.col("n") * F.col("p"), "b": F.col("n") * (1 - F.col("p"))}
    for _ in range(rounds):
        sums = [F.sum(n).alias(kind) for kind, n in shares.items()]
        for kind, n in shares.items():
            for r in rules:
                sums += [F.sum(F.when(F.col(r) == v, n)).alias(f"{kind}_{r}_{vote}") for v, vote in ((1, GOOD), (0, BAD))]
        x = patterns.withColumn("p", model.posterior()).agg(*sums).first()
        if x["g"] is None:
            break

        def outcomes(kind: str, rule: str) -> dict[str, float]:
            # Half a text more of each outcome keeps chances above 0.
            spoken = {v: (x[f"{kind}_{rule}_{v}"] or 0) + 0.5 for v in (GOOD, BAD)}
            spoken[NONE] = x[kind] + 1.5 - sum(spoken.values())
            return {v: n / (x[kind] + 1.5) for v, n in spoken.items()}

        prior = min(0.99, max(0.01, x["g"] / (x["g"] + x["b"])))
        settled = abs(prior - model.prior) < 1e-5
        model = VoteModel(prior, {r: outcomes("g", r) for r in rules}, {r: outcomes("b", r) for r in rules})
        if settled:
            break
    return model


def judge_quality(
    docs: DataFrame, rules: tuple[Rule, ...] = RULES, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per row of ``docs``: its measures, ``base_failed``, ``quality`` and ``kept``.

    A text fails outright with under 50 words or with over half of them in repeated windows.  Any
    other is kept if its posterior ``quality`` reaches ``threshold``; one bad vote alone need not
    reject it.  Null and blank texts have no words and fail.  Other columns are not carried over.
    """
    measured = stored(text_measures(docs, id_col, text_col), "text-measures")
    votes = measured.select("*", *(r.vote().alias(f"vote_{r.name}") for r in rules))
    model = fit_votes(votes, [f"vote_{r.name}" for r in rules])
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return votes.withColumns({"base_failed": failed, "quality": model.posterior()}).withColumn(
        "kept", ~F.col("base_failed") & (F.col("quality") >= threshold)
    )

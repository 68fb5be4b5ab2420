"""Document quality by weak supervision: rules vote, and their accuracies are learned.

Each rule looks at one figure of a text and votes for good, for bad, or
abstains. Nobody has labelled the documents, so expectation-maximisation
estimates how often each rule is right from how the rules agree. A document is
kept if its posterior probability of being good is high enough.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.tables import stored

#: Characters that separate words.
SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "[#*$%&|<>]"

#: Very common words of English, German, French and Spanish prose.
COMMON_WORDS = (
    "the", "of", "and", "to", "in", "is", "that", "for", "it", "was", "with", "be",
    "der", "die", "und", "den", "das", "nicht", "von", "mit", "ein", "eine", "zu", "ist",
    "le", "les", "des", "et", "une", "est", "dans", "que", "pour", "qui", "pas", "sur",
    "el", "los", "las", "del", "una", "por", "con", "se", "su", "en", "de", "la", "un",
)


@dataclass(frozen=True)
class Rule:
    """Votes good up to ``good``, bad from ``bad``, and abstains in between.

    With ``bad`` below ``good`` the directions are reversed.
    """

    figure: str
    good: float
    bad: float

    def vote(self) -> Column:
        value = F.expr(self.figure)
        good, bad = (value <= self.good, value >= self.bad) if self.good < self.bad else (value >= self.good, value <= self.bad)
        return F.when(good, 1).when(bad, -1).otherwise(0)


#: A figure that a text lacks, such as a share of no words, is null and makes its rule abstain.
RULES = (
    Rule("abs(try_divide(word_chars, n_words) - 5.5)", 2.5, 6.0),
    Rule("try_divide(n_symbols, n_words)", 0.02, 0.15),
    Rule("try_divide(n_capitals, word_chars)", 0.12, 0.4),
    Rule("try_divide(n_repeat_words, n_words)", 0.15, 0.4),
    Rule("try_divide(n_dup_lines, n_lines)", 0.05, 0.3),
    Rule("try_divide(n_common, n_words)", 0.08, 0.015),
    Rule("try_divide(n_marks, n_words)", 0.03, 0.25),
)


def with_figures(df: DataFrame, text: str) -> DataFrame:
    """Measure each text; returns ``row`` (a struct of the input's columns) and the figures.

    Words are runs of characters other than white space. ``word_chars`` counts
    their code points, ``n_repeat_words`` the words inside three-word windows
    that occur at least twice in the text, and ``n_dup_lines`` the lines with a
    word that repeat an earlier line. A null text has no words.
    """
    spaced = df.select(F.struct("*").alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    split = spaced.select(
        "row", "text", F.btrim("text", F.lit(SPACES)).alias("core"),
    ).select(
        "row", "text",
        F.when(F.col("core") == "", F.array().cast("array<string>"))
        .otherwise(F.split("core", "[\\x20\\x09-\\x0D]+")).alias("words"),
        F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("lines"),
    )
    named = split.select("*", F.transform("words", lambda w: F.xxhash64(w)).alias("names")).select(
        "row", "text", "words", "lines",
        F.expr("""slice(zip_with(
            zip_with(names, slice(names, 2, size(names)), (a, b) -> xxhash64(a, b)),
            slice(names, 3, size(names)), (ab, c) -> xxhash64(ab, c)),
            1, greatest(size(names) - 2, 0))""").alias("names"),
    )
    # Most texts repeat no window, which is cheap to see; only the others are sorted.
    windows = named.select(
        "row", "text", "words", "lines",
        F.expr("""sort_array(transform(
            if(size(array_distinct(names)) = size(names), cast(array() as array<bigint>), names),
            (name, place) -> struct(name, place)))""").alias("windows"),
    )
    repeated = windows.select(
        "*",
        F.expr("""sort_array(transform(
            filter(windows, (w, k) -> (k > 0 and windows[greatest(k - 1, 0)].name = w.name)
                or (k < size(windows) - 1 and windows[least(k + 1, size(windows) - 1)].name = w.name)),
            w -> w.place))""").alias("repeats"),
    )
    return repeated.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(repeats, struct(0L as covered, -3 as last),
            (a, place) -> struct(a.covered + least(3, place - a.last) as covered, place as last)).covered""").alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("[A-Z]")).cast("long").alias("n_capitals"),
        F.regexp_count("text", F.lit("[!|]")).cast("long").alias("n_marks"),
        F.size(F.filter("words", lambda w: w.isin(*COMMON_WORDS))).cast("long").alias("n_common"),
    )


@dataclass(frozen=True)
class VoteModel:
    """Log-odds of good: ``prior`` plus, for each rule, the entry of its vote."""

    prior: float
    odds: tuple[dict[int, float], ...]

    def posterior(self, votes: list[Column]) -> Column:
        """Probability that a text with these votes is good."""
        total = F.lit(self.prior)
        for vote, odds in zip(votes, self.odds, strict=True):
            total = total + F.when(vote == 1, odds[1]).when(vote == -1, odds[-1]).otherwise(odds[0])
        return 1 / (1 + F.exp(-total))


def fit_votes(patterns: list[tuple[tuple[int, ...], int]], rules: int, rounds: int = 50) -> VoteModel:
    """Estimate rule accuracies from how many texts show each pattern of votes.

    Starts from the majority vote and alternates between each pattern's
    posterior and the rules' vote frequencies among good and bad texts. Every
    frequency starts from a prior count of right votes, so the classes keep
    their meaning, and no patterns at all give a plain weighted vote.
    """
    good = {votes: 1 / (1 + math.exp(-2 * sum(votes))) for votes, _ in patterns}
    model = VoteModel(0.0, ())
    total = sum(n for _, n in patterns)
    strength = 1 + 0.01 * total
    for _ in range(rounds):
        share = (sum(good[v] * n for v, n in patterns) + strength) / (total + 2 * strength)
        odds = []
        for rule in range(rules):
            seen = {vote: [1 / 3, 1 / 3] for vote in (-1, 0, 1)}
            seen[1][0] += strength
            seen[-1][1] += strength
            for votes, n in patterns:
                seen[votes[rule]][0] += good[votes] * n
                seen[votes[rule]][1] += (1 - good[votes]) * n
            sums = [sum(x[k] for x in seen.values()) for k in (0, 1)]
            odds.append({vote: math.log(x[0] / sums[0]) - math.log(x[1] / sums[1]) for vote, x in seen.items()})
        model = VoteModel(math.log(share / (1 - share)), tuple(odds))
        for votes, _ in patterns:
            score = model.prior + sum(o[v] for o, v in zip(odds, votes, strict=True))
            good[votes] = 1 / (1 + math.exp(-max(-700.0, min(700.0, score))))
    return model


def judge_quality(df: DataFrame, text: str, min_words: int = 50, max_repeat_percent: int = 50,
                  threshold: float = 0.5) -> DataFrame:
    """Judge every text; returns ``row``, its figures, ``base_failed``, ``quality`` and ``kept``.

    A text with fewer than ``min_words`` words, or with more than
    ``max_repeat_percent`` percent of its words repeated, fails outright (so do
    null and empty texts). Others are kept if the learned probability
    ``quality`` is at least ``threshold``.

    The figures are stored once. What reaches the driver is the count of each
    vote pattern: at most ``3 ** len(RULES)`` rows, whatever the data.
    """
    figures = stored(with_figures(df, text), "quality-figures")
    votes = [rule.vote() for rule in RULES]
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    patterns = figures.groupBy(*(v.alias(f"vote{k}") for k, v in enumerate(votes))).count().collect()
    model = fit_votes([(tuple(p[:-1]), p[-1]) for p in patterns], len(RULES))
    return (
        figures.withColumn("base_failed", failed)
        .withColumn("quality", model.posterior(votes))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= threshold))
    )

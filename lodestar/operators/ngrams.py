"""N-gram generation, counting and scoring.

The whole model is one lazy plan: lines -> tokens -> n-gram occurrences ->
counts -> per-order sizes -> scores. Counting is a hash aggregation with a
map-side partial step, so a frequent n-gram is combined before the shuffle
rather than sent once per occurrence. Per-order figures (at most one row
per order) are joined back by broadcast, never by a window partitioned on
the order, which would put a whole vocabulary into one task.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

from lodestar.functions.text import pad_tokens, tokenize

ORDERS = (1, 2, 3)


def tokenized_lines(lines: DataFrame, text_col: str = "text") -> DataFrame:
    """Add ``tokens``: the cleaned lower-case tokens of each line."""
    return lines.withColumn("tokens", tokenize(F.col(text_col)))


def ngram_occurrences(tokenized: DataFrame, orders: tuple[int, ...] = ORDERS,
                      pad_short_lines: bool = False, keep=("line_id", "piece_no")) -> DataFrame:
    """One row per n-gram occurrence: ``keep`` columns, n, pos, ngram.

    With ``pad_short_lines`` a line of fewer than two tokens is first
    extended with empty tokens, so a blank line yields ``""`` twice and the
    bigram ``" "``, and a one-word line ``w`` yields ``w``, ``""`` and ``"w "``.
    """
    tokens = pad_tokens(F.col("tokens")) if pad_short_lines else F.col("tokens")
    # The outer form keeps Spark from testing the list's size before it, which would clean each line once more.
    words = tokenized.select(*keep, tokens.alias("__tokens")).select(*keep, "__tokens", F.posexplode_outer("__tokens").alias("__at", "__word"))
    run = [F.col("__word"), *[F.get("__tokens", F.col("__at") + k) for k in range(1, max(orders))]]
    # A run that would pass the end of the list is NULL.
    starting = F.array(*[reduce(lambda a, b: F.concat(a, F.lit(" "), b), run[:n]) for n in orders])
    # Plain strings are listed much faster than structs; their place in the list tells the order.
    found = words.select(*keep, (F.col("__at") + 1).alias("pos"), F.posexplode(starting).alias("__order", "ngram")).where("ngram is not null")
    return found.select(*keep, F.get(F.array(*map(F.lit, orders)), F.col("__order")).alias("n"), "pos", "ngram")


def ngram_counts(occurrences: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Occurrences of every distinct (``by``..., n, ngram): column ``cnt``."""
    # For keys that are all strings and numbers Spark first looks into a small table that most n-grams never get
    # into, hashing each string byte by byte. A binary key goes to the main table at once.
    counted = occurrences.groupBy(*by, "n", F.col("ngram").cast("binary").alias("ngram")).agg(F.count(F.lit(1)).alias("cnt"))
    return counted.withColumn("ngram", F.col("ngram").cast("string"))


def ngram_vocab_size(counts: DataFrame) -> DataFrame:
    """Per order: distinct n-grams (``vocab_size``) and occurrences (``total``)."""
    return counts.groupBy("n").agg(
        F.count(F.lit(1)).alias("vocab_size"),
        F.sum("cnt").cast("long").alias("total"),
    )


def _per_order(counts: DataFrame) -> DataFrame:
    # At most one row per n-gram order: a size bound that does not grow with the data.
    return F.broadcast(ngram_vocab_size(counts))


def ngram_scores(counts: DataFrame) -> DataFrame:
    """Each n-gram's count over the number of distinct n-grams of its order.

    ``fraction`` keeps the unreduced text ``cnt/vocab_size``; ``score`` is its
    value, which is not a probability and can exceed 1.
    """
    return counts.join(_per_order(counts).select("n", "vocab_size"), "n").select(
        "n", "ngram", "cnt", "vocab_size",
        F.concat_ws("/", F.col("cnt").cast("string"), F.col("vocab_size").cast("string")).alias("fraction"),
        (F.col("cnt") / F.col("vocab_size")).alias("score"),
    )


def ngram_probability(counts: DataFrame) -> DataFrame:
    """Each n-gram's share of all occurrences of its order; sums to 1 per order."""
    return counts.join(_per_order(counts).select("n", "total"), "n").select(
        "n", "ngram", "cnt", "total", (F.col("cnt") / F.col("total")).alias("probability"),
    )


def ngram_top_k(counts: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` most frequent n-grams per order, ties by n-gram ascending.

    The rank filter lets Spark keep only the best ``k`` rows per order in each
    map task before the shuffle (a partial window group limit), so the order
    partitions stay small however large the vocabulary is.
    """
    w = Window.partitionBy("n").orderBy(F.col("cnt").desc(), F.col("ngram").asc())
    return (counts.withColumn("rank", F.row_number().over(w))
                  .where(F.col("rank") <= k)
                  .select("n", F.col("rank").cast("int").alias("rank"), "ngram", "cnt"))


def ngram_lists(counts: DataFrame, entries_per_shard: int = 50_000) -> DataFrame:
    """``ngram@cnt`` entries joined by ``$`` per order and shard.

    Each order is split into ``ceil(vocab_size / entries_per_shard)`` shards
    by a hash of the n-gram, so the expected size of a list is bounded by
    ``entries_per_shard`` however large the vocabulary grows. Entries of a
    shard are in ascending binary order of the n-gram.
    """
    shards = _per_order(counts).select(
        "n", F.greatest(F.lit(1), F.ceil(F.col("vocab_size") / F.lit(entries_per_shard))).alias("n_shards"))
    keyed = counts.join(shards, "n").withColumn(
        "shard", F.pmod(F.xxhash64("ngram"), F.col("n_shards")))
    grouped = keyed.groupBy("n", "shard", "n_shards").agg(
        F.array_sort(F.collect_list(F.struct("ngram", "cnt"))).alias("items"))
    entries = F.array_join(
        F.transform("items", lambda e: F.concat(e["ngram"], F.lit("@"), e["cnt"].cast("string"))), "$")
    return grouped.select(
        "n",
        F.format_string("%05d-of-%05d", F.col("shard"), F.col("n_shards")).alias("shard"),
        entries.alias("entries"),
    )


def ngram_vocab_size_approx(occurrences: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct n-grams per order estimated with HyperLogLog++ in one pass.

    The sketch is merged map-side, so no n-gram is shuffled. With the
    default relative standard deviation of 1%, a 5% error is five
    standard deviations away.
    """
    return occurrences.groupBy("n").agg(
        F.approx_count_distinct("ngram", rsd).alias("vocab_size_est"),
        F.count(F.lit(1)).alias("total"),
    )


def ngram_heavy_hitters(occurrences: DataFrame, phi: float = 0.001, eps: float = 0.0002) -> DataFrame:
    """N-grams holding at least ``phi`` of their order's occurrences.

    One pass builds a frequent-items sketch per order, merged map-side, so no
    n-gram is shuffled. ``cnt_est`` is the sketch's estimate: never below the
    true count, and above it by less than ``eps`` of the order's occurrences.
    So every n-gram that holds ``phi`` is returned, and none below ``phi - eps``.
    """
    k = int(math.ceil(2.0 / (phi - eps)))
    tracked = 1
    while tracked < 8.0 / eps:
        tracked *= 2
    if tracked > 1_000_000:
        raise ValueError(f"eps={eps} needs a sketch of {tracked} items; 1,000,000 is the most that can be tracked")
    totals = occurrences.groupBy("n").agg(
        F.count(F.lit(1)).alias("total"),
        F.expr(f"approx_top_k(ngram, {k}, {tracked})").alias("top"),
    )
    found = totals.select("n", "total", F.inline("top"))
    return found.where(F.col("count") >= F.lit(phi) * F.col("total")).select(
        "n", F.col("item").alias("ngram"), F.col("count").alias("cnt_est"))


def split_context(ngram: Column) -> tuple[Column, Column]:
    """(first two tokens, last token) of a trigram."""
    return F.substring_index(ngram, " ", 2), F.substring_index(ngram, " ", -1)


def source_stats(tokenized: DataFrame) -> DataFrame:
    """Per source: lines (blank ones included), tokens and distinct tokens.

    Distinct tokens are counted in two steps, (source, token) first and then
    per source, so a source holding a large share of the corpus is spread over
    many tasks instead of being deduplicated in one.
    """
    lines = tokenized.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.sum(F.size("tokens")).cast("long").alias("n_tokens"),
    )
    distinct = (tokenized.select("source", F.explode("tokens").alias("token"))
                .groupBy("source", "token").agg(F.count(F.lit(1)).alias("c"))
                .groupBy("source").agg(F.count(F.lit(1)).alias("n_distinct_tokens")))
    return lines.join(distinct, "source", "left").select(
        "source", "n_lines", "n_tokens",
        F.coalesce(F.col("n_distinct_tokens"), F.lit(0)).cast("long").alias("n_distinct_tokens"))


def compare_models(stored: DataFrame, fresh: DataFrame) -> DataFrame:
    """N-grams whose count over vocabulary size differs between two models.

    ``stored`` and ``fresh`` each have ``n, ngram, cnt, vocab_size``. The
    result has both sides' figures and ``status``: ``changed`` when both
    hold the n-gram with unequal fractions, ``only_stored`` or
    ``only_fresh`` when one lacks it. Fractions are compared exactly, by
    cross-multiplying in 38-digit decimals, so no rounding can hide or invent
    a change. One full outer join on (n, ngram) does the whole comparison.
    """
    s = stored.select("n", "ngram", F.col("cnt").alias("stored_cnt"), F.col("vocab_size").alias("stored_vocab_size"))
    f = fresh.select("n", "ngram", F.col("cnt").alias("fresh_cnt"), F.col("vocab_size").alias("fresh_vocab_size"))
    # The n-gram comes first, since sorting compares whole rows wherever the first key is equal, as ``n`` nearly always is.
    both = s.join(f, ["ngram", "n"], "full_outer")

    def wide(c: str) -> Column:
        return F.col(c).cast("decimal(20,0)")

    differs = (wide("stored_cnt") * wide("fresh_vocab_size")) != (wide("fresh_cnt") * wide("stored_vocab_size"))
    status = (F.when(F.col("fresh_cnt").isNull(), F.lit("only_stored"))
               .when(F.col("stored_cnt").isNull(), F.lit("only_fresh"))
               .when(differs, F.lit("changed")))
    return both.select("n", "ngram", "stored_cnt", "stored_vocab_size", "fresh_cnt", "fresh_vocab_size",
                       status.alias("status")).where(F.col("status").isNotNull())


def collocations(counts: DataFrame) -> DataFrame:
    """(bigram, cnt, first_cnt, second_cnt, pmi): how much more often two words are neighbours than by chance.

    ``pmi`` is the base-2 logarithm of the bigram's share of all bigrams over
    the product of its words' shares of all words. ``counts`` is read several
    times, so it should be a stored table. Only the two totals, one number per
    order, pass through the driver.
    """
    totals = counts.agg(*[F.sum(F.when(F.col("n") == n, F.col("cnt"))).alias(f"n{n}") for n in (1, 2)]).first()
    words = counts.where(F.col("n") == 1)
    first = words.select(F.col("ngram").alias("first"), F.col("cnt").alias("first_cnt"))
    second = words.select(F.col("ngram").alias("second"), F.col("cnt").alias("second_cnt"))
    pairs = counts.where(F.col("n") == 2).select(
        F.col("ngram").alias("bigram"), "cnt",
        F.substring_index("ngram", " ", 1).alias("first"), F.substring_index("ngram", " ", -1).alias("second"))
    share = F.col("cnt") / F.lit(totals["n2"])
    by_chance = (F.col("first_cnt") / F.lit(totals["n1"])) * (F.col("second_cnt") / F.lit(totals["n1"]))
    return pairs.join(first, "first").join(second, "second").select(
        "bigram", "cnt", "first_cnt", "second_cnt", F.log2(share / by_chance).alias("pmi"))


def compare_runs(lines: DataFrame, old_run: str, new_run: str) -> DataFrame:
    """N-grams whose score differs between two exported runs of a corpus, or that only one run holds.

    ``lines`` are parsed model lines with ``corpus`` and ``run``. Both runs are
    gathered by one aggregate, so no join is needed; repeated lines keep the
    largest count, then the largest vocabulary. Scores are compared exactly, as
    products in 38-digit decimals.
    """
    figures = F.struct("cnt", "vocab_size")
    both = (
        lines.where(F.col("valid") & F.col("run").isin(old_run, new_run)).groupBy("corpus", "n", "ngram")
        .agg(F.max(F.when(F.col("run") == old_run, figures)).alias("old"), F.max(F.when(F.col("run") == new_run, figures)).alias("new")))

    def wide(c: str) -> Column:
        return F.col(c).cast("decimal(19,0)")

    same = wide("old.cnt") * wide("new.vocab_size") == wide("new.cnt") * wide("old.vocab_size")
    sides = [c for side in ("old", "new") for c in (
        F.col(f"{side}.cnt").alias(f"{side}_cnt"), F.col(f"{side}.vocab_size").alias(f"{side}_vocab_size"),
        (F.col(f"{side}.cnt") / F.col(f"{side}.vocab_size")).alias(f"{side}_score"))]
    return both.where(~F.coalesce(same, F.lit(False))).select("corpus", "n", "ngram", *sides)


def monthly_trends(counts: DataFrame) -> DataFrame:
    """Each n-gram's share of its month against its share of all earlier months.

    ``counts`` holds ``cnt`` per (month, n, ngram). ``earlier_share`` is 0 for a
    new n-gram and NULL in the first month that has its order. An n-gram has at
    most one row a month, so the running sums sort short groups.
    """
    def before(*keys: str) -> WindowSpec:
        return Window.partitionBy(*keys).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)

    # One row per month and order: the calendar bounds the size, not the data.
    totals = counts.groupBy("month", "n").agg(F.sum("cnt").alias("total"))
    totals = totals.withColumn("earlier_total", F.sum("total").over(before("n")))
    # The n-gram comes first, since sorting compares whole rows wherever the first key is equal, as ``n`` nearly always is.
    earlier = F.coalesce(F.sum("cnt").over(before("ngram", "n")), F.lit(0))
    shares = counts.withColumn("earlier", earlier).join(F.broadcast(totals), ["month", "n"]).select(
        "month", "n", "ngram", "cnt", (F.col("cnt") / F.col("total")).alias("share"),
        (F.col("earlier") / F.col("earlier_total")).alias("earlier_share"))
    return shares.withColumn("growth", F.col("share") / F.nullif("earlier_share", F.lit(0.0)))

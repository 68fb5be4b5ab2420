"""Mixing sources to target weights by temperature.

A source's weight is its share of all tokens raised to an exponent and
normalised: 1 keeps the shares, 0 makes all sources equal. The exponent is found
by bisection, as the smallest one that meets a limit on how often a source is
repeated, or the one that gives a wanted entropy. The weights are then realised
exactly, not drawn at random: each source is read in permuted blocks, again and
again, until its token budget is spent.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from lodestar.llm.tables import stored

#: Tokens in a block, on average.
BLOCK_TOKENS = 1 << 20


def weights_at(tokens: dict, exponent: float) -> dict:
    """Normalised weight of each source at an exponent."""
    total = sum(tokens.values())
    raised = {source: (n / total) ** exponent if n else 0.0 for source, n in tokens.items()}
    scale = sum(raised.values())
    return {source: r / scale for source, r in raised.items()}


def entropy(weights: dict) -> float:
    """Entropy of the weights in bits."""
    return -sum(w * math.log2(w) for w in weights.values() if w)


def repeats(tokens: dict, exponent: float) -> float:
    """How often the most repeated source is read while the least repeated one is read once."""
    weights = weights_at(tokens, exponent)
    passes = [weights[s] / n for s, n in tokens.items() if n]
    return max(passes) / min(passes)


def bisect_exponent(reached: Callable[[float], bool], steps: int = 50) -> float:
    """The smallest exponent from 0 to 1 for which ``reached`` holds; it holds from there on."""
    low, high = 0.0, 1.0
    if reached(low):
        return low
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (low, middle) if reached(middle) else (middle, high)
    return high


def mixing_passes(tokens: dict, max_repeats: float = 2.0, target_entropy: float | None = None,
                  budget: int | None = None) -> dict:
    """How many times to read each source.

    With ``target_entropy`` (bits) the exponent is the smallest whose weights have at
    most that entropy; otherwise the smallest that repeats no source more than
    ``max_repeats`` times. Without a ``budget`` in tokens, the least repeated
    source is read exactly once, so that nothing is left out.
    """
    tokens = {source: n for source, n in tokens.items() if n}
    if not tokens:
        return {}
    if target_entropy is None:
        exponent = bisect_exponent(lambda a: repeats(tokens, a) <= max_repeats)
    else:
        exponent = bisect_exponent(lambda a: entropy(weights_at(tokens, a)) <= target_entropy)
    weights = weights_at(tokens, exponent)
    if budget is None:
        budget = max(n / weights[source] for source, n in tokens.items())
    return {source: _without_rounding(weights[source] * budget / n) for source, n in tokens.items()}


def _without_rounding(passes: float) -> float:
    """The whole number within 1e-9, if there is one: a source meant to be read once must not end just short of it."""
    return float(round(passes)) if abs(passes - round(passes)) <= 1e-9 else passes


def mix_sources(df: DataFrame, source: str, tokens: str, seed: int = 0, block_tokens: int = BLOCK_TOKENS,
                **targets) -> DataFrame:
    """Repeat or cut the sources of ``df`` to their target weights (see ``mixing_passes``).

    ``tokens`` names the column with each row's number of tokens; null counts as 0. Returns ``row`` (a struct
    of the input's columns), ``pass`` (from 0), ``block`` and ``turn``: sorting by ``pass`` and ``turn`` gives
    the blocks of all sources in a permuted order, another one for each pass.

    A source's last pass stops where its token budget is spent: it takes whole blocks in permuted order and,
    of the block that would exceed the budget, the rows that begin within it. Null is a source of its own,
    and a source without tokens is read once. An empty input gives no rows.

    Sources are few, so their token counts are held on the driver. Each is dealt into blocks of about
    ``block_tokens``, so a dominant source never meets in one task.
    """
    counted = stored(
        df.select(
            F.struct("*").alias("row"), F.col(source).cast("string").alias("source"),
            F.coalesce(F.col(tokens), F.lit(0)).cast("long").alias("tokens"),
            F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("draw"),
        ), "mixing")
    totals = {r["source"]: r["tokens"] for r in counted.groupBy("source").agg(F.sum("tokens").alias("tokens")).collect()}
    passes = {s: 1.0 for s in totals} | mixing_passes(totals, **targets)
    plan = df.sparkSession.createDataFrame(
        [(k, s, int(p), int((p - int(p)) * totals[s]), max(1, round(totals[s] / block_tokens)))
         for k, (s, p) in enumerate(passes.items())],
        "key int, source string, full int, budget long, blocks long")
    dealt = (
        counted.alias("c").join(F.broadcast(plan).alias("p"), F.col("c.source").eqNullSafe(F.col("p.source")))
        .select("key", F.pmod("draw", "blocks").alias("block"), "row", "tokens", "draw", "full", "budget")
    )
    turn = W.partitionBy("key").orderBy(F.xxhash64(F.lit(seed), "key", "full", "block"), "block")
    blocks = dealt.groupBy("key", "block", "full").agg(F.sum("tokens").alias("size")).select(
        "key", "block", "size", (F.sum("size").over(turn.rowsBetween(W.unboundedPreceding, 0)) - F.col("size")).alias("before"))
    placed = dealt.join(blocks, ["key", "block"])
    crossing = (F.col("before") < F.col("budget")) & (F.col("before") + F.col("size") > F.col("budget"))
    earlier = F.sum("tokens").over(W.partitionBy("key", "block").orderBy("draw").rowsBetween(W.unboundedPreceding, 0)) - F.col("tokens")
    read = placed.where(~crossing).withColumn("more", F.col("before") < F.col("budget")).unionByName(
        placed.where(crossing).withColumn("more", F.col("before") + earlier < F.col("budget")))
    times = F.col("full") + F.col("more").cast("int")
    return read.where(times > 0).select(
        "row", "key", "block", F.explode(F.sequence(F.lit(0), times - 1)).alias("pass"),
    ).select("row", "pass", "block", F.xxhash64(F.lit(seed), "key", "pass", "block").alias("turn"))

"""Log-bilinear language model over a whole corpus, and the scores it gives to texts.

The model predicts the next word from the two before it. Every word that the
training texts hold often enough has vectors of its own, so the vocabulary grows
with the corpus; all others share one, and which of them it is follows from its
count. Probabilities over all words, unseen ones included, add up to 1.

Training runs where the texts are. Each task reads its texts once and improves a
copy of the vectors in numpy by noise-contrastive estimation; Spark averages the
copies, and the next pass starts from the average. Words of similar frequency
form a class. A word's probability is that of its class times its own within the
class, so normalising takes two small matrix products instead of a large one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from lodestar.llm.tables import stored
from lodestar.llm.wordscan import scan_words

#: Words with vectors occur at least this often in the training texts ...
LEAST_COUNT = 10
#: ... and make up more than 1 / VECTOR_WORDS of all tokens, so there are fewer than VECTOR_WORDS.
VECTOR_WORDS = 1 << 17
#: Word classes, each with about the same share of all tokens.
CLASSES = 128
#: Numbers in a vector. A bias follows them in each row.
SIZE = 16
#: Tokens scored at a time.
BLOCK = 1 << 15
#: Counts of words with more than 1 / LOOKUP_WORDS of all tokens are sent to every task,
#: so fewer than LOOKUP_WORDS are. Counts of rarer words reach the texts through a join.
LOOKUP_WORDS = 1 << 20
#: Stands for the end of a text among word hashes.
END_HASH = np.uint64(0)


@dataclass
class Tokens:
    """A column's tokens end to end: every text's words, then one end."""

    hashes: np.ndarray
    starts: np.ndarray


def scan_tokens(column: pa.Array) -> Tokens:
    """The hashed tokens of each text of the column; null is an empty text."""
    words = scan_words(column)
    return Tokens(np.insert(words.hashes, words.starts[1:], END_HASH), words.starts + np.arange(len(words.starts)))


def count_tokens(df: DataFrame, text: str) -> DataFrame:
    """Occurrences ``n`` of each token ``word`` (a hash) in all texts, counted per batch before the shuffle."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, counts = np.unique(scan_tokens(batch.column(0)).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(names.view(np.int64)), pa.array(counts)], names=["word", "n"])

    counted = df.select(F.col(text).alias("text")).mapInArrow(count, "word long, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n"))


class Lookup:
    """Values of known hashes; others get a default."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray, default: float):
        order = np.argsort(hashes)
        self.hashes, self.values, self.default = hashes[order], values[order], default

    def __call__(self, wanted: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.full(len(wanted), self.default, dtype=self.values.dtype)
        at = np.minimum(np.searchsorted(self.hashes, wanted), len(self.hashes) - 1)
        return np.where(self.hashes[at] == wanted, self.values[at], self.default).astype(self.values.dtype)


def contexts(ids: np.ndarray, starts: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of the two tokens before each token; a text begins after an ``end``."""
    before = np.concatenate(([end, end], ids))
    first, second = before[:-2].copy(), before[1:-1].copy()
    second[starts[:-1]] = end
    first[starts[:-1]] = end
    later = starts[:-1] + 1
    first[later[later < starts[1:]]] = end
    return first, second


@dataclass
class Vectors:
    """The vocabulary, most frequent first, and its vectors.

    ``rows`` holds four tables below each other: each word as the one before the
    last, as the last and as the next one, and then each class as the next one.
    """

    ids: Lookup
    end: int
    other: int
    frequency: np.ndarray
    class_of: np.ndarray
    rows: np.ndarray

    @property
    def tables(self) -> list[np.ndarray]:
        size = len(self.frequency)
        return np.split(self.rows, [size, 2 * size, 3 * size])


def start_vectors(hashes: np.ndarray, counts: np.ndarray, ends: int, others: int, seed: int = 1) -> Vectors:
    """Vectors before training: every context predicts each word by its frequency."""
    counts = np.concatenate([counts, [ends, others]]) + 1.0
    order = np.argsort(-counts, kind="stable")
    places = np.argsort(order, kind="stable")
    frequency = counts[order] / counts.sum()
    # Words in order of frequency are cut where another equal share of all tokens begins.
    share = np.floor((np.cumsum(frequency) - frequency) * CLASSES)
    class_of = np.unique(share, return_inverse=True)[1]
    size = len(frequency)
    rows = np.zeros((3 * size + class_of[-1] + 1, SIZE + 1), dtype=np.float32)
    rows[:2 * size, :SIZE] = np.random.default_rng(seed).normal(0, 0.2, (2 * size, SIZE))
    rows[2 * size:3 * size, SIZE] = np.log(frequency)
    rows[3 * size:, SIZE] = np.log(np.bincount(class_of, weights=frequency))
    ids = Lookup(np.append(hashes, END_HASH), places[:-1], places[-1])
    return Vectors(ids, int(places[-2]), int(places[-1]), frequency, class_of, rows)


class Learner:
    """One task's copy of the vectors, improved by the texts that it reads."""

    def __init__(self, start: Vectors, batch: int = 2048, noise: int = 64, rate: float = 0.1, seed: int = 1):
        self.vectors, self.batch, self.noise, self.rate = start, batch, noise, rate
        self.rows = start.rows.copy()
        self.squares = np.ones_like(self.rows)
        self.seen = np.zeros(len(self.rows))
        self.random = np.random.default_rng(seed)
        self.spread = np.cumsum(start.frequency)
        class_frequency = np.bincount(start.class_of, weights=start.frequency)
        self.noise_logs = [np.log(noise * f).astype(np.float32) for f in (start.frequency, class_frequency)]

    def _improve(self, rows: np.ndarray, steps: np.ndarray) -> None:
        """Move each row by the sum of its steps, the less the further it has moved before."""
        order = np.argsort(rows, kind="stable")
        rows = rows[order]
        firsts = np.flatnonzero(np.concatenate(([True], rows[1:] != rows[:-1])))
        own, total = rows[firsts], np.add.reduceat(steps[order], firsts)
        self.squares[own] += total ** 2
        self.rows[own] += self.rate * total / np.sqrt(self.squares[own])
        self.seen[own] += np.diff(np.append(firsts, len(rows)))

    def read(self, tokens: Tokens) -> None:
        """Learn from every token once, in random order."""
        model, size = self.vectors, len(self.vectors.frequency)
        ids = model.ids(tokens.hashes)
        first, second = contexts(ids, tokens.starts, model.end)
        order = self.random.permutation(len(ids))
        for at in range(0, len(ids), self.batch):
            picked = order[at:at + self.batch]
            before = np.concatenate([first[picked], second[picked] + size])
            context = self.rows[before].reshape(2, len(picked), -1).sum(axis=0)
            context[:, SIZE] = 1
            others = np.searchsorted(self.spread, self.random.random(self.noise)).clip(max=size - 1)
            to_context = np.zeros_like(context)
            # The same noise words teach the words' scores and, by their classes, those of the classes.
            for base, target, noise, logs in ((2 * size, ids[picked], others, self.noise_logs[0]),
                                              (3 * size, model.class_of[ids[picked]], model.class_of[others], self.noise_logs[1])):
                right, wrong = self.rows[base + target], self.rows[base + noise]
                missed = 1 / (1 + np.exp(np.einsum("bd,bd->b", right, context) - logs[target]))
                fooled = -1 / (1 + np.exp(logs[noise] - context @ wrong.T))
                to_context += missed[:, None] * right + fooled @ wrong
                self._improve(np.concatenate([base + target, base + noise]),
                              np.concatenate([missed[:, None] * context, fooled.T @ context]))
            to_context[:, SIZE] = 0
            self._improve(before, np.concatenate([to_context, to_context]))


def train_pass(df: DataFrame, text: str, start: Vectors) -> Vectors:
    """Let every task learn from its texts, and average what they learned about each row by how often they met it."""
    shared = df.sparkSession.sparkContext.broadcast(start)
    names = [f"x{k}" for k in range(SIZE + 1)]

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner(shared.value)
        for batch in batches:
            learner.read(scan_tokens(batch.column(0)))
        met = np.flatnonzero(learner.seen)
        yield pa.RecordBatch.from_arrays(
            [pa.array(met), pa.array(learner.seen[met]), *[pa.array(column) for column in learner.rows[met].T.copy()]],
            names=["place", "seen", *names])

    learned = df.select(F.col(text).alias("text")).mapInArrow(learn, "place long, seen double, " + ", ".join(f"{n} float" for n in names))
    # Fewer than 3 * VECTOR_WORDS + CLASSES rows, whatever the size of the corpus.
    means = learned.groupBy("place").agg(*[(F.sum(F.col(n) * F.col("seen")) / F.sum("seen")).cast("float").alias(n) for n in names]).toArrow()
    rows = start.rows.copy()
    rows[means["place"].to_numpy()] = np.stack([means[n].to_numpy() for n in names], axis=1)
    return replace(start, rows=rows)


def _log_share(scores: np.ndarray, own: np.ndarray) -> np.ndarray:
    """The log of each row's own item's share, when items have shares by the exponentials of their scores."""
    scores -= scores.max(axis=1, keepdims=True)
    return scores[np.arange(len(own)), own] - np.log(np.exp(scores).sum(axis=1))


def token_logs(model: Vectors, ids: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The normalised log10 probability of every token after the two before it."""
    first, second = contexts(ids, starts, model.end)
    last_but_one, last, words, classes = model.tables
    members = np.searchsorted(model.class_of, np.arange(len(classes) + 1))
    logs = np.empty(len(ids))
    for at in range(0, len(ids), BLOCK):
        own = ids[at:at + BLOCK]
        context = last_but_one[first[at:at + BLOCK]] + last[second[at:at + BLOCK]]
        context[:, SIZE] = 1
        kind = model.class_of[own]
        found = _log_share(context @ classes.T, kind)
        order = np.argsort(kind, kind="stable")
        groups = np.searchsorted(kind[order], np.arange(len(classes) + 1))
        for k in np.flatnonzero((np.diff(members) > 1) & (np.diff(groups) > 0)):
            group = order[groups[k]:groups[k + 1]]
            found[group] += _log_share(context[group] @ words[members[k]:members[k + 1]].T, own[group] - members[k])
        logs[at:at + BLOCK] = found
    return logs / np.log(10)


@dataclass
class LanguageModel:
    """What scoring needs: token counts, and the trained vectors."""

    words: DataFrame
    total: int
    distinct: int
    vectors: Vectors
    other_total: int
    other_distinct: int


def fit_language_model(df: DataFrame, text: str, passes: int = 2) -> LanguageModel:
    """Count tokens in all texts of ``df`` and train the model on them, reading them ``passes`` times.

    Null texts count as empty. Without any text, every word is equally unlikely.
    """
    words = stored(count_tokens(df, text), "token-counts")
    end = int(END_HASH.view(np.int64))
    total, distinct, ends = words.agg(
        F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.coalesce(F.sum(F.when(F.col("word") == end, F.col("n"))), F.lit(0))).first()
    often = words.where((F.col("word") != end) & (F.col("n") >= LEAST_COUNT) & (F.col("n") > total / VECTOR_WORDS)).orderBy("word").toArrow()
    hashes, counts = often["word"].to_numpy().view(np.uint64), often["n"].to_numpy()
    others = total - ends - int(counts.sum())
    vectors = start_vectors(hashes, counts, ends, others)
    for _ in range(passes):
        vectors = train_pass(df, text, vectors)
    return LanguageModel(words, total, distinct, vectors, others, distinct - (ends > 0) - len(hashes))


def score_texts(df: DataFrame, text: str, model: LanguageModel) -> DataFrame:
    """Score every whole text with the model.

    Returns ``row`` (a struct of the input's columns), ``n_tokens`` (words and
    one end), ``n_known`` (tokens that the training texts have), ``base_score``
    (log10 probability by token counts alone, each count raised by 1) and
    ``score`` (log10 probability by the model). A null text counts as empty.

    A word without vectors has the probability of all such words together, split
    among them by count plus 1, with one more share for unseen words.
    """
    known = model.words.where(F.col("n") > model.total / LOOKUP_WORDS).toPandas()
    counts = Lookup(known["word"].to_numpy(np.int64).view(np.uint64), known["n"].to_numpy(np.int64), 0)
    shared = df.sparkSession.sparkContext.broadcast((counts, model.vectors))
    base_floor = float(np.log10(model.total + model.distinct + 1))
    other_floor = float(np.log10(max(1, model.other_total + model.other_distinct + 1)))
    schema = df.select(F.struct("*").alias("row")).schema
    for name, kind in (("place", "long"), ("n_tokens", "long"), ("n_known", "long"),
                       ("base_score", "double"), ("score", "double"), ("rare", ArrayType(LongType()))):
        schema = schema.add(name, kind)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, vectors = shared.value
        for batch in batches:
            tokens = scan_tokens(batch.column(2))
            own, seen = vectors.ids(tokens.hashes), counts(tokens.hashes)
            logs = np.log10(seen + 1.0)
            model_log = token_logs(vectors, own, tokens.starts) + np.where(own == vectors.other, logs - other_floor, 0.0)
            firsts = tokens.starts[:-1]
            total = [np.add.reduceat(x, firsts) if len(firsts) else x for x in (seen > 0, logs - base_floor, model_log)]
            rare = np.flatnonzero(seen == 0)
            bounds = np.searchsorted(rare, tokens.starts).astype(np.int32)
            items = pa.array(tokens.hashes[rare].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(np.diff(tokens.starts)), pa.array(total[0].astype(np.int64)),
                 pa.array(total[1]), pa.array(total[2]), pa.ListArray.from_arrays(pa.array(bounds), items)],
                names=schema.names)

    scored = stored(
        df.select(F.struct("*").alias("row"), F.monotonically_increasing_id().alias("place"), F.col(text).alias("text"))
        .mapInArrow(score, schema), "text-scores")
    rest = model.words.where(F.col("n") <= model.total / LOOKUP_WORDS)
    late = (
        scored.select("place", F.explode("rare").alias("word"))
        .join(rest, "word")
        .groupBy("place").agg(F.count("*").alias("found"), F.sum(F.log10(F.col("n") + 1)).alias("gain"))
    )
    found, gain = F.coalesce("found", F.lit(0)), F.coalesce("gain", F.lit(0.0))
    return scored.join(late, "place", "left").select(
        "row", "n_tokens", (F.col("n_known") + found).alias("n_known"),
        (F.col("base_score") + gain).alias("base_score"), (F.col("score") + gain).alias("score"),
    )

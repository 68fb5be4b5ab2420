"""Encoding texts with a byte-pair vocabulary that marks word ends, and decoding them.

Merging never crosses the border between two tokens of a finished encoding, so the
encoding of a prefix is known once its last token is: what comes before is the
encoding of a shorter prefix. The distinct words of a task form a trie, and a
depth-first walk gives each node the last token of its prefix. Words that begin
alike share those nodes, so their common prefix is encoded once.

Sorted words are the leaves of the trie in depth-first order. The walk therefore
holds only the states of the current path, and a word may be of any length.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType
from tokenizers import Tokenizer

from lodestar.llm.arrays import concatenated, slices

#: Bytes of text encoded at a time.
SLICE_BYTES = 1 << 21
#: Encoded strings that a task remembers for its next batches, about.
REMEMBERED = 200_000


class PrefixEncoder:
    """Encodes words, given as symbols, by the merges of a tokenizer file."""

    def __init__(self, model: dict):
        vocabulary, mark = model["vocab"], model.get("end_of_word_suffix") or ""
        #: Rank of the merge that joins two tokens.
        self._ranks: dict[tuple[int, int], int] = {}
        #: Each merged token's rank and parts.
        self._made: dict[int, tuple[int, int, int]] = {}
        self._apart: dict[tuple[int, int], bool] = {}
        texts: dict[int, tuple[str, bool]] = {}
        for token, number in vocabulary.items():
            if len(token) == 1:
                texts[number] = (token, False)
            elif mark and len(token) == 1 + len(mark) and token.endswith(mark):
                texts[number] = (token[0], True)
        for rank, (left, right) in enumerate(model["merges"]):
            a, b, joined = vocabulary[left], vocabulary[right], vocabulary[left + right]
            # A token whose parts would have merged with each other's insides never comes about.
            if a in texts and b in texts and self._stay_apart(a, b, rank):
                texts[joined] = (texts[a][0] + texts[b][0], texts[b][1])
                self._made[joined] = (rank, a, b)
            self._ranks[a, b] = rank
        self._inner = {text: number for number, (text, ends) in texts.items() if not ends}
        self._final = {text: number for number, (text, ends) in texts.items() if ends} if mark else self._inner
        self._longest = max(map(len, chain(self._inner, self._final)))

    def _stay_apart(self, a: int, b: int, before: float = float("inf")) -> bool:
        """Whether no merge of a rank under ``before`` crosses the border of two tokens while they are built."""
        while True:
            if self._ranks.get((a, b), before) < before:
                return False
            rank_a, _, end = self._made.get(a, (-1, a, a))
            rank_b, start, _ = self._made.get(b, (-1, b, b))
            if rank_a == rank_b == -1:
                return True
            # Take back the later merge. Of equal ones the left merge came first.
            if rank_a > rank_b:
                a, before = end, rank_a
            else:
                b, before = start, rank_b + 1

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, tuple[int, ...]]]:
        """Each word with its tokens, in sorted order."""
        # For each length of prefix on the current path: the last token and where it starts.
        path, starts, previous = [-1], [0], ""
        apart = self._apart
        for word in sorted(words):
            size = len(word)
            shared, most = 0, min(len(previous), size) - 1
            while shared < most and word[shared] == previous[shared]:
                shared += 1
            # The last symbol of a word carries the end mark, so it is no inner node.
            del path[shared + 1:], starts[shared + 1:]
            tokens = self._inner
            for end in range(shared + 1, size + 1):
                if end == size:
                    tokens = self._final
                # Exactly one token that ends here stays apart from the prefix before it.
                for start in range(max(0, end - self._longest), end):
                    token = tokens.get(word[start:end])
                    if token is None:
                        continue
                    if not start:
                        break
                    pair = (path[start], token)
                    fits = apart.get(pair)
                    if fits is None:
                        fits = apart[pair] = self._stay_apart(*pair)
                    if fits:
                        break
                else:
                    raise ValueError(f"the vocabulary has no symbol for {word[end - 1]!r}")
                path.append(token)
                starts.append(start)
            found, at = [], size
            while at:
                found.append(path[at])
                at = starts[at]
            yield word, tuple(found[::-1])
            path.pop()
            starts.pop()
            previous = word


class StringEncoder:
    """Encodes strings without white space as the tokenizer does, remembering some of them."""

    def __init__(self, tokenizer: str):
        spec = json.loads(tokenizer)
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._words = PrefixEncoder(spec["model"])
        self._special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        self._split = re.compile("(" + "|".join(map(re.escape, sorted(self._special, key=len, reverse=True))) + ")") if self._special else None
        #: Finds the words of plain strings, whose symbols are the characters themselves.
        self._pattern = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self._known: dict[str, tuple[int, ...]] = {}

    def _words_of(self, string: str) -> list[str | int]:
        """The words in a string as the tokenizer's symbols, and special tokens by number."""
        if string.isascii() and string.isprintable() and not (self._split and self._split.search(string)):
            return self._pattern.findall(string.lower())
        found: list[str | int] = []
        for part in self._split.split(string) if self._split else [string]:
            if part in self._special:
                found.append(self._special[part])
            elif part:
                normal = self._tokenizer.normalizer.normalize_str(part)
                found += [word for word, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(normal)]
        return found

    def __call__(self, strings: list[str]) -> list[tuple[int, ...]]:
        new = {string: self._words_of(string) for string in strings if string not in self._known}
        tokens = dict(self._words.encode({word for words in new.values() for word in words if isinstance(word, str)}))
        for string, words in new.items():
            parts = [tokens[word] if isinstance(word, str) else (word,) for word in words]
            self._known[string] = parts[0] if len(parts) == 1 else tuple(chain.from_iterable(parts))
        found = [self._known[string] for string in strings]
        if len(self._known) > REMEMBERED:
            # Common strings are in every batch, so they stay.
            self._known = dict(zip(strings, found, strict=True))
        return found


def encode_texts(df: DataFrame, text: str, tokenizer: str) -> DataFrame:
    """Encode whole texts with a tokenizer, given as the content of its JSON file.

    The tokenizer's pattern must not match white space, and its special tokens
    are recognised in the text. Returns ``row`` (a struct of the input's columns)
    and ``ids``. Null and empty texts have no tokens, and an empty table gives no rows.
    """
    schema = df.select(F.struct("*").alias("row")).schema.add("ids", ArrayType(IntegerType()))
    shared = df.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = StringEncoder(shared.value)
        for batch in (part for whole in batches for part in slices(whole, 1, SLICE_BYTES)):
            strings = pc.ascii_split_whitespace(pc.fill_null(batch.column(1).cast(pa.large_string()), ""))
            distinct = strings.flatten().dictionary_encode()
            tokens = encoder(distinct.dictionary.to_pylist())
            sizes = np.array([len(t) for t in tokens] or [0], dtype=np.int64)
            values = np.fromiter(chain.from_iterable(tokens), dtype=np.int32, count=int(sizes.sum()))
            picks = distinct.indices.to_numpy()
            ends = np.concatenate(([0], np.cumsum(sizes[picks])))
            at = np.repeat((np.cumsum(sizes) - sizes)[picks] - ends[:-1], sizes[picks]) + np.arange(ends[-1])
            bounds = ends[np.asarray(strings.offsets) - strings.offsets[0].as_py()].astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(pa.array(bounds), pa.array(values[at]))], names=schema.names)

    return df.select(F.struct("*").alias("row"), F.col(text).alias("text")).mapInArrow(encode, schema)


def decode_ids(df: DataFrame, ids: str, tokenizer: str) -> DataFrame:
    """The texts of encoded rows, as a tokenizer without a decoder gives them: its tokens joined by spaces.

    Returns ``row`` (a struct of the input's columns) and ``decoded``. Null and
    empty lists give empty texts; ids that the vocabulary lacks are an error.
    """
    schema = df.select(F.struct("*").alias("row")).schema.add("decoded", "string")
    spec = json.loads(tokenizer)
    named = {**spec["model"]["vocab"], **{token["content"]: token["id"] for token in spec["added_tokens"]}}
    tokens = [token for token, _ in sorted(named.items(), key=lambda item: item[1])]
    shared = df.sparkSession.sparkContext.broadcast(tokens)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        strings = pa.array([token + " " for token in shared.value] + shared.value, pa.large_string())
        for batch in (part.slice(at, 1024) for part in batches for at in range(0, len(part), 1024)):
            lists = batch.column(1)
            bounds = np.concatenate(([0], np.cumsum(pc.fill_null(pc.list_value_length(lists), 0).to_numpy())))
            picks = lists.flatten().to_numpy().astype(np.int64)
            picks[bounds[1:][np.diff(bounds) > 0] - 1] += len(shared.value)
            decoded = concatenated(strings, picks, bounds).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column(0), decoded], names=schema.names)

    return df.select(F.struct("*").alias("row"), F.col(ids).alias("ids")).mapInArrow(decode, schema)

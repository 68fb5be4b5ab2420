"""Language identification by compression.

Text compresses best against a dictionary of its own language. Each language
gets a zstandard dictionary made of raw sample text; a text is encoded with
every dictionary and goes to the language with the smallest result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts are drawn from this many hash cells per language, so a sample never has more texts.
SAMPLE_CELLS = 512
#: Bytes of sample text in each dictionary.
DICTIONARY_BYTES = 128 * 1024
#: Compression level for every text, and further ones whose sizes are added for short texts,
#: where one level alone often gives several languages the same few bytes.
LEVEL = 6
SHORT_LEVELS = (3, 12)
SHORT_BYTES = 200
#: Prediction for a text without letters.
UNDETERMINED = "und"


def sample_texts(df: DataFrame, text: str, language: str) -> dict[str, list[str]]:
    """Up to ``SAMPLE_CELLS`` whole texts of each language.

    The texts of a language are hashed into cells and each cell gives the text
    with the smallest hash. So every text counts, and what reaches the driver is
    bounded by the number of languages. Null languages and texts are left out.
    """
    labelled = df.select(F.col(text).alias("text"), F.col(language).alias("lang")).where("text is not null and lang is not null")
    name = F.xxhash64("text")
    chosen = (
        labelled.select("lang", name.alias("name"))
        .groupBy("lang", F.pmod("name", F.lit(SAMPLE_CELLS)).alias("cell")).agg(F.min("name").alias("name"))
        .collect()
    )
    found: dict[str, dict[int, str]] = {}
    names = sorted({row.name for row in chosen})
    wanted = {(row.lang, row.name) for row in chosen}
    for row in labelled.select("lang", "text", name.alias("name")).where(F.col("name").isin(names)).dropDuplicates(["lang", "name"]).collect():
        if (row.lang, row.name) in wanted:
            found.setdefault(row.lang, {})[row.name] = row.text
    return {lang: [texts[k] for k in sorted(texts)] for lang, texts in sorted(found.items())}


def dictionary_text(texts: list[str], limit: int = DICTIONARY_BYTES) -> bytes:
    """Whole texts in lower case up to ``limit`` bytes, shortest first; a single longer text is cut to it."""
    encoded = sorted((t.lower().encode() for t in texts), key=len)
    kept, total = [], 0
    for text in encoded:
        if total + len(text) <= limit or not kept:
            kept.append(text)
            total += len(text) + 1
    return b"\n".join(kept)[:limit]


class Compressors:
    """Encoders with each language's dictionary."""

    def __init__(self, dictionaries: dict[str, bytes]):
        self.languages = list(dictionaries)
        self._coders = {
            level: [_coder(content, level) for content in dictionaries.values()]
            for level in (LEVEL, *SHORT_LEVELS)
        }

    def sizes(self, text: str) -> list[int]:
        """Bytes that the text takes with each language's dictionary, summed over levels if it is short."""
        encoded = text.lower().encode()
        levels = (LEVEL, *SHORT_LEVELS) if len(encoded) < SHORT_BYTES else (LEVEL,)
        each = [[len(coder.compress(encoded)) for coder in self._coders[level]] for level in levels]
        return [sum(sizes) for sizes in zip(*each, strict=True)]


def _coder(content: bytes, level: int) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=level)
    return zstandard.ZstdCompressor(
        level=level, dict_data=dictionary, write_content_size=False, write_checksum=False, write_dict_id=False)


def identify_language(df: DataFrame, text: str, dictionaries: dict[str, bytes], min_margin: float = 0.01) -> DataFrame:
    """Predict the language of every whole text.

    Returns ``row`` (a struct of the input's columns), ``lang_pred``, ``score``
    and ``accepted``. ``score`` is 0.5 when the two best languages tie and nears
    1 as the best one's lead grows. A lead below ``min_margin`` of the encoded
    size is too narrow to trust: ``accepted`` is then false. Ties go to the
    first language by name. A null text, one without letters, or an empty set of
    dictionaries gives ``und`` with score 0.
    """
    schema = df.select(F.struct("*").alias("row")).schema.add("lang_pred", "string").add("score", "double").add("accepted", "boolean")
    has_letter: Column = F.coalesce(F.col(text).rlike("\\p{L}"), F.lit(False))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coders = Compressors(dictionaries)
        for batch in batches:
            languages, scores, accepted = [], [], []
            for value in batch.column(1):
                value = value.as_py()
                if value is None or not coders.languages:
                    languages.append(UNDETERMINED)
                    scores.append(0.0)
                    accepted.append(False)
                    continue
                sizes = coders.sizes(value)
                best = int(np.argmin(sizes))
                others = min((s for k, s in enumerate(sizes) if k != best), default=2 * sizes[best])
                lead = (others - sizes[best]) / others
                languages.append(coders.languages[best])
                scores.append(0.5 + 0.5 * min(1.0, 10 * lead))
                accepted.append(lead >= min_margin)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(languages, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                names=["row", "lang_pred", "score", "accepted"])

    return df.select(F.struct("*").alias("row"), F.when(has_letter, F.col(text)).alias("text")).mapInArrow(predict, schema)

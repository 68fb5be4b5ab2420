"""Words of texts that are longer than a block, on texts made up for the tests."""

import numpy as np
import pyarrow as pa
import pytest

from lodestar.llm import wordscan


@pytest.mark.parametrize("length", [5000, 900_000])
def test_words_across_a_block_end_stay_whole(length):
    long = "x" * length
    text = "ab " * ((wordscan.BLOCK_BYTES - length // 2) // 3) + long + " ab"
    words = wordscan.scan_words(pa.array([text, "ab"]))
    assert words.counts.tolist() == [len(text.split()), 1]
    assert words.hashes[-3] == wordscan.scan_words(pa.array([long])).hashes[0]


def test_words_longer_than_a_block_stay_whole(monkeypatch):
    texts = ["a " + "Bc" * 50 + " d", "e" * 33, "", "f" * 16, " " + "g" * 17, "h" * 15 + " i", "k" * 40 + "  " + "l" * 40]
    whole = wordscan.scan_words(pa.array(texts))
    assert whole.counts.tolist() == [len(text.split()) for text in texts]
    for size in range(1, 60):
        monkeypatch.setattr(wordscan, "BLOCK_BYTES", size)
        cut = wordscan.scan_words(pa.array(texts))
        assert np.array_equal(cut.hashes, whole.hashes) and np.array_equal(cut.starts, whole.starts)

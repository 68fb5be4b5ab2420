"""Probabilities of the language model."""

import numpy as np
import pytest

from lodestar.llm import language_model as lm


@pytest.fixture(scope="module")
def vectors():
    draw = np.random.default_rng(3)
    counts = np.sort(draw.zipf(1.3, 400).clip(max=5000))
    start = lm.start_vectors(draw.integers(1, 1 << 63, 400, dtype=np.uint64), counts, ends=50, others=900)
    start.rows[:] += draw.normal(0, 0.5, start.rows.shape)
    return start


def test_probabilities_add_up_to_one(vectors):
    size = len(vectors.frequency)
    assert len(vectors.tables[3]) < size == 402
    for before in ([], [5], [7, vectors.other]):
        ids = np.concatenate([[*before, word] for word in range(size)])
        logs = lm.token_logs(vectors, ids, np.arange(size + 1) * (len(before) + 1))
        assert (10 ** logs[len(before)::len(before) + 1]).sum() == pytest.approx(1, abs=1e-4)


def test_untrained_vectors_expect_words_by_frequency():
    start = lm.start_vectors(np.array([11, 12, 13], dtype=np.uint64), np.array([5, 50, 20]), ends=9, others=0)
    ids = start.ids(np.array([12, 13, 11, 99, 0], dtype=np.uint64))
    assert ids[3] == start.other and ids[4] == start.end
    assert 10 ** lm.token_logs(start, ids, np.array([0, 5])) == pytest.approx(np.array([51, 21, 6, 1, 10]) / 89, rel=1e-4)

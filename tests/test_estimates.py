"""Estimated and packed n-gram figures against exact counts."""

import pytest

from lodestar.plans import corpus_jobs as cj
from lodestar.plans import corpus_sql as sql

from .helpers import duck


@pytest.fixture(scope="module", params=["sf001", "sf01"])
def exact(request):
    """The folder, its exact count per (n, ngram), and (occurrences, distinct n-grams) per n."""
    base = request.getfixturevalue(request.param)
    rows = duck(base).execute(sql.NGRAM_SHARES_SQL).fetchall()
    return base, {(n, g): c for n, g, c, _, _ in rows}, {n: (total, size) for n, _, _, total, size in rows}


def test_heavy_hitters_stay_in_the_allowed_band(spark, exact):
    base, counts, orders = exact
    phi, eps = 0.001, 0.0002
    found = {(r.n, r.ngram): r.cnt_est for r in cj.ngram_heavy_hitters_approx_job(spark, base, phi, eps).collect()}
    assert {k for k, c in counts.items() if c >= phi * orders[k[0]][0]} <= set(found)
    for key, estimate in found.items():
        total = orders[key[0]][0]
        assert counts[key] >= (phi - eps) * total
        assert counts[key] <= estimate <= counts[key] + eps * total


def test_distinct_ngrams_are_estimated_within_5_percent(spark, exact):
    base, _, orders = exact
    for r in cj.ngram_vocab_size_approx_job(spark, base).collect():
        total, size = orders[r.n]
        assert r.total == total and abs(r.vocab_size_est - size) <= 0.05 * size


def test_lists_hold_every_count_once(spark, exact):
    base, counts, _ = exact
    entries = [(r.n, *e.rsplit("@", 1)) for r in cj.ngram_lists_job(spark, base).collect() for e in r.entries.split("$")]
    assert len(entries) == len(counts)
    assert {(n, g): int(c) for n, g, c in entries} == counts

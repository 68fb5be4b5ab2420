"""Misspelt names against a comparison of all pairs."""

import random
from collections import Counter

from lodestar.operators.spelling import similar_names
from lodestar.plans import document_jobs as dj
from lodestar.sources.tables import read_table


def small(name):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in name)


def edits(a, b, most):
    """Edit distance, or None above ``most``."""
    if abs(len(a) - len(b)) > most:
        return None
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
        if min(row) > most:
            return None
    return row[-1] if row[-1] <= most else None


def all_pairs(names, most):
    ordered = sorted(names, key=str.encode)
    plain = [small(name) for name in ordered]
    found = ((a, b, edits(plain[i], plain[j], most)) for i, a in enumerate(ordered) for j, b in enumerate(ordered[i + 1:], i + 1))
    return {pair for pair in found if pair[2] is not None}


def test_similar_names_equal_all_pairs(spark):
    draw = random.Random(2)
    # Made-up names of few letters, so that many are close, from the empty one to long ones, and their misspellings.
    names = {"", "a", "A", "é", "Été", "🍕 pizza", "aaaaaaaaaaaaaaa", "aaaaaaaaaaaaaaaaa", "Wok\n", "wok"}
    names |= {"".join(draw.choice("abA ") for _ in range(draw.randint(1, 14))) for _ in range(150)}
    for name in sorted(names):
        if len(name) > 5:
            at = draw.randrange(len(name) - 2)
            names |= {name[:at] + "x" + name[at + 1:], name[:at] + name[at + 2:], name + "zz", "y" + name[:-1]}
    df = spark.createDataFrame([(name,) for name in names], "name string")
    for most in (1, 2):
        got = [tuple(row) for row in similar_names(df, most).collect()]
        assert len(got) == len(set(got)) > 100 and set(got) == all_pairs(names, most)


def test_restaurant_names_equal_all_pairs(spark, odd):
    names = Counter(row.name for row in read_table(spark, odd, "restaurants").select("name").collect() if row.name is not None)
    want = {(a, b, n, names[a], names[b]) for a, b, n in all_pairs(names, 2)}
    assert {tuple(row) for row in dj.docs_misspelt_names_job(spark, odd).collect()} == want

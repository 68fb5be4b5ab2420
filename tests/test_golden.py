"""Small literal corpora and documents with hand-worked answers."""

import datetime as dt
import glob
import json
import os

from lodestar.operators import documents as d
from lodestar.operators import ngrams as ng
from lodestar.operators.changes import apply_changes
from lodestar.plans import corpus_jobs as cj
from lodestar.sources.corpus import corpus_line_scan
from lodestar.sources.tables import SCHEMAS

UTC = dt.timezone.utc
DAY = dt.datetime(2014, 8, 11, tzinfo=UTC)


def corpus(spark, lines):
    rows = [(i + 1, "a.txt", i + 1, text, dt.datetime(2024, 1, 1, tzinfo=UTC)) for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, SCHEMAS["corpus_lines"])


def scores_of(spark, lines, pad=False):
    toks = ng.tokenized_lines(corpus_line_scan(corpus(spark, lines)))
    counts = ng.ngram_counts(ng.ngram_occurrences(toks, pad_short_lines=pad, keep=()))
    return {(r.n, r.ngram): r.fraction for r in ng.ngram_scores(counts).collect()}


def test_classic_sample_scores(spark):
    got = scores_of(spark, ["Cat bat cat dog cat."])
    assert got == {
        (1, "bat"): "1/3", (1, "cat"): "3/3", (1, "dog"): "1/3",
        (2, "bat cat"): "1/4", (2, "cat bat"): "1/4", (2, "cat dog"): "1/4", (2, "dog cat"): "1/4",
        (3, "bat cat dog"): "1/3", (3, "cat bat cat"): "1/3", (3, "cat dog cat"): "1/3",
    }


def test_hat_sample_unigrams_and_trigrams(spark):
    got = scores_of(spark, ["The cat in the hat is the best cat in the hat"])
    assert {k[1]: v for k, v in got.items() if k[0] == 1} == {
        "the": "4/6", "cat": "2/6", "hat": "2/6", "in": "2/6", "best": "1/6", "is": "1/6"}
    assert got[(2, "cat in")] == "2/8" and got[(2, "the best")] == "1/8"
    assert got[(3, "in the hat")] == "2/8" and got[(3, "hat is the")] == "1/8"


def test_cleaning_and_short_lines(spark):
    lines = ["Hello", "!!!", "Don't co-op café"]
    assert scores_of(spark, lines) == {
        (1, "hello"): "1/4", (1, "dont"): "1/4", (1, "coop"): "1/4", (1, "caf"): "1/4",
        (2, "dont coop"): "1/2", (2, "coop caf"): "1/2", (3, "dont coop caf"): "1/1"}
    padded = scores_of(spark, lines, pad=True)
    assert padded[(1, "")] == "3/5" and padded[(1, "hello")] == "1/5"
    assert padded[(2, "hello ")] == "1/4" and padded[(2, " ")] == "1/4" and padded[(2, "dont coop")] == "1/4"
    assert padded[(3, "dont coop caf")] == "1/1"


def test_line_breaks_and_repeated_rows(spark):
    # Made-up rows: one value with CRLF, CR and LF breaks and a final terminator, one re-delivered row.
    rows = [(1, "a", 1, "one\r\ntwo\rthree\nfour\n", dt.datetime(2024, 1, 1, tzinfo=UTC)),
            (2, "a", 2, "", dt.datetime(2024, 1, 1, tzinfo=UTC)),
            (2, "a", 2, "", dt.datetime(2024, 1, 1, tzinfo=UTC)),
            (3, "a", 3, None, dt.datetime(2024, 1, 1, tzinfo=UTC))]
    lines = corpus_line_scan(spark.createDataFrame(rows, SCHEMAS["corpus_lines"]))
    got = sorted((r.line_id, r.piece_no, r.text) for r in lines.collect())
    assert got == [(1, 1, "one"), (1, 2, "two"), (1, 3, "three"), (1, 4, "four"), (2, 1, "")]


def test_tokens_split_only_on_listed_separators(spark):
    # Vertical tab is not a separator and is deleted; form feed separates.
    toks = ng.tokenized_lines(corpus_line_scan(corpus(spark, ["ab\x0bcd ef\x0cgh ij  KL\tm"])))
    assert toks.collect()[0].tokens == ["abcd", "ef", "ghij", "kl", "m"]


def _doc(i, **kw):
    base = dict(_id=f"{i:024d}", restaurant_id=str(i), name="X", borough="Bronx", cuisine="Thai",
                address=dict(building="1", street="s", zipcode="10001", coord=[-73.9, 40.7]), grades=[], seq=i)
    base.update(kw)
    return base


def docs_df(spark, docs):
    return spark.createDataFrame(docs, SCHEMAS["restaurants"])


def ids(df):
    return sorted(r.restaurant_id for r in df.collect())


def test_document_traps(spark):
    g = lambda *xs: [dict(date=DAY, grade=gr, score=sc) for gr, sc in xs]
    docs = docs_df(spark, [
        _doc(1, cuisine=None, grades=g(("A", 70), ("A", 110))),
        _doc(2, cuisine="American", borough=None, grades=g(("B", 45), ("B", None), ("B", 45))),
        _doc(3, cuisine="American ", grades=g(("A", 9), ("B", 11))),
        _doc(4, grades=None, address=dict(building=None, street=None, zipcode=None, coord=[-100.0, 42.0])),
        _doc(5, grades=g(("A", 11)), address=dict(building=None, street=None, zipcode=None, coord=[-100.0, 52.0])),
        _doc(6, name="Old Aces\n", address=None),
    ])
    assert ids(d.docs_any_score_above(docs)) == ["1"]
    assert ids(d.docs_score_between(docs)) == []
    assert ids(d.docs_score_sum_above(docs)) == ["1", "2"]
    assert ids(d.docs_score_sum_between(docs)) == ["2"]
    assert ids(d.docs_elem_match(docs)) == ["5"]
    assert ids(d.docs_positional_match(docs)) == []
    assert ids(d.docs_coord_range(docs)) == ["5"]
    assert ids(d.docs_coord_below(docs)) == []
    assert ids(d.docs_in(docs)) == ["1", "3", "4", "5", "6"]
    assert ids(d.docs_not_in(docs)) == ["2"]
    assert ids(d.docs_name_suffix(docs)) == ["6"]
    not_american = ids(d.docs_and_implicit(docs, score=0, bound=0))
    assert "1" in not_american and "2" in not_american and "3" not in not_american


def test_pages_follow_load_order(spark):
    docs = docs_df(spark, [_doc(i, seq=i) for i in [7, 3, 12, 1, 9, 5, 11, 2, 8, 4, 10, 6]])
    assert [r.seq for r in d.docs_first_page(docs).orderBy("pos").collect()] == [1, 2, 3, 4, 5]
    nxt = d.docs_next_page(docs).orderBy("pos").collect()
    assert [(r.pos, r.seq) for r in nxt] == [(6, 6), (7, 7), (8, 8), (9, 9), (10, 10)]


def test_sorted_positions_are_global(spark):
    docs = docs_df(spark, [_doc(i, cuisine=c, grades=[dict(date=DAY, grade="A", score=1)])
                           for i, c in enumerate(["b", "a", None, "c", "b", "a"], start=1)])
    got = [(r.pos, r.cuisine, r.seq) for r in d.docs_filter_sort_desc(docs).orderBy("pos").collect()]
    assert got == [(1, "c", 4), (2, "b", 1), (3, "b", 5), (4, "a", 2), (5, "a", 6), (6, None, 3)]


def test_json_export_round_trip(spark, sf001):
    from lodestar.plans.document_jobs import restaurants
    docs = restaurants(spark, sf001)
    out = {r._id: json.loads(r.json) for r in d.docs_json(docs).collect()}
    for row in docs.collect():
        obj = out[row._id]
        for key in ("restaurant_id", "name", "borough", "cuisine", "seq"):
            assert obj.get(key) == getattr(row, key)
        if row.address is not None and row.address.coord is not None:
            assert obj["address"]["coord"] == row.address.coord
        if row.grades:
            for g, back in zip(row.grades, obj["grades"]):
                if g is not None and g.date is not None:
                    parsed = dt.datetime.fromisoformat(back["date"].replace("Z", "+00:00"))
                    assert parsed == g.date.replace(tzinfo=UTC)


def test_changes_are_idempotent(spark, odd):
    from lodestar.sources.tables import read_table
    docs = read_table(spark, odd, "restaurants")
    feed = read_table(spark, odd, "restaurant_updates")
    once = apply_changes(docs, feed)
    twice = apply_changes(once, feed)
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0


def test_latest_grade_by_borough(spark):
    later = DAY + dt.timedelta(days=30)
    docs = docs_df(spark, [
        # Same latest date twice: the grade sorting last wins; a NULL grade loses to any grade.
        _doc(1, grades=[dict(date=DAY, grade="A", score=1), dict(date=later, grade="B", score=2),
                        dict(date=later, grade=None, score=3), dict(date=None, grade="C", score=4)]),
        _doc(2, grades=[dict(date=later, grade="A", score=5)]),
        # No dated inspection, no grades at all, and a NULL array: left out.
        _doc(3, grades=[dict(date=None, grade="A", score=6)]),
        _doc(4, grades=[]),
        _doc(5, grades=None),
        _doc(6, borough="Bronx ", grades=[dict(date=DAY, grade=None, score=7)]),
    ])
    got = {(r.borough, r.grade): r.n_documents for r in d.latest_grade_by_borough(docs).collect()}
    assert got == {("Bronx", "B"): 1, ("Bronx", "A"): 1, ("Bronx ", None): 1}


def test_compare_models_is_exact(spark):
    big = 2 ** 62
    schema = "n int, ngram string, cnt long, vocab_size long"
    stored = spark.createDataFrame([
        (1, "a", 2, 4), (1, "b", 1, 3), (2, "a b", big - 1, big), (3, "a b c", 5, 9)], schema)
    fresh = spark.createDataFrame([
        (1, "a", 1, 2), (1, "b", 2, 7), (2, "a b", big - 2, big - 1), (1, "z", 1, 1)], schema)
    got = {(r.n, r.ngram): r.status for r in ng.compare_models(stored, fresh).collect()}
    # 2/4 equals 1/2; the two large fractions differ by far less than a double can tell apart.
    assert got == {(1, "b"): "changed", (2, "a b"): "changed", (3, "a b c"): "only_stored", (1, "z"): "only_fresh"}


def test_exported_files_follow_positions(spark, sf001, tmp_path):
    path = os.path.join(str(tmp_path), "model")
    returned = cj.export_model(cj.counts(spark, sf001), path)
    want = [r.value for r in returned.orderBy("pos").collect()]
    written = []
    for part in sorted(glob.glob(os.path.join(path, "part-*"))):
        with open(part, encoding="utf-8") as fh:
            written.extend(line.rstrip("\n") for line in fh)
    assert written == want
    keys = [v.split("\t")[0].encode("utf-8") for v in written]
    assert keys == sorted(keys) and len(set(keys)) == len(keys)

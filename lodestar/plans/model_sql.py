"""Reference SQL (DuckDB dialect) for the jobs in :mod:`model_jobs`, over a
view named ``ngram_model_text`` (and ``corpus_lines`` for the drift check)."""

from lodestar.plans.corpus_sql import CORPUS_COUNT_CTES

_PARSED = r"""
WITH f AS (
    SELECT path, value, regexp_replace(path, '/[^/]*$', '') AS run,
           list_filter(string_split_regex(value, '[ \t\n\r\f]+'), lambda x: x <> '') AS fields
    FROM ngram_model_text
),
p AS (
    SELECT run, fields, len(fields) AS nf,
           TRY_CAST(split_part(fields[-1], '/', 1) AS BIGINT) AS a,
           TRY_CAST(split_part(fields[-1], '/', 2) AS BIGINT) AS b
    FROM f
    WHERE len(fields) BETWEEN 3 AND 5 AND fields[-2] = '=>' AND regexp_full_match(fields[-1], '[0-9]+/[0-9]+')
),
v AS (
    SELECT run, CAST(nf - 2 AS INTEGER) AS n, array_to_string(fields[1:nf - 2], ' ') AS ngram, a AS cnt, b AS vocab_size
    FROM p WHERE a IS NOT NULL AND b IS NOT NULL AND b > 0
),
m AS (
    SELECT run, n, ngram, max(cnt) AS cnt,
           max_by(vocab_size, (cnt, vocab_size)) AS vocab_size
    FROM v GROUP BY run, n, ngram
)"""

NGRAM_MODEL_LOAD_SQL = _PARSED + """
SELECT run, n, ngram, cnt, vocab_size, cnt / vocab_size AS score FROM m
"""

NEXT_WORD_FROM_MODEL_TEXT_SQL = _PARSED + """,
tri AS (
    SELECT run, split_part(ngram, ' ', 3) AS word, cnt, vocab_size,
           row_number() OVER (PARTITION BY run ORDER BY cnt / vocab_size DESC, split_part(ngram, ' ', 3)) AS r
    FROM m WHERE n = 3 AND ngram LIKE 'united states %'
)
SELECT t.run, 'united states' AS context, t.word, t.cnt, t.vocab_size AS vocab_size3,
       b.cnt AS context_cnt, b.vocab_size AS vocab_size2,
       '(' || t.cnt || '/' || t.vocab_size || ')/(' || b.cnt || '/' || b.vocab_size || ')' AS expression,
       (t.cnt / t.vocab_size) / (b.cnt / b.vocab_size) AS score_ratio,
       t.cnt / b.cnt AS probability
FROM tri t JOIN m b ON b.run = t.run AND b.n = 2 AND b.ngram = 'united states'
WHERE t.r = 1
"""

NEXT_WORD_FROM_MODEL_ALL_CONTEXTS_SQL = _PARSED + """,
tri AS (
    SELECT run, split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context,
           split_part(ngram, ' ', 3) AS word, cnt
    FROM m WHERE n = 3
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY run, context ORDER BY cnt DESC, word) AS r FROM tri
)
SELECT t.run, t.context, t.word, t.cnt, b.cnt AS context_cnt, t.cnt / b.cnt AS probability
FROM ranked t JOIN m b ON b.run = t.run AND b.n = 2 AND b.ngram = t.context
WHERE t.r = 1
"""

# The corpus counts come from the corpus statements; both WITH chains are joined into one.
NGRAM_MODEL_DRIFT_SQL = CORPUS_COUNT_CTES + "," + _PARSED.replace("WITH f AS", "f AS", 1) + """,
latest AS (SELECT max(run) AS run FROM v),
stored AS (SELECT m.* FROM m JOIN latest USING (run)),
fresh AS (SELECT c.n, c.ngram, c.cnt, s.vocab_size FROM counts c JOIN sizes s USING (n)),
both_sides AS (
    SELECT coalesce(s.n, f.n) AS n, coalesce(s.ngram, f.ngram) AS ngram,
           s.cnt AS stored_cnt, s.vocab_size AS stored_vocab_size,
           f.cnt AS fresh_cnt, f.vocab_size AS fresh_vocab_size
    FROM stored s FULL OUTER JOIN fresh f ON s.n = f.n AND s.ngram = f.ngram
)
SELECT (SELECT run FROM latest) AS run, n, ngram, stored_cnt, stored_vocab_size, fresh_cnt, fresh_vocab_size,
       CASE WHEN fresh_cnt IS NULL THEN 'only_stored'
            WHEN stored_cnt IS NULL THEN 'only_fresh'
            ELSE 'changed' END AS status
FROM both_sides
WHERE fresh_cnt IS NULL OR stored_cnt IS NULL
   OR CAST(stored_cnt AS HUGEINT) * fresh_vocab_size <> CAST(fresh_cnt AS HUGEINT) * stored_vocab_size
"""

NGRAM_MODEL_DIFF_SQL = _PARSED.replace("ngram_model_text", "ngram_model_runs") + """,
o AS (SELECT split_part(run, '/', 1) AS corpus, * FROM m WHERE run LIKE '%/run-001'),
w AS (SELECT split_part(run, '/', 1) AS corpus, * FROM m WHERE run LIKE '%/run-002')
SELECT corpus, n, ngram, o.cnt AS old_cnt, o.vocab_size AS old_vocab_size, o.cnt / o.vocab_size AS old_score,
       w.cnt AS new_cnt, w.vocab_size AS new_vocab_size, w.cnt / w.vocab_size AS new_score
FROM o FULL OUTER JOIN w USING (corpus, n, ngram)
WHERE o.cnt IS NULL OR w.cnt IS NULL OR o.cnt::HUGEINT * w.vocab_size::HUGEINT <> w.cnt::HUGEINT * o.vocab_size::HUGEINT
"""

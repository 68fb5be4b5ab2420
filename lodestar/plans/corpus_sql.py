"""Reference SQL (DuckDB dialect) for the corpus jobs in :mod:`corpus_jobs`.

Each constant states, over a view named ``corpus_lines``, what the job of
the same name returns. The tests run them in DuckDB and compare. They are
written independently of the Spark code: lines are split with RE2, n-grams
are list slices instead of a single pass over the tokens.
"""

# Lines, tokens and n-gram occurrences shared by the statements below.
_LINES = r"""
WITH uniq AS (
    SELECT DISTINCT ON (line_id) line_id, source, line_no, line, published_at
    FROM corpus_lines WHERE line IS NOT NULL
),
split AS (
    SELECT line_id, source, line_no, published_at,
           string_split_regex(regexp_replace(line, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS parts
    FROM uniq
),
lines AS (
    SELECT line_id, source, line_no, published_at,
           unnest(parts) AS text, CAST(generate_subscripts(parts, 1) AS INTEGER) AS piece_no
    FROM split
),
toks AS (
    SELECT line_id, piece_no, source, published_at,
           list_filter(string_split_regex(lower(regexp_replace(text, '[^a-zA-Z0-9 \t\n\r\f]', '', 'g')),
                                          '[ \t\n\r\f]+'), lambda x: x <> '') AS tokens
    FROM lines
)"""

_OCC = _LINES + r""",
starts AS (
    SELECT line_id, piece_no, source, published_at, tokens, o.n,
           unnest(range(1, len(tokens) - o.n + 2)) AS pos
    FROM toks, (VALUES (1), (2), (3)) AS o(n)
    WHERE len(tokens) >= o.n
),
occ AS (
    SELECT line_id, piece_no, source, published_at, CAST(n AS INTEGER) AS n, CAST(pos AS INTEGER) AS pos,
           array_to_string(tokens[pos:pos + n - 1], ' ') AS ngram
    FROM starts
),
counts AS (
    SELECT n, ngram, count(*) AS cnt FROM occ GROUP BY n, ngram
),
sizes AS (
    SELECT n, count(*) AS vocab_size, CAST(sum(cnt) AS BIGINT) AS total FROM counts GROUP BY n
)"""

# Lines, occurrences, counts and per-order sizes of the corpus, for statements that build on them.
CORPUS_COUNT_CTES = _OCC

CORPUS_LINE_SCAN_SQL = _LINES + """
SELECT line_id, piece_no, source, line_no, text FROM lines
"""

CORPUS_TOKENIZE_SQL = _LINES + """
SELECT line_id, piece_no, tokens FROM toks
"""

NGRAM_OCCURRENCES_SQL = _OCC + """
SELECT line_id, piece_no, n, pos, ngram FROM occ
"""

NGRAM_COUNTS_SQL = _OCC + """
SELECT n, ngram, cnt FROM counts
"""

NGRAM_COUNTS_BY_SOURCE_SQL = _OCC + """
SELECT source, n, ngram, count(*) AS cnt FROM occ GROUP BY source, n, ngram
"""

NGRAM_VOCAB_SIZE_SQL = _OCC + """
SELECT n, vocab_size, total FROM sizes
"""

NGRAM_SCORES_SQL = _OCC + """
SELECT c.n, c.ngram, c.cnt, s.vocab_size,
       CAST(c.cnt AS VARCHAR) || '/' || CAST(s.vocab_size AS VARCHAR) AS fraction,
       c.cnt / s.vocab_size AS score
FROM counts c JOIN sizes s USING (n)
"""

NGRAM_PROBABILITY_SQL = _OCC + """
SELECT c.n, c.ngram, c.cnt, s.total, c.cnt / s.total AS probability
FROM counts c JOIN sizes s USING (n)
"""

NGRAM_TOP_K_SQL = _OCC + """
SELECT n, CAST(rank AS INTEGER) AS rank, ngram, cnt FROM (
    SELECT n, ngram, cnt, row_number() OVER (PARTITION BY n ORDER BY cnt DESC, ngram ASC) AS rank FROM counts
) WHERE rank <= 20
"""

# Exact counts with their order's occurrences and distinct n-grams, to hold estimates against.
NGRAM_SHARES_SQL = _OCC + """
SELECT c.n, c.ngram, c.cnt, s.total, s.vocab_size
FROM counts c JOIN sizes s USING (n)
"""

NGRAM_COLLOCATIONS_SQL = _OCC + """
SELECT b.ngram AS bigram, b.cnt, x.cnt AS first_cnt, y.cnt AS second_cnt,
       log2((b.cnt / s2.total) / ((x.cnt / s1.total) * (y.cnt / s1.total))) AS pmi
FROM counts b
JOIN counts x ON x.n = 1 AND x.ngram = split_part(b.ngram, ' ', 1)
JOIN counts y ON y.n = 1 AND y.ngram = split_part(b.ngram, ' ', 2)
JOIN sizes s1 ON s1.n = 1
JOIN sizes s2 ON s2.n = 2
WHERE b.n = 2
"""

NGRAM_MODEL_EXPORT_SQL = _OCC + """
SELECT row_number() OVER (ORDER BY c.ngram) AS pos,
       c.ngram || chr(9) || ' => ' || chr(9) || chr(9) || CAST(c.cnt AS VARCHAR) || '/' || CAST(s.vocab_size AS VARCHAR) AS value
FROM counts c JOIN sizes s USING (n)
"""

_PADDED = _LINES + r""",
ptoks AS (
    SELECT CASE WHEN len(tokens) = 0 THEN ['', '']
                WHEN len(tokens) = 1 THEN list_concat(tokens, [''])
                ELSE tokens END AS tokens
    FROM toks
),
starts AS (
    SELECT tokens, o.n, unnest(range(1, len(tokens) - o.n + 2)) AS pos
    FROM ptoks, (VALUES (1), (2), (3)) AS o(n)
    WHERE len(tokens) >= o.n
),
counts AS (
    SELECT CAST(n AS INTEGER) AS n, array_to_string(tokens[pos:pos + n - 1], ' ') AS ngram, count(*) AS cnt
    FROM starts GROUP BY ALL
),
sizes AS (
    SELECT n, count(*) AS vocab_size FROM counts GROUP BY n
)"""

NGRAM_COUNTS_PADDED_SQL = _PADDED + """
SELECT n, ngram, cnt FROM counts
"""

NGRAM_MODEL_BUILD_PADDED_SQL = _PADDED + """
SELECT c.n, c.ngram, c.cnt, s.vocab_size,
       CAST(c.cnt AS VARCHAR) || '/' || CAST(s.vocab_size AS VARCHAR) AS fraction,
       trim(c.ngram, ' ') || chr(9) || ' => ' || chr(9) || chr(9) || CAST(c.cnt AS VARCHAR) || '/' || CAST(s.vocab_size AS VARCHAR) AS value
FROM counts c JOIN sizes s USING (n)
"""

_CONTEXT = "united states"

CONTEXT_CONTINUATIONS_SQL = _OCC + f"""
SELECT '{_CONTEXT}' AS context, split_part(c.ngram, ' ', 3) AS word, c.cnt, s.vocab_size AS vocab_size3
FROM counts c JOIN sizes s USING (n)
WHERE c.n = 3 AND c.ngram LIKE '{_CONTEXT} %'
"""

CONTEXT_LOOKUP_SQL = _OCC + f"""
SELECT c.ngram AS context, c.cnt, s.vocab_size AS vocab_size2
FROM counts c JOIN sizes s USING (n)
WHERE c.n = 2 AND c.ngram = '{_CONTEXT}'
"""

_BEST = _OCC + f""",
cont AS (
    SELECT split_part(ngram, ' ', 3) AS word, cnt FROM counts WHERE n = 3 AND ngram LIKE '{_CONTEXT} %'
),
best AS (
    SELECT '{_CONTEXT}' AS context, word, cnt FROM cont ORDER BY cnt DESC, word ASC LIMIT 1
)"""

NEXT_WORD_TOP1_SQL = _BEST + """
SELECT context, word, cnt FROM best
"""

NEXT_WORD_PROBABILITY_SQL = _BEST + """
SELECT b.context, b.word, b.cnt, s3.vocab_size AS vocab_size3, c2.cnt AS context_cnt, s2.vocab_size AS vocab_size2,
       '(' || b.cnt || '/' || s3.vocab_size || ')/(' || c2.cnt || '/' || s2.vocab_size || ')' AS expression,
       (b.cnt / s3.vocab_size) / (c2.cnt / s2.vocab_size) AS score_ratio,
       b.cnt / c2.cnt AS probability
FROM best b
JOIN counts c2 ON c2.n = 2 AND c2.ngram = b.context
JOIN sizes s3 ON s3.n = 3
JOIN sizes s2 ON s2.n = 2
"""

NEXT_WORD_ALL_CONTEXTS_SQL = _OCC + """,
tri AS (
    SELECT split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context,
           split_part(ngram, ' ', 3) AS word, cnt
    FROM counts WHERE n = 3
),
ranked AS (
    SELECT context, word, cnt, row_number() OVER (PARTITION BY context ORDER BY cnt DESC, word ASC) AS r FROM tri
)
SELECT r.context, r.word, r.cnt, c.cnt AS context_cnt, r.cnt / c.cnt AS probability
FROM ranked r JOIN counts c ON c.n = 2 AND c.ngram = r.context
WHERE r.r = 1
"""

NEXT_WORD_TOP_K_SQL = _OCC + """,
tri AS (
    SELECT split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context,
           split_part(ngram, ' ', 3) AS word, cnt
    FROM counts WHERE n = 3
),
ranked AS (
    SELECT context, word, cnt, row_number() OVER (PARTITION BY context ORDER BY cnt DESC, word ASC) AS r FROM tri
)
SELECT r.context, CAST(r.r AS INTEGER) AS rank, r.word, r.cnt, c.cnt AS context_cnt, r.cnt / c.cnt AS probability
FROM ranked r JOIN counts c ON c.n = 2 AND c.ngram = r.context
WHERE r.r <= 3
"""

NEXT_WORD_HOLDOUT_ACCURACY_SQL = _OCC + """,
train AS (
    SELECT ngram, count(*) AS cnt FROM occ
    WHERE n = 3 AND published_at < TIMESTAMPTZ '2024-10-01 00:00:00+00' GROUP BY ngram
),
model AS (
    SELECT context, word AS prediction FROM (
        SELECT split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context,
               split_part(ngram, ' ', 3) AS word,
               row_number() OVER (PARTITION BY split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2)
                                  ORDER BY cnt DESC, split_part(ngram, ' ', 3) ASC) AS r
        FROM train) WHERE r = 1
),
test AS (
    SELECT split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context,
           split_part(ngram, ' ', 3) AS word
    FROM occ WHERE n = 3 AND published_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
),
tallies AS (
    SELECT count(*) AS n_test,
           count(m.prediction) AS n_covered,
           count(*) FILTER (WHERE m.prediction = t.word) AS n_correct
    FROM test t LEFT JOIN model m USING (context)
)
SELECT n_test, n_covered, n_correct,
       CASE WHEN n_covered > 0 THEN n_correct / n_covered END AS accuracy
FROM tallies
"""

CORPUS_SOURCE_STATS_SQL = _LINES + """,
per_line AS (SELECT source, tokens FROM toks),
dist AS (
    SELECT source, count(DISTINCT tok) AS n_distinct_tokens
    FROM (SELECT source, unnest(tokens) AS tok FROM per_line) GROUP BY source
)
SELECT p.source, count(*) AS n_lines, CAST(sum(len(p.tokens)) AS BIGINT) AS n_tokens,
       coalesce(max(d.n_distinct_tokens), 0) AS n_distinct_tokens
FROM per_line p LEFT JOIN dist d USING (source)
GROUP BY p.source
"""

NGRAM_WINDOWED_COUNTS_SQL = _OCC + """,
day_lines AS (
    SELECT date_trunc('day', published_at AT TIME ZONE 'UTC') AS window_start, count(*) AS n_lines
    FROM lines GROUP BY 1
),
day_ngrams AS (
    SELECT date_trunc('day', published_at AT TIME ZONE 'UTC') AS window_start, n,
           count(*) AS occurrences, count(DISTINCT ngram) AS distinct_ngrams
    FROM occ GROUP BY 1, 2
)
SELECT g.window_start, g.n, l.n_lines, g.occurrences, g.distinct_ngrams
FROM day_ngrams g JOIN day_lines l USING (window_start)
"""

NEXT_WORDS_FROM_TEXT_SQL = _OCC + """,
ranked AS (
    SELECT split_part(ngram, ' ', 1) || ' ' || split_part(ngram, ' ', 2) AS context, split_part(ngram, ' ', 3) AS word, cnt
    FROM counts WHERE n = 3
    QUALIFY row_number() OVER (PARTITION BY context ORDER BY cnt DESC, word) = 1
)
SELECT r.context, r.word, r.cnt, c.cnt AS context_cnt,
       '(' || r.cnt || '/' || s3.vocab_size || ')/(' || c.cnt || '/' || s2.vocab_size || ')' AS expression,
       r.cnt / c.cnt AS probability
FROM ranked r JOIN counts c ON c.n = 2 AND c.ngram = r.context
JOIN sizes s3 ON s3.n = 3
JOIN sizes s2 ON s2.n = 2
"""

# One row per trigram of a newer line; each is scored by lookups in three tables of counts.
NGRAM_SCORE_NEW_LINES_SQL = _OCC + """,
old AS (SELECT ngram, count(*) AS c FROM occ WHERE published_at < TIMESTAMPTZ '2024-10-01 00:00:00+00' GROUP BY ngram),
total AS (SELECT sum(c) AS n FROM old WHERE ngram NOT LIKE '% %'),
trigrams AS (
    SELECT line_id, piece_no, split_part(ngram, ' ', 1) AS u, split_part(ngram, ' ', 2) AS v, split_part(ngram, ' ', 3) AS w
    FROM occ WHERE n = 3 AND published_at >= TIMESTAMPTZ '2024-10-01 00:00:00+00'
)
SELECT line_id, piece_no, count(*) AS n_trigrams, count(uvw.c) AS n_seen,
       -avg(log2(CASE WHEN uvw.c > 0 THEN uvw.c / uv.c
                      WHEN vw.c > 0 THEN 0.4::DOUBLE * vw.c / v.c
                      ELSE 0.16::DOUBLE * greatest(coalesce(w.c, 0), 1) / n END)) AS surprisal
FROM trigrams t CROSS JOIN total
LEFT JOIN old uvw ON uvw.ngram = t.u || ' ' || t.v || ' ' || t.w
LEFT JOIN old uv ON uv.ngram = t.u || ' ' || t.v
LEFT JOIN old vw ON vw.ngram = t.v || ' ' || t.w
LEFT JOIN old v ON v.ngram = t.v
LEFT JOIN old w ON w.ngram = t.w
GROUP BY line_id, piece_no"""

# Windows over all distinct trigrams and bigrams instead of separate sums per context.
NGRAM_MODEL_SMOOTHED_SQL = _OCC + """,
k3 AS (SELECT split_part(ngram, ' ', 1) AS u, split_part(ngram, ' ', 2) AS v, split_part(ngram, ' ', 3) AS w, cnt AS k FROM counts WHERE n = 3),
k2 AS (SELECT v, w, count(DISTINCT u) AS k FROM k3 GROUP BY v, w),
k1 AS (SELECT split_part(ngram, ' ', 2) AS w, count(*) AS k FROM counts WHERE n = 2 GROUP BY 1),
p1 AS (SELECT w, k / sum(k) OVER () AS p FROM k1),
r2 AS (SELECT v, w, k, sum(k) OVER (PARTITION BY v) AS t, 0.75::DOUBLE * count(*) OVER (PARTITION BY v) / t AS rest FROM k2),
p2 AS (SELECT v, w, (k - 0.75::DOUBLE) / t + rest * p AS p, rest FROM r2 JOIN p1 USING (w)),
r3 AS (SELECT u, v, w, k, sum(k) OVER (PARTITION BY u, v) AS t, 0.75::DOUBLE * count(*) OVER (PARTITION BY u, v) / t AS rest FROM k3)
SELECT 1 AS n, '' AS context, w AS word, p AS probability, NULL AS rest FROM p1
UNION ALL SELECT 2, v, w, p, rest FROM p2
UNION ALL SELECT 3, u || ' ' || v, w, (k - 0.75::DOUBLE) / t + r3.rest * p, r3.rest FROM r3 JOIN p2 USING (v, w)"""

NGRAM_TRENDS_SQL = _OCC + """,
dated AS (SELECT CAST(date_trunc('month', published_at AT TIME ZONE 'UTC') AS DATE) AS month, n, ngram FROM occ),
monthly AS (SELECT month, n, ngram, count(*) AS cnt FROM dated GROUP BY ALL),
totals AS (SELECT month, n, sum(cnt) AS total FROM monthly GROUP BY ALL),
past AS (
    SELECT m.month, m.n, m.ngram, sum(e.cnt) AS cnt
    FROM monthly m JOIN monthly e ON e.n = m.n AND e.ngram = m.ngram AND e.month < m.month GROUP BY ALL
),
shares AS (
    SELECT m.month, m.n, m.ngram, m.cnt, m.cnt / t.total AS share,
           coalesce(p.cnt, 0) / (SELECT sum(total) FROM totals e WHERE e.n = m.n AND e.month < m.month) AS earlier_share
    FROM monthly m JOIN totals t ON t.month = m.month AND t.n = m.n
    LEFT JOIN past p ON p.month = m.month AND p.n = m.n AND p.ngram = m.ngram
)
SELECT *, share / nullif(earlier_share, 0) AS growth FROM shares
"""

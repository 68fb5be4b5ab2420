"""Reference SQL (DuckDB dialect) for the jobs in :mod:`document_jobs`,
over views named ``restaurants`` and ``restaurant_updates``.

DuckDB lists are 1-based, so the document's ``coord[1]`` is ``coord[2]`` here.
"""

_ALL = "_id, restaurant_id, name, borough, cuisine, address, grades, seq"
_BRIEF = "restaurant_id, name, borough, cuisine"
_DAY = "TIMESTAMPTZ '2014-08-11 00:00:00+00'"


def _any_score(cond: str) -> str:
    return f"coalesce(len(list_filter(grades, lambda g: g.score IS NOT NULL AND {cond})) > 0, false)"


_TOTAL = "coalesce(list_sum(list_transform(grades, lambda g: g.score)), 0)"
_NOT_AMERICAN = "cuisine IS DISTINCT FROM 'American '"

DOCS_COUNT_SQL = "SELECT count(*) AS n_docs FROM restaurants"
DOCS_SCAN_SQL = f"SELECT {_ALL} FROM restaurants"
DOCS_PROJECT_WITH_ID_SQL = f"SELECT _id, {_BRIEF} FROM restaurants"
DOCS_PROJECT_WITHOUT_ID_SQL = f"SELECT {_BRIEF} FROM restaurants"
DOCS_PROJECT_NESTED_SQL = """
SELECT restaurant_id, name, borough,
       CASE WHEN address IS NULL THEN NULL ELSE {'zipcode': address.zipcode} END AS address
FROM restaurants
"""
DOCS_FILTER_EQ_SQL = f"SELECT {_ALL} FROM restaurants WHERE borough = 'Bronx'"
DOCS_FIRST_PAGE_SQL = f"""
SELECT * FROM (
    SELECT {_ALL}, CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS pos FROM restaurants WHERE borough = 'Bronx'
) WHERE pos <= 5
"""
DOCS_NEXT_PAGE_SQL = f"""
SELECT * FROM (
    SELECT {_ALL}, CAST(row_number() OVER (ORDER BY seq) AS INTEGER) AS pos FROM restaurants WHERE borough = 'Bronx'
) WHERE pos BETWEEN 6 AND 10
"""
DOCS_ANY_SCORE_ABOVE_SQL = f"SELECT {_ALL} FROM restaurants WHERE {_any_score('g.score > 85')}"
DOCS_SCORE_SUM_ABOVE_SQL = f"SELECT {_ALL} FROM restaurants WHERE {_TOTAL} > 85"
DOCS_SCORE_BETWEEN_SQL = f"SELECT {_ALL} FROM restaurants WHERE {_any_score('g.score > 80 AND g.score < 100')}"
DOCS_SCORE_SUM_BETWEEN_SQL = f"SELECT {_ALL} FROM restaurants WHERE {_TOTAL} > 80 AND {_TOTAL} < 100"
DOCS_COORD_BELOW_SQL = f"SELECT {_ALL} FROM restaurants WHERE address.coord[2] < -95.754168"
DOCS_AND_EXPLICIT_SQL = f"""
SELECT {_ALL} FROM restaurants
WHERE {_NOT_AMERICAN} AND {_any_score('g.score > 70')} AND address.coord[2] < -65.754168
"""
DOCS_AND_IMPLICIT_SQL = f"""
SELECT {_ALL} FROM restaurants
WHERE {_NOT_AMERICAN} AND {_any_score('g.score > 70')} AND address.coord[1] < -65.754168
"""
DOCS_FILTER_SORT_DESC_SQL = f"""
SELECT {_ALL}, row_number() OVER (ORDER BY cuisine DESC NULLS LAST, seq ASC) AS pos
FROM restaurants
WHERE {_NOT_AMERICAN}
  AND coalesce(len(list_filter(grades, lambda g: g.grade = 'A')) > 0, false)
  AND borough IS DISTINCT FROM 'Brooklyn'
"""
DOCS_NAME_PREFIX_SQL = f"SELECT {_BRIEF} FROM restaurants WHERE starts_with(name, 'Wil')"
DOCS_NAME_SUFFIX_SQL = f"SELECT {_BRIEF} FROM restaurants WHERE suffix(name, 'ces') OR suffix(name, 'ces' || chr(10))"
DOCS_NAME_CONTAINS_SQL = f"SELECT {_BRIEF} FROM restaurants WHERE contains(name, 'Reg')"
DOCS_EQ_AND_IN_SQL = f"SELECT {_ALL} FROM restaurants WHERE borough = 'Bronx' AND cuisine IN ('American ', 'Chinese')"
DOCS_IN_SQL = f"SELECT {_BRIEF} FROM restaurants WHERE borough IN ('Staten Island', 'Queens', 'Bronx', 'Brooklyn')"
DOCS_NOT_IN_SQL = f"""
SELECT {_BRIEF} FROM restaurants
WHERE borough IS NULL OR borough NOT IN ('Staten Island', 'Queens', 'Bronx', 'Brooklyn')
"""
DOCS_ANY_SCORE_BELOW_SQL = f"SELECT {_BRIEF} FROM restaurants WHERE {_any_score('g.score < 10')}"
DOCS_OR_SQL = f"""
SELECT {_BRIEF} FROM restaurants
WHERE cuisine IS NULL OR cuisine NOT IN ('American ', 'Chinese') OR coalesce(starts_with(name, 'Wil'), false)
"""
DOCS_ELEM_MATCH_SQL = f"""
SELECT restaurant_id, name, grades FROM restaurants
WHERE coalesce(len(list_filter(grades, lambda g: g.date = {_DAY} AND g.grade = 'A' AND g.score = 11)) > 0, false)
"""
DOCS_POSITIONAL_MATCH_SQL = f"""
SELECT restaurant_id, name, grades FROM restaurants
WHERE grades[2].date = {_DAY} AND grades[2].grade = 'A' AND grades[2].score = 9
"""
DOCS_COORD_RANGE_SQL = """
SELECT restaurant_id, name, address FROM restaurants
WHERE address.coord[2] > 42 AND address.coord[2] <= 52
"""
RESTAURANT_GRADES_FLAT_SQL = """
SELECT _id, restaurant_id, CAST(pos AS INTEGER) AS pos, g.date AS date, g.grade AS grade, g.score AS score
FROM (SELECT _id, restaurant_id, unnest(grades) AS g, generate_subscripts(grades, 1) - 1 AS pos FROM restaurants)
"""
RESTAURANTS_APPLY_CHANGES_SQL = """
WITH d AS (
    SELECT * FROM restaurant_updates
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY changed_at DESC, change_id DESC) = 1
)
SELECT coalesce(d._id, r._id) AS _id,
       CASE WHEN d._id IS NULL THEN r.restaurant_id ELSE d.restaurant_id END AS restaurant_id,
       CASE WHEN d._id IS NULL THEN r.name ELSE d.name END AS name,
       CASE WHEN d._id IS NULL THEN r.borough ELSE d.borough END AS borough,
       CASE WHEN d._id IS NULL THEN r.cuisine ELSE d.cuisine END AS cuisine,
       CASE WHEN d._id IS NULL THEN r.address ELSE d.address END AS address,
       CASE WHEN d._id IS NULL THEN r.grades ELSE d.grades END AS grades,
       r.seq
FROM restaurants r FULL OUTER JOIN d ON d._id = r._id
WHERE d._id IS NULL OR d.op <> 'delete'
"""

DOCS_LATEST_GRADE_BY_BOROUGH_SQL = """
WITH inspections AS (
    SELECT _id, borough, unnest(grades) AS g FROM restaurants
),
latest AS (
    SELECT _id, borough, g.grade AS grade FROM inspections
    WHERE g.date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY _id ORDER BY g.date DESC, g.grade DESC NULLS LAST) = 1
)
SELECT borough, grade, count(*) AS n_documents FROM latest GROUP BY borough, grade
"""

RESTAURANTS_HISTORY_SQL = """
WITH c AS (
    SELECT _id, changed_at, op, restaurant_id, name, borough, cuisine, address, grades FROM restaurant_updates
    QUALIFY row_number() OVER (PARTITION BY _id, changed_at ORDER BY change_id DESC) = 1
),
events AS (
    SELECT _id, NULL AS changed_at, 'stored' AS op, restaurant_id, name, borough, cuisine, address, grades FROM restaurants
    UNION ALL SELECT * FROM c
),
ended AS (
    SELECT *, (SELECT min(changed_at) FROM c WHERE c._id = e._id AND (e.changed_at IS NULL OR c.changed_at > e.changed_at)) AS valid_to
    FROM events e
)
SELECT _id, CAST(row_number() OVER (PARTITION BY _id ORDER BY changed_at NULLS FIRST) AS INTEGER) AS version,
       changed_at AS valid_from, valid_to, restaurant_id, name, borough, cuisine, address, grades
FROM ended WHERE op <> 'delete'
"""

RESTAURANTS_CHANGE_AUDIT_SQL = """
WITH c AS (
    SELECT * FROM restaurant_updates QUALIFY row_number() OVER (PARTITION BY _id, changed_at ORDER BY change_id DESC) = 1
),
states AS (
    SELECT _id, NULL AS changed_at, 'stored' AS op, restaurant_id, name, borough, cuisine, address, grades FROM restaurants
    UNION ALL SELECT _id, changed_at, op, restaurant_id, name, borough, cuisine, address, grades FROM c
),
numbered AS (SELECT *, row_number() OVER (PARTITION BY _id ORDER BY changed_at NULLS FIRST) AS place FROM states),
compared AS (
    SELECT c.change_id, c._id, c.changed_at, c.op, b.op IS NOT NULL AND b.op <> 'delete' AS existed,
           list_filter([CASE WHEN c.restaurant_id IS DISTINCT FROM b.restaurant_id THEN 'restaurant_id' END,
                        CASE WHEN c.name IS DISTINCT FROM b.name THEN 'name' END,
                        CASE WHEN c.borough IS DISTINCT FROM b.borough THEN 'borough' END,
                        CASE WHEN c.cuisine IS DISTINCT FROM b.cuisine THEN 'cuisine' END,
                        CASE WHEN c.address IS DISTINCT FROM b.address THEN 'address' END,
                        CASE WHEN c.grades IS DISTINCT FROM b.grades THEN 'grades' END], lambda f: f IS NOT NULL) AS altered
    FROM c JOIN numbered n ON n._id = c._id AND n.changed_at = c.changed_at
    LEFT JOIN numbered b ON b._id = n._id AND b.place = n.place - 1
)
SELECT change_id, _id, changed_at,
       CASE WHEN op = 'delete' AND existed THEN 'removed' WHEN op = 'delete' THEN 'absent' WHEN NOT existed THEN 'created'
            WHEN len(altered) > 0 THEN 'changed' ELSE 'unchanged' END AS effect,
       CASE WHEN op <> 'delete' AND existed THEN altered ELSE [] END AS fields
FROM compared
"""

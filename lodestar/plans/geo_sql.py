"""Reference SQL (DuckDB dialect) for the jobs in :mod:`geo_jobs`, written as
brute force: every city is compared with every candidate, which is only
affordable on small test tables and states the answer without the cell
search. DuckDB lists are 1-based.
"""


def _hav(lon1: str, lat1: str, lon2: str, lat2: str) -> str:
    return (f"2 * 6378100.0 * asin(sqrt(least(pow(sin((radians({lat2}) - radians({lat1})) / 2), 2)"
            f" + cos(radians({lat1})) * cos(radians({lat2})) * pow(sin((radians({lon2}) - radians({lon1})) / 2), 2), 1.0)))")


def _unquote(col: str) -> str:
    return (f"CASE WHEN length({col}) >= 2 AND starts_with({col}, '\"') AND ends_with({col}, '\"') "
            f"THEN replace({col}[2:length({col}) - 1], '\"\"', '\"') ELSE {col} END")


def _decimal(text: str) -> str:
    t = f"trim({text}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)') THEN TRY_CAST({t} AS DOUBLE) END"


def _integer(text: str) -> str:
    t = f"trim({text}, ' ')"
    return f"CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END"


_CITIES = f"""
cities AS (
    SELECT DISTINCT ON (city_id) city_id,
           {_unquote('city')} AS city, {_unquote('city_ascii')} AS city_ascii,
           {_decimal(_unquote('lat'))} AS lat, {_decimal(_unquote('lng'))} AS lng,
           {_unquote('country')} AS country, {_integer(_unquote('population'))} AS population
    FROM worldcities
),
city_pts AS (
    SELECT city_id, city, lng AS lon, lat FROM cities
    WHERE lat BETWEEN -90 AND 90 AND lng BETWEEN -180 AND 180
)"""

_LOCATED = """
located AS (
    SELECT *,
           CASE WHEN len(geolocation.coordinates) = 2 AND geolocation.coordinates[1] IS NOT NULL
                     AND geolocation.coordinates[2] IS NOT NULL THEN geolocation.coordinates[1] END AS lon,
           CASE WHEN len(geolocation.coordinates) = 2 AND geolocation.coordinates[1] IS NOT NULL
                     AND geolocation.coordinates[2] IS NOT NULL THEN geolocation.coordinates[2] END AS lat
    FROM meteorites
),
valid AS (
    SELECT * FROM located WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
),
fallen AS (
    SELECT id, name, lon, lat FROM valid WHERE fall = 'Fell' AND year >= '1950-01-01T00:00:00.000'
)"""

WORLDCITIES_INGEST_SQL = "WITH" + _CITIES + """
SELECT city_id, city, city_ascii, lat, lng, country, population FROM cities
"""

METEORITES_FELL_SINCE_SQL = """
SELECT id, name, nametype, recclass, mass, fall, year, geolocation FROM meteorites
WHERE fall = 'Fell' AND year >= '1950-01-01T00:00:00.000'
"""

METEORITES_GEO_VALIDATE_SQL = "WITH" + _LOCATED + """
SELECT id, lon, lat,
       CASE WHEN lon IS NULL THEN 'missing'
            WHEN lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 THEN 'valid'
            ELSE 'out_of_range' END AS status
FROM located
"""

GEO_CELL_LAYOUT_SQL = "WITH" + _LOCATED + """
SELECT m.id, v.lon, v.lat, CAST(floor(v.lon / 1.0) AS BIGINT) AS cell_x, CAST(floor(v.lat / 1.0) AS BIGINT) AS cell_y
FROM meteorites m LEFT JOIN valid v USING (id)
"""

GEO_NEAR_POINT_SQL = "WITH" + _LOCATED + f""",
ranked AS (
    SELECT id, name, lon, lat, {_hav('-73.97', '40.78', 'lon', 'lat')} AS distance_m FROM valid
)
SELECT CAST(row_number() OVER (ORDER BY distance_m, id) AS INTEGER) AS rank, id, name, lon, lat, distance_m
FROM ranked ORDER BY distance_m, id LIMIT 10
"""

_PAIRS = "WITH" + _CITIES + "," + _LOCATED + f""",
pairs AS (
    SELECT c.city_id, c.city, f.id AS meteorite_id, f.name AS meteorite_name,
           {_hav('c.lon', 'c.lat', 'f.lon', 'f.lat')} AS distance_m
    FROM city_pts c CROSS JOIN fallen f
)"""

NEAREST_FALLEN_METEORITE_PER_CITY_SQL = _PAIRS + """,
best AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY city_id ORDER BY distance_m, meteorite_id) = 1
)
SELECT c.city_id, c.city, c.lat, c.lng, b.meteorite_id, b.meteorite_name, b.distance_m
FROM cities c LEFT JOIN best b USING (city_id)
"""

NEAREST_CITY_PER_METEORITE_SQL = _PAIRS + """,
best AS (
    SELECT * FROM pairs QUALIFY row_number() OVER (PARTITION BY meteorite_id ORDER BY distance_m, city_id) = 1
)
SELECT f.id AS meteorite_id, b.city_id, b.city, b.distance_m
FROM fallen f LEFT JOIN best b ON b.meteorite_id = f.id
"""

NEAREST_METEORITES_K_PER_CITY_SQL = _PAIRS + """
SELECT city_id, CAST(rank AS INTEGER) AS rank, meteorite_id, distance_m FROM (
    SELECT *, row_number() OVER (PARTITION BY city_id ORDER BY distance_m, meteorite_id) AS rank FROM pairs
) WHERE rank <= 5
"""

METEORITES_WITHIN_RADIUS_OF_CITY_SQL = _PAIRS + """
SELECT city_id, meteorite_id, distance_m FROM pairs WHERE distance_m <= 100000
"""

_SITES = r"""
large AS (
    SELECT * FROM restaurants_durham WHERE Rpt_Area_Desc = 'Food Service' AND Seats >= 100
),
parts AS (
    SELECT seq, Premise_Zip, string_split(geolocation, ', ') AS p FROM large
),
pts AS (
    SELECT seq, Premise_Zip, CAST(p[2] AS DOUBLE) AS lon, CAST(p[1] AS DOUBLE) AS lat FROM parts
    WHERE len(p) = 2
      AND regexp_full_match(p[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
)"""

LARGE_FOOD_SITES_SQL = """
SELECT seq, Premise_Name, Rpt_Area_Desc, Seats, geolocation, Premise_Zip FROM restaurants_durham
WHERE Rpt_Area_Desc = 'Food Service' AND Seats >= 100
"""

SITE_POINTS_SQL = "WITH" + _SITES + """
SELECT seq, lon, lat FROM pts
"""

BOUNDARY_RING_SQL = "WITH" + _SITES + """,
ring AS (
    SELECT list([lon, lat] ORDER BY seq) AS r, CAST(count(*) AS INTEGER) AS n_points,
           count(DISTINCT (lon, lat)) AS n_distinct
    FROM pts
)
SELECT list_concat(r, [r[1]]) AS ring, n_points FROM ring WHERE n_distinct >= 3
"""

METEORITES_COUNT_WITHIN_RADIUS_PER_CITY_SQL = "WITH" + _CITIES + "," + _LOCATED + f""",
fallen_mass AS (
    SELECT v.id, v.lon, v.lat, m.mass FROM valid v JOIN meteorites m USING (id)
    WHERE v.fall = 'Fell' AND v.year >= '1950-01-01T00:00:00.000'
),
near AS (
    SELECT c.city_id, f.mass FROM city_pts c CROSS JOIN fallen_mass f
    WHERE {_hav('c.lon', 'c.lat', 'f.lon', 'f.lat')} <= 100000
)
SELECT c.city_id, c.city, CAST(count(n.city_id) AS BIGINT) AS n_meteorites,
       coalesce(sum(n.mass), 0.0) AS total_mass
FROM city_pts c LEFT JOIN near n USING (city_id)
GROUP BY c.city_id, c.city
"""

NEAREST_SITE_PER_FORECLOSURE_SQL = r"""
WITH food AS (
    SELECT seq, Premise_Name, string_split(geolocation, ', ') AS p FROM restaurants_durham
    WHERE Rpt_Area_Desc = 'Food Service'
),
sites AS (
    SELECT seq, Premise_Name, CAST(p[2] AS DOUBLE) AS lon, CAST(p[1] AS DOUBLE) AS lat FROM food
    WHERE len(p) = 2
      AND regexp_full_match(p[1], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      AND regexp_full_match(p[2], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
),
valid_sites AS (
    SELECT * FROM sites WHERE lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90
),
filings AS (
    SELECT id, geometry.coordinates[1] AS lon, geometry.coordinates[2] AS lat FROM durham_foreclosures
    WHERE len(geometry.coordinates) = 2
      AND geometry.coordinates[1] BETWEEN -180 AND 180 AND geometry.coordinates[2] BETWEEN -90 AND 90
),
best AS (
    SELECT f.id, s.seq, s.Premise_Name, """ + _hav('f.lon', 'f.lat', 's.lon', 's.lat') + r""" AS distance_m
    FROM filings f CROSS JOIN valid_sites s
    QUALIFY row_number() OVER (PARTITION BY f.id ORDER BY distance_m, s.seq) = 1
)
SELECT f.id, b.seq AS site_seq, b.Premise_Name, b.distance_m
FROM filings f LEFT JOIN best b USING (id)
"""

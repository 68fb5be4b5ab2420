"""Geographic jobs against brute-force DuckDB statements."""

import pytest

from lodestar.plans import geo_jobs as gj
from lodestar.plans import geo_sql as sql

from .helpers import assert_same_rows, duck

CASES = [
    (gj.worldcities_ingest_job, sql.WORLDCITIES_INGEST_SQL),
    (gj.meteorites_fell_since_job, sql.METEORITES_FELL_SINCE_SQL),
    (gj.meteorites_geo_validate_job, sql.METEORITES_GEO_VALIDATE_SQL),
    (gj.geo_cell_layout_job, sql.GEO_CELL_LAYOUT_SQL),
    (gj.geo_near_point_job, sql.GEO_NEAR_POINT_SQL),
    (gj.nearest_fallen_meteorite_per_city_job, sql.NEAREST_FALLEN_METEORITE_PER_CITY_SQL),
    (gj.nearest_city_per_meteorite_job, sql.NEAREST_CITY_PER_METEORITE_SQL),
    (gj.nearest_meteorites_k_per_city_job, sql.NEAREST_METEORITES_K_PER_CITY_SQL),
    (gj.meteorites_within_radius_of_city_job, sql.METEORITES_WITHIN_RADIUS_OF_CITY_SQL),
    (gj.meteorites_count_within_radius_per_city_job, sql.METEORITES_COUNT_WITHIN_RADIUS_PER_CITY_SQL),
    (gj.nearest_site_per_foreclosure_job, sql.NEAREST_SITE_PER_FORECLOSURE_SQL),
    (gj.large_food_sites_job, sql.LARGE_FOOD_SITES_SQL),
    (gj.site_points_job, sql.SITE_POINTS_SQL),
    (gj.boundary_ring_job, sql.BOUNDARY_RING_SQL),
]


@pytest.mark.parametrize("job,statement", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd"])
def test_geo_job_matches_sql(spark, request, folder, job, statement):
    base = request.getfixturevalue(folder)
    assert_same_rows(job(spark, base), duck(base), statement, digits=8)

"""Batch profiles near places of interest, compared with their DuckDB statements."""

from __future__ import annotations

import pytest

from blotter.plans import profiles as P
from tests.conftest import assert_same_rows, duck

CASES = [
    (P.parsed_incidents, P.PARSE_INCIDENT_FIELDS_SQL),
    (P.incidents_near_places, P.INCIDENTS_NEAR_PLACES_SQL),
    (P.incident_counts, P.INCIDENT_COUNTS_SQL),
    (P.category_profile_near_places, P.CATEGORY_PROFILE_NEAR_PLACES_SQL),
    (P.victim_profile_near_places, P.VICTIM_PROFILE_NEAR_PLACES_SQL),
    (P.hourly_profile_near_places, P.HOURLY_PROFILE_NEAR_PLACES_SQL),
    (P.noon_categories_near_places, P.NOON_CATEGORIES_NEAR_PLACES_SQL),
    (P.noon_share_by_category, P.NOON_SHARE_BY_CATEGORY_SQL),
    (P.hourly_identity_theft, P.HOURLY_IDENTITY_THEFT_SQL),
    (P.hourly_excluding_noon_categories, P.HOURLY_EXCLUDING_NOON_CATEGORIES_SQL),
    (P.hourly_watched_categories, P.HOURLY_WATCHED_CATEGORIES_SQL),
    (P.category_profile_citywide, P.CATEGORY_PROFILE_CITYWIDE_SQL),
    (P.area_profile_near_places, P.AREA_PROFILE_NEAR_PLACES_SQL),
    (P.area_category_counts, P.AREA_CATEGORY_COUNTS_SQL),
    (P.category_hour_matrix, P.CATEGORY_HOUR_MATRIX_SQL),
    (P.watched_share_by_area, P.WATCHED_SHARE_BY_AREA_SQL),
    (P.daily_top_categories, P.DAILY_TOP_CATEGORIES_SQL),
    (P.monthly_category_counts, P.MONTHLY_CATEGORY_COUNTS_SQL),
    (P.top_categories_near_places, P.TOP_CATEGORIES_NEAR_PLACES_SQL),
    (P.top_category_trends, P.TOP_CATEGORY_TRENDS_SQL),
    (P.monthly_totals_near_places, P.MONTHLY_TOTALS_NEAR_PLACES_SQL),
    (P.density_grid_near_places, P.DENSITY_GRID_SQL),
    (P.densest_cells_citywide, P.DENSEST_CELLS_CITYWIDE_SQL),
    (P.incidents_per_place, P.INCIDENTS_PER_PLACE_SQL),
    (P.monthly_counts_by_place, P.MONTHLY_COUNTS_BY_PLACE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_near_counts_sum(spark, sf001):
    counts = P.incident_counts(spark, sf001).collect()[0]
    prof = P.category_profile_near_places(spark, sf001).groupBy().sum("count").collect()[0][0]
    hours = P.hourly_profile_near_places(spark, sf001).groupBy().sum("count").collect()[0][0]
    assert prof == hours == counts["near_places"]
    assert counts["total"] >= counts["with_point"] >= counts["near_places"] > 0


def test_samples_are_sub_multisets(spark, sf001):
    near = P.incidents_near_places(spark, sf001)
    n_near = near.count()
    heat = P.heatmap_sample_points(spark, sf001, n=1000, seed=7)
    got = heat.count()
    if n_near <= 1000:
        assert got == n_near
    else:
        assert abs(got - 1000) <= 4 * 1000 ** 0.5
    assert heat.exceptAll(near.select("incident_id", "lat", "lon")).count() == 0
    again = P.heatmap_sample_points(spark, sf001, n=1000, seed=7)
    assert sorted(heat.collect()) == sorted(again.collect())
    watched = P.watched_sample_points(spark, sf001, fraction=0.1, seed=3)
    w_all = P._watched_near(spark, sf001).select("incident_id", "category", "lat", "lon")
    w = w_all.count()
    assert abs(watched.count() - 0.1 * w) <= 4 * (0.1 * 0.9 * w) ** 0.5 + 1
    assert watched.exceptAll(w_all).count() == 0

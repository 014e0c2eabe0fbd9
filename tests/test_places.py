"""Near-place selection against plain Python, for few and for many places."""

from __future__ import annotations

import math
import random

import pytest
from pyspark.sql import functions as F

from blotter.operators.places import attach_nearest_place, near_place_pairs


@pytest.mark.parametrize("n_places", [1, 80, 300, 5000])
def test_nearest_and_pairs_match_plain_python(spark, n_places):
    rnd = random.Random(n_places)
    spots = [(i, rnd.uniform(33.5, 34.5), rnd.uniform(-119, -118)) for i in range(n_places)]
    spots.append((n_places, *spots[0][1:]))  # a tie goes to the lower id
    points = [(i, rnd.uniform(33.5, 34.5), rnd.uniform(-119, -118)) for i in range(300)] + [(300, *spots[0][1:]), (301, None, None)]
    near = {}
    for i, lat, lon in points[:-1]:
        found = [(math.sqrt((lat - a) ** 2 + (lon - b) ** 2), p) for p, a, b in spots]
        near[i] = sorted(x for x in found if x[0] <= 0.02)
    df = spark.createDataFrame(points, "incident_id long, lat double, lon double")
    places = spark.createDataFrame(spots, "place_id long, lat double, lon double")
    nearest = {r["incident_id"]: r["nearest_place_id"] for r in attach_nearest_place(df, places).collect()}
    assert nearest == {i: x[0][1] for i, x in near.items() if x} and nearest[300] == 0
    pairs = {(r["incident_id"], r["place_id"], r["is_nearest"]) for r in near_place_pairs(df, places).collect()}
    assert pairs == {(i, p, p == x[0][1]) for i, x in near.items() for _, p in x}


def test_boundary_is_inclusive_for_batch_and_strict_for_streams(spark):
    pts = spark.createDataFrame([(1, 0.5, 0.0), (2, 0.49, 0.0), (3, None, None)], "incident_id long, lat double, lon double")
    place = spark.createDataFrame([(1, "p", 0.0, 0.0)], "place_id long, name string, lat double, lon double")
    inclusive = {r[0] for r in attach_nearest_place(pts, place, 0.5).select("incident_id").collect()}
    strict = {r[0] for r in attach_nearest_place(pts, place, 0.5, inclusive=False).select("incident_id").collect()}
    assert inclusive == {1, 2} and strict == {2}
    assert attach_nearest_place(pts, place.where(F.lit(False)), 0.5).count() == 0

"""Hotspot k-means: planted clusters and the laws every fit must satisfy."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from blotter.operators.hotspots import assign_hotspots, fit_hotspots, hotspot_centers, hotspot_summary
from blotter.plans import profiles as P


def test_recovers_planted_blobs(spark):
    rnd = random.Random(5)
    means = [(34.0, -118.0), (35.0, -117.0), (36.5, -119.5)]
    pts = [(m[0] + rnd.uniform(-1e-3, 1e-3), m[1] + rnd.uniform(-1e-3, 1e-3)) for m in means for _ in range(50)]
    df = spark.createDataFrame(pts, "lat double, lon double")
    centers = hotspot_centers(fit_hotspots(df, k=3, seed=1))
    for m in means:
        blob = [p for p in pts if abs(p[0] - m[0]) < 0.01]
        mean = (sum(p[0] for p in blob) / len(blob), sum(p[1] for p in blob) / len(blob))
        assert min(abs(c[1] - mean[0]) + abs(c[2] - mean[1]) for c in centers) < 1e-9


def test_fit_laws_on_watched_incidents(spark, sf001):
    points = P._watched_near(spark, sf001)
    n = points.count()
    model = fit_hotspots(points, k=10, seed=32)
    centers = hotspot_centers(model)
    summary = hotspot_summary(points, centers).collect()
    assert sum(r["size"] for r in summary) == n
    assert all(r["size"] > 0 for r in summary)
    assert len({r["cost"] for r in summary}) == 1
    assigned = assign_hotspots(points, centers)
    means = {r["cluster"]: r for r in assigned.groupBy("cluster").agg(
        F.avg("lat").alias("lat"), F.avg("lon").alias("lon")).collect()}
    for r in summary:
        m = means[r["cluster"]]
        assert ((r["lat"] - m["lat"]) ** 2 + (r["lon"] - m["lon"]) ** 2) ** 0.5 <= 1e-4
    by_cat = P.hotspot_assignment_by_category(spark, sf001)
    assert by_cat.groupBy().sum("count").collect()[0][0] == n


def test_hotspot_query_columns(spark, sf0001):
    df = P.hotspot_kmeans(spark, sf0001)
    assert df.columns == ["cluster", "lat", "lon", "size", "cost"]
    assert 0 < df.count() <= 10

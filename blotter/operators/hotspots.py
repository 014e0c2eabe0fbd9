"""Hotspot clustering: k-means over raw (lat, lon) points with Spark ML.

The fit is Spark ML's distributed k-means (k-means|| seeding, one aggregation
job per round). Its points are cached for the rounds and released afterwards.
The centres are at most ``k`` rows, so assignment and cost fold them into
literal expressions and stay narrow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Far more rounds than k-means takes to settle on a plane.
MOST_ROUNDS = 100_000


def assemble_features(df: DataFrame, cols: Sequence[str] = ("lat", "lon"), out: str = "features") -> DataFrame:
    """Pack unscaled coordinates into a vector column; rows with a NULL are skipped."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip").transform(df)


def fit_hotspots(points: DataFrame, k: int = 10, seed: int = 32, cols: Sequence[str] = ("lat", "lon"), tolerance: float = 1e-7) -> KMeansModel:
    """Fit k-means, with as many rounds as it takes until no centre moves by more than ``tolerance``.

    Each centre is then the mean of its points. Equal points are one with their number as its weight, so a round costs
    no more than the distinct coordinates.
    """
    weighted = points.groupBy(*cols).agg(F.count("*").cast("double").alias("weight"))
    feats = assemble_features(weighted, cols).select("features", "weight").persist()
    try:
        return KMeans(k=k, seed=seed, maxIter=MOST_ROUNDS, tol=tolerance, featuresCol="features", weightCol="weight").fit(feats)
    finally:
        feats.unpersist()


def hotspot_centers(model: KMeansModel) -> list[tuple[int, float, float]]:
    """The centres as ``[(cluster, lat, lon), ...]`` (at most k entries)."""
    return [(i, float(c[0]), float(c[1])) for i, c in enumerate(model.clusterCenters())]


def _sq_dist(lat: Column, lon: Column, c_lat: float, c_lon: float) -> Column:
    dlat = lat - F.lit(c_lat)
    dlon = lon - F.lit(c_lon)
    return dlat * dlat + dlon * dlon


def assign_hotspots(df: DataFrame, centers: Sequence[tuple[int, float, float]], lat: str = "lat",
                    lon: str = "lon", name: str = "cluster") -> DataFrame:
    """Add the nearest centre (planar distance, ties to the lower cluster number)
    and the squared distance to it; rows without a point are dropped."""
    pts = df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    ds = [(cid, _sq_dist(F.col(lat), F.col(lon), a, b)) for cid, a, b in centers]
    best = F.least(*[d for _, d in ds]) if len(ds) > 1 else ds[0][1]
    pick = None
    for cid, d in ds:
        pick = F.when(d == best, F.lit(cid)) if pick is None else pick.when(d == best, F.lit(cid))
    return pts.withColumn(name, pick.cast("int")).withColumn("sq_dist", best)


def hotspot_summary(df: DataFrame, centers: Sequence[tuple[int, float, float]]) -> DataFrame:
    """Per cluster: centre, size, and the total cost (sum of squared distances of
    all points to their own centre), the same on every row."""
    assigned = assign_hotspots(df, centers)
    sizes = assigned.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"), F.sum("sq_dist").alias("_c"))
    centre_lat = F.element_at(F.array(*[F.lit(a) for _, a, _ in centers]), F.col("cluster") + 1)
    centre_lon = F.element_at(F.array(*[F.lit(b) for _, _, b in centers]), F.col("cluster") + 1)
    cost = sizes.select(F.sum("_c")).scalar()
    return sizes.select("cluster", centre_lat.alias("lat"), centre_lon.alias("lon"), "size", cost.alias("cost"))

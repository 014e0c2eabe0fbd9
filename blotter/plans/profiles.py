"""Batch profiles of incidents near places of interest.

Every job here starts from the raw incident table and the places table and
shares one plan shape: scan -> parse (narrow expressions) -> near-place filter
(narrow, places folded into literals) -> one hash aggregate with a map-side
partial step -> a rank over the small aggregate. No Python runs per row and
no join touches the incident rows.

Each public function takes ``(spark, data_dir)`` -- the folder holding the
Parquet tables -- and returns a DataFrame. The ``*_SQL`` constants state the
same results in DuckDB SQL for tests.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.temporal import period_label
from blotter.functions.text import NOON_DEFAULT_CATEGORIES, is_watched
from blotter.operators.aggregates import count_by, density_grid, hour_share, monthly_counts, with_group_share
from blotter.operators.filters import filter_exclude, sample_about, sample_fraction
from blotter.operators.hotspots import assign_hotspots, fit_hotspots, hotspot_centers, hotspot_summary
from blotter.operators.joins import keep_top_keys
from blotter.operators.places import (
    DEFAULT_RADIUS,
    PARSED_COLUMNS,
    attach_nearest_place,
    near_place_pairs,
    parse_incident_fields,
    with_near_places,
)
from blotter.operators.ranking import asc, measure_order, rank_rows, top_k, top_k_per_group, trim_last_period
from blotter.plans.incident_sql import NEAR_CTE, PAIRS_CTE, PARSED_CTE, WATCHED
from blotter.session import run_folder
from blotter.sources.tables import read_incidents, read_places

NEAR_COLUMNS = PARSED_COLUMNS + ["nearest_place_id", "distance"]


# --- shared inputs -----------------------------------------------------------------------------

def parsed_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every incident row with lat, lon, hour, occurred_date and occurred_ts derived."""
    return parse_incident_fields(read_incidents(spark, data_dir))


PARSE_INCIDENT_FIELDS_SQL = "WITH " + PARSED_CTE + """
SELECT incident_id, category, category_code, area, victim_age, victim_sex, lat, lon, hour,
       occurred_date, occurred_ts FROM parsed"""


def incidents_near_places(spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Incidents within ``radius`` degrees (inclusive) of any place, with the nearest
    place and its distance: the common input of every near-place profile."""
    near = attach_nearest_place(parsed_incidents(spark, data_dir), read_places(spark, data_dir), radius)
    return near.select(*NEAR_COLUMNS)


INCIDENTS_NEAR_PLACES_SQL = "WITH " + NEAR_CTE + """
SELECT incident_id, category, category_code, area, victim_age, victim_sex, lat, lon, hour,
       occurred_date, occurred_ts, nearest_place_id, distance FROM near"""


def _watched_near(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents_near_places(spark, data_dir).where(is_watched(F.col("category")))


# --- counts ------------------------------------------------------------------------------------

def incident_counts(spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """One row: all incident rows, rows with a parsed point, rows near any place."""
    near = with_near_places(parsed_incidents(spark, data_dir), read_places(spark, data_dir), radius, keep_all=True)
    return near.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull()).alias("with_point"),
        F.count_if(F.size("near") > 0).alias("near_places"),
    )


INCIDENT_COUNTS_SQL = "WITH " + NEAR_CTE + """
SELECT (SELECT count(*) FROM parsed) AS total,
       (SELECT count(*) FROM parsed WHERE lat IS NOT NULL AND lon IS NOT NULL) AS with_point,
       (SELECT count(*) FROM near) AS near_places"""


def category_profile_near_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which categories are most common near my places: count per (category, code),
    ranked by count, ties by category then code ascending, NULLs last."""
    counts = count_by(incidents_near_places(spark, data_dir), ["category", "category_code"])
    ranked = rank_rows(counts, measure_order("count", ["category", "category_code"]))
    return ranked.select("category", "category_code", "count", F.col("rank").cast("int"))


CATEGORY_PROFILE_NEAR_PLACES_SQL = "WITH " + NEAR_CTE + """
, c AS (SELECT category, category_code, count(*) AS count FROM near GROUP BY ALL)
SELECT category, category_code, count,
       CAST(row_number() OVER (ORDER BY count DESC, category ASC NULLS LAST, category_code ASC NULLS LAST) AS INT) AS rank
FROM c"""


def victim_profile_near_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near incident count per (victim_age, victim_sex); NULL, 0, -1 and '-' kept as groups."""
    return count_by(incidents_near_places(spark, data_dir), ["victim_age", "victim_sex"])


VICTIM_PROFILE_NEAR_PLACES_SQL = "WITH " + NEAR_CTE + """
SELECT victim_age, victim_sex, count(*) AS count FROM near GROUP BY ALL"""


def hourly_profile_near_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day histogram of near incidents (hour unvalidated, NULL a group)."""
    return count_by(incidents_near_places(spark, data_dir), ["hour"])


HOURLY_PROFILE_NEAR_PLACES_SQL = "WITH " + NEAR_CTE + """
SELECT hour, count(*) AS count FROM near GROUP BY ALL"""


def noon_categories_near_places(spark: SparkSession, data_dir: str, hour: int = 12) -> DataFrame:
    """Category profile of near incidents in one hour of the day (noon by default)."""
    near = incidents_near_places(spark, data_dir).where(F.col("hour") == F.lit(hour))
    counts = count_by(near, ["category", "category_code"])
    ranked = rank_rows(counts, measure_order("count", ["category", "category_code"]))
    return ranked.select("category", "category_code", "count", F.col("rank").cast("int"))


NOON_CATEGORIES_NEAR_PLACES_SQL = "WITH " + NEAR_CTE + """
, c AS (SELECT category, category_code, count(*) AS count FROM near WHERE hour = 12 GROUP BY ALL)
SELECT category, category_code, count,
       CAST(row_number() OVER (ORDER BY count DESC, category ASC NULLS LAST, category_code ASC NULLS LAST) AS INT) AS rank
FROM c"""


def noon_share_by_category(spark: SparkSession, data_dir: str, hour: int = 12) -> DataFrame:
    """Per (category, code): near rows in the noon hour, all near rows, their share;
    exposes categories whose times default to noon."""
    shares = hour_share(incidents_near_places(spark, data_dir), ["category", "category_code"], hour)
    ranked = rank_rows(shares, measure_order("share", ["category", "category_code"]))
    return ranked.select("category", "category_code", "count_noon", "count_total", "share",
                         F.col("rank").cast("int"))


NOON_SHARE_BY_CATEGORY_SQL = "WITH " + NEAR_CTE + """
, c AS (SELECT category, category_code, count(*) FILTER (WHERE hour = 12) AS count_noon,
               count(*) AS count_total FROM near GROUP BY ALL)
SELECT category, category_code, count_noon, count_total, count_noon / count_total AS share,
       CAST(row_number() OVER (ORDER BY count_noon / count_total DESC, category ASC NULLS LAST,
                                        category_code ASC NULLS LAST) AS INT) AS rank
FROM c WHERE count_noon > 0"""


def hourly_identity_theft(spark: SparkSession, data_dir: str, category: str = "THEFT OF IDENTITY") -> DataFrame:
    """Hour-of-day histogram of near incidents of one category (exact text match)."""
    near = incidents_near_places(spark, data_dir).where(F.col("category") == F.lit(category))
    return count_by(near, ["hour"])


HOURLY_IDENTITY_THEFT_SQL = "WITH " + NEAR_CTE + """
SELECT hour, count(*) AS count FROM near WHERE category = 'THEFT OF IDENTITY' GROUP BY ALL"""


def hourly_excluding_noon_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day histogram of near incidents without the two noon-default categories
    (NULL categories are dropped too)."""
    near = filter_exclude(incidents_near_places(spark, data_dir), "category", NOON_DEFAULT_CATEGORIES)
    return count_by(near, ["hour"])


HOURLY_EXCLUDING_NOON_CATEGORIES_SQL = "WITH " + NEAR_CTE + """
SELECT hour, count(*) AS count FROM near
WHERE category NOT IN ('DOCUMENT FORGERY / STOLEN FELONY', 'THEFT OF IDENTITY') GROUP BY ALL"""


def hourly_watched_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hour-of-day histogram of near assaults, burglaries and robberies."""
    return count_by(_watched_near(spark, data_dir), ["hour"])


HOURLY_WATCHED_CATEGORIES_SQL = "WITH " + NEAR_CTE + f"""
SELECT hour, count(*) AS count FROM near WHERE {WATCHED} GROUP BY ALL"""


def category_profile_citywide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and share per (category, code) over the whole table, ranked."""
    counts = count_by(read_incidents(spark, data_dir), ["category", "category_code"])
    total = counts.select(F.sum("count")).scalar()
    ranked = rank_rows(counts.withColumn("share", F.col("count") / total),
                       measure_order("count", ["category", "category_code"]))
    return ranked.select("category", "category_code", "count", "share", F.col("rank").cast("int"))


CATEGORY_PROFILE_CITYWIDE_SQL = """
WITH c AS (SELECT category, category_code, count(*) AS count FROM incident_reports GROUP BY ALL)
SELECT category, category_code, count, count / (SELECT count(*) FROM incident_reports) AS share,
       CAST(row_number() OVER (ORDER BY count DESC, category ASC NULLS LAST, category_code ASC NULLS LAST) AS INT) AS rank
FROM c"""


def area_profile_near_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near incident count per area text, ranked by count then area."""
    counts = count_by(incidents_near_places(spark, data_dir), ["area"])
    return rank_rows(counts, measure_order("count", ["area"])).select(
        "area", "count", F.col("rank").cast("int"))


AREA_PROFILE_NEAR_PLACES_SQL = "WITH " + NEAR_CTE + """
, c AS (SELECT area, count(*) AS count FROM near GROUP BY ALL)
SELECT area, count, CAST(row_number() OVER (ORDER BY count DESC, area ASC NULLS LAST) AS INT) AS rank FROM c"""


def area_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Citywide count per (area, category) and its share of the area's rows."""
    counts = count_by(read_incidents(spark, data_dir), ["area", "category"])
    return with_group_share(counts, "count", ["area"], "area_share")


AREA_CATEGORY_COUNTS_SQL = """
WITH c AS (SELECT area, category, count(*) AS count FROM incident_reports GROUP BY ALL)
SELECT area, category, count, count / sum(count) OVER (PARTITION BY area) AS area_share FROM c"""


def category_hour_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near count per (category, hour) and its share of the category's near rows."""
    counts = count_by(incidents_near_places(spark, data_dir), ["category", "hour"])
    return with_group_share(counts, "count", ["category"], "category_share")


CATEGORY_HOUR_MATRIX_SQL = "WITH " + NEAR_CTE + """
, c AS (SELECT category, hour, count(*) AS count FROM near GROUP BY ALL)
SELECT category, hour, count, count / sum(count) OVER (PARTITION BY category) AS category_share FROM c"""


def watched_share_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: all rows, watched rows (assault, burglary, robbery) and their share."""
    agg = read_incidents(spark, data_dir).groupBy("area").agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(is_watched(F.col("category"))).alias("watched"),
    ).withColumn("share", F.col("watched") / F.col("total"))
    return rank_rows(agg, measure_order("share", ["area"])).select(
        "area", "total", "watched", "share", F.col("rank").cast("int"))


WATCHED_SHARE_BY_AREA_SQL = f"""
WITH c AS (SELECT area, count(*) AS total, count(*) FILTER (WHERE {WATCHED}) AS watched
           FROM incident_reports GROUP BY ALL)
SELECT area, total, watched, watched / total AS share,
       CAST(row_number() OVER (ORDER BY watched / total DESC, area ASC NULLS LAST) AS INT) AS rank FROM c"""


def daily_top_categories(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The ``k`` most frequent categories on each day of occurrence."""
    parsed = parsed_incidents(spark, data_dir).where(F.col("occurred_date").isNotNull())
    counts = count_by(parsed, ["occurred_date", "category"])
    top = top_k_per_group(counts, ["occurred_date"], measure_order("count", ["category"]), k)
    return top.select("occurred_date", F.col("rank").cast("int"), "category", "count")


DAILY_TOP_CATEGORIES_SQL = "WITH " + PARSED_CTE + """
, c AS (SELECT occurred_date, category, count(*) AS count FROM parsed
        WHERE occurred_date IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY occurred_date
                     ORDER BY count DESC, category ASC NULLS LAST) AS INT) AS rank FROM c)
SELECT occurred_date, rank, category, count FROM r WHERE rank <= 5"""


# --- trends ------------------------------------------------------------------------------------

def monthly_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near count per (year, month, category) of occurrence; bad dates form the NULL month."""
    return monthly_counts(incidents_near_places(spark, data_dir), "occurred_date", ["category"]).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "category", "count")


MONTHLY_CATEGORY_COUNTS_SQL = "WITH " + NEAR_CTE + """
SELECT CAST(year(occurred_date) AS INT) AS year, CAST(month(occurred_date) AS INT) AS month, category,
       count(*) AS count FROM near GROUP BY ALL"""


def top_categories_near_places(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """The ``k`` most frequent category texts near the places (NULL may take a place)."""
    counts = count_by(incidents_near_places(spark, data_dir), ["category"])
    return top_k(counts, measure_order("count", ["category"]), k).select(
        F.col("rank").cast("int"), "category", "count")


TOP_CATEGORIES_NEAR_PLACES_SQL = "WITH " + NEAR_CTE + """
, c AS (SELECT category, count(*) AS count FROM near GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY count DESC, category ASC NULLS LAST) AS INT) AS rank FROM c)
SELECT rank, category, count FROM r WHERE rank <= 30"""


def top_category_trends(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Monthly series of the ``k`` most frequent near categories, each without its
    own last month, labelled 'year/month'. The top k are chosen before trimming;
    a NULL category among them yields no series."""
    monthly = monthly_counts(incidents_near_places(spark, data_dir), "occurred_date", ["category"])
    series = keep_top_keys(monthly, "category", k)
    order = [F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first()]
    trimmed = trim_last_period(series, ["category"], order)
    return trimmed.select(
        "category", F.col("year").cast("int"), F.col("month").cast("int"),
        period_label(F.col("year"), F.col("month")).alias("period"), "idx", "count")


TOP_CATEGORY_TRENDS_SQL = "WITH " + NEAR_CTE + """
, c AS (SELECT category, count(*) AS count FROM near GROUP BY ALL),
top AS (SELECT category FROM c ORDER BY count DESC, category ASC NULLS LAST LIMIT 30),
m AS (SELECT CAST(year(occurred_date) AS INT) AS year, CAST(month(occurred_date) AS INT) AS month,
             category, count(*) AS count FROM near WHERE category IN (SELECT category FROM top) GROUP BY ALL),
s AS (SELECT *, CAST(row_number() OVER (PARTITION BY category ORDER BY year ASC NULLS FIRST,
                     month ASC NULLS FIRST) - 1 AS INT) AS idx,
             count(*) OVER (PARTITION BY category) AS n FROM m)
SELECT category, year, month,
       CASE WHEN year IS NOT NULL THEN CAST(year AS VARCHAR) || '/' || CAST(month AS VARCHAR) END AS period,
       idx, count FROM s WHERE idx < n - 1"""


def monthly_totals_near_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near count per occurrence month, labelled and numbered in calendar order."""
    monthly = monthly_counts(incidents_near_places(spark, data_dir), "occurred_date", [])
    ranked = rank_rows(monthly, [asc("year"), asc("month")], "seq")
    return ranked.select(
        F.col("year").cast("int"), F.col("month").cast("int"),
        period_label(F.col("year"), F.col("month")).alias("period"), "count", F.col("seq").cast("int"))


MONTHLY_TOTALS_NEAR_PLACES_SQL = "WITH " + NEAR_CTE + """
, m AS (SELECT CAST(year(occurred_date) AS INT) AS year, CAST(month(occurred_date) AS INT) AS month,
               count(*) AS count FROM near GROUP BY ALL)
SELECT year, month,
       CASE WHEN year IS NOT NULL THEN CAST(year AS VARCHAR) || '/' || CAST(month AS VARCHAR) END AS period,
       count, CAST(row_number() OVER (ORDER BY year ASC NULLS LAST, month ASC NULLS LAST) AS INT) AS seq FROM m"""


# --- spatial -----------------------------------------------------------------------------------

def density_grid_near_places(spark: SparkSession, data_dir: str, cell: float = 0.005) -> DataFrame:
    """Near incidents per lat/lon cell of side ``cell`` degrees: the data of a heat map."""
    return density_grid(incidents_near_places(spark, data_dir), cell)


DENSITY_GRID_SQL = "WITH " + NEAR_CTE + """
, c AS (SELECT CAST(floor(lat / 0.005) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.005) AS BIGINT) AS cell_lon,
               count(*) AS count FROM near GROUP BY ALL)
SELECT cell_lat, cell_lon, cell_lat * CAST(0.005 AS DOUBLE) AS min_lat, cell_lon * CAST(0.005 AS DOUBLE) AS min_lon, count FROM c"""


def densest_cells_citywide(spark: SparkSession, data_dir: str, cell: float = 0.01, k: int = 20) -> DataFrame:
    """The ``k`` grid cells with the most incidents over the whole table."""
    cells = density_grid(parsed_incidents(spark, data_dir), cell)
    with_point = cells.select(F.sum("count")).scalar()
    top = top_k(cells, [F.col("count").desc(), F.col("cell_lat").asc(), F.col("cell_lon").asc()], k)
    return top.select(F.col("rank").cast("int"), "cell_lat", "cell_lon", "count",
                      (F.col("count") / with_point).alias("share"))


DENSEST_CELLS_CITYWIDE_SQL = "WITH " + PARSED_CTE + """
, c AS (SELECT CAST(floor(lat / 0.01) AS BIGINT) AS cell_lat, CAST(floor(lon / 0.01) AS BIGINT) AS cell_lon,
               count(*) AS count FROM parsed WHERE lat IS NOT NULL AND lon IS NOT NULL GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (ORDER BY count DESC, cell_lat, cell_lon) AS INT) AS rank FROM c)
SELECT rank, cell_lat, cell_lon, count, count / (SELECT sum(count) FROM c) AS share FROM r WHERE rank <= 20"""


def heatmap_sample_points(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """About ``n`` random near incident points: each is kept with probability min(1, n/N), the same ones for a seed."""
    return sample_about(incidents_near_places(spark, data_dir).select("incident_id", "lat", "lon"), n, seed)


def watched_sample_points(spark: SparkSession, data_dir: str, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """A random share of the near assaults, burglaries and robberies, the same rows for a seed."""
    return sample_fraction(_watched_near(spark, data_dir).select("incident_id", "category", "lat", "lon"), fraction, seed)


# --- per place ---------------------------------------------------------------------------------

def incidents_per_place(spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Per place: incidents within reach, how many are watched, and for how many it
    is the nearest place. Every place gets a row, with zeros when nothing is near."""
    places = read_places(spark, data_dir)
    pairs = near_place_pairs(parsed_incidents(spark, data_dir), places, radius)
    agg = pairs.groupBy("place_id").agg(
        F.count(F.lit(1)).alias("near"),
        F.count_if(is_watched(F.col("category"))).alias("watched"),
        F.count_if(F.col("is_nearest")).alias("nearest"),
    )
    return places.select("place_id", "name").join(agg, "place_id", "left").select(
        "place_id", "name", *[F.coalesce(F.col(c), F.lit(0).cast("long")).alias(c)
                              for c in ("near", "watched", "nearest")])


INCIDENTS_PER_PLACE_SQL = "WITH " + PAIRS_CTE + f""",
a AS (SELECT place_id, count(*) AS near, count(*) FILTER (WHERE {WATCHED}) AS watched,
             count(*) FILTER (WHERE place_id = nearest_place_id) AS nearest FROM pairs GROUP BY ALL)
SELECT p.place_id, p.name, coalesce(a.near, 0) AS near, coalesce(a.watched, 0) AS watched,
       coalesce(a.nearest, 0) AS nearest
FROM places p LEFT JOIN a ON p.place_id = a.place_id"""


def monthly_counts_by_place(spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Near incident count per (place, occurrence year, month); a row near two
    places counts for both."""
    pairs = near_place_pairs(parsed_incidents(spark, data_dir), read_places(spark, data_dir), radius)
    return monthly_counts(pairs, "occurred_date", ["place_id"]).select(
        "place_id", F.col("year").cast("int"), F.col("month").cast("int"), "count")


MONTHLY_COUNTS_BY_PLACE_SQL = "WITH " + PAIRS_CTE + """
SELECT place_id, CAST(year(occurred_date) AS INT) AS year, CAST(month(occurred_date) AS INT) AS month,
       count(*) AS count FROM pairs GROUP BY ALL"""


# --- hotspots ----------------------------------------------------------------------------------

def fit_hotspot_model(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 32, model_path: str | None = None):
    """Fit the hotspot k-means on near watched incidents; save it when a path is given."""
    model = fit_hotspots(_watched_near(spark, data_dir), k=k, seed=seed)
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def hotspot_kmeans(spark: SparkSession, data_dir: str, k: int = 10, seed: int = 32, model_path: str | None = None) -> DataFrame:
    """Ten hotspot centres of near assaults, burglaries and robberies, with the size
    of each cluster and the total cost. The fitted model is saved below the
    checkpoint folder (or ``model_path``) for later assignment."""
    path = model_path or f"{run_folder(spark, 'hotspot_model')}/model"
    model = fit_hotspot_model(spark, data_dir, k, seed, path)
    return hotspot_summary(_watched_near(spark, data_dir), hotspot_centers(model))


def hotspot_assignment_by_category(spark: SparkSession, data_dir: str, model_path: str | None = None,
                                   k: int = 10, seed: int = 32) -> DataFrame:
    """Per (cluster, watched category): near incidents the hotspot model assigns.
    Uses the saved model at ``model_path``, else fits one."""
    if model_path:
        model = KMeansModel.load(model_path)
    else:
        model = fit_hotspot_model(spark, data_dir, k, seed)
    assigned = assign_hotspots(_watched_near(spark, data_dir), hotspot_centers(model))
    return count_by(assigned, ["cluster", "category"])

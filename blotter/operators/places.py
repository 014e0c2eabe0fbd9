"""Incidents near places of interest.

Places are sorted into the cells of a grid that are as wide as the radius, each
into its own cell and the eight around it. An incident then meets all places it
can be near in one lookup of its own cell. That lookup is an equi-join with at most
one partner, so it never multiplies rows; Spark broadcasts the cells while they
are small and shuffles by cell beyond. Batch tables and streams share the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.geo import grid_cell, parse_point, planar_distance
from blotter.functions.temporal import event_timestamp, hour_bin, parse_date

DEFAULT_RADIUS = 0.02

PARSED_COLUMNS = [
    "incident_id", "category", "category_code", "area", "victim_age", "victim_sex",
    "lat", "lon", "hour", "occurred_date", "occurred_ts",
]


def parse_incident_fields(incidents: DataFrame, keep_all: bool = False) -> DataFrame:
    """Derive lat, lon, hour, occurred_date and occurred_ts on every incident row.

    One output row per input row; bad values become NULL, never errors.
    With ``keep_all`` every source column is kept, else the profile columns.
    """
    pt = parse_point(F.col("location"))
    date = parse_date(F.col("date_occurred"))
    out = incidents.select(
        "*",
        pt["lat"].alias("lat"),
        pt["lon"].alias("lon"),
        hour_bin(F.col("time_occurred")).alias("hour"),
        date.alias("occurred_date"),
    ).withColumn("occurred_ts", event_timestamp(F.col("occurred_date"), F.col("time_occurred")))
    if keep_all:
        return out
    return out.select(*PARSED_COLUMNS)


def with_near_places(points: DataFrame, places: DataFrame, radius: float = DEFAULT_RADIUS, inclusive: bool = True,
                     keep_all: bool = False) -> DataFrame:
    """``points`` (with ``lat`` and ``lon``) and ``near``: the places within ``radius``, as structs (distance, place_id).

    Rows in a cell without places are left out, or with ``keep_all`` kept with an
    empty ``near``. Rows near no place may remain with an empty ``near`` either way.
    """
    side = radius * (1 + 1e-6)  # a little wider, so that rounding can't put a near place two cells away

    def cell(x: int = 0, y: int = 0):
        return F.struct((grid_cell("lat", side) + x).alias("_x"), (grid_cell("lon", side) + y).alias("_y"))

    around = F.array(*[cell(x, y) for x in (-1, 0, 1) for y in (-1, 0, 1)])
    cells = places.where("lat is not null and lon is not null").select(
        F.struct("place_id", "lat", "lon").alias("place"), F.inline(around)
    ).groupBy("_x", "_y").agg(F.collect_list("place").alias("_places"))
    # The cell comes from a generator, so that Spark doesn't parse points again to test the join key for NULL.
    own = points.select("*", F.inline(F.array(cell())))
    within = F.filter(
        F.transform("_places", lambda p: F.struct(
            planar_distance(F.col("lat"), F.col("lon"), p["lat"], p["lon"]).alias("distance"), p["place_id"].alias("place_id"))),
        lambda p: p["distance"] <= radius if inclusive else p["distance"] < radius)
    joined = own.join(cells, ["_x", "_y"], "left" if keep_all else "inner")
    return joined.select(*points.columns, F.coalesce(within, F.array().cast("array<struct<distance:double,place_id:bigint>>")).alias("near"))


def attach_nearest_place(parsed: DataFrame, places: DataFrame, radius: float = DEFAULT_RADIUS,
                         inclusive: bool = True) -> DataFrame:
    """Keep rows whose point lies within ``radius`` of at least one place and add
    ``nearest_place_id`` (ties to the lower id) and ``distance`` to it.

    A row near several places appears once; repeated input rows stay repeated.
    """
    near = with_near_places(parsed, places, radius, inclusive)
    nearest = F.filter(F.array(F.array_min("near")), lambda p: p.isNotNull())
    return near.select(*parsed.columns, F.explode(nearest).alias("_p")).select(
        *parsed.columns, F.col("_p.place_id").alias("nearest_place_id"), F.col("_p.distance").alias("distance"))


def near_place_pairs(parsed: DataFrame, places: DataFrame, radius: float = DEFAULT_RADIUS,
                     inclusive: bool = True) -> DataFrame:
    """One row per (incident row, place within ``radius``): a row near two places
    appears twice, with ``place_id`` and ``distance`` of each. ``is_nearest`` flags
    the pair whose place is the row's nearest (ties to the lower id)."""
    near = with_near_places(parsed, places, radius, inclusive)
    return near.select(*parsed.columns, "near", F.explode("near").alias("_p")).select(
        *parsed.columns, "_p.place_id", "_p.distance", (F.col("_p") == F.array_min("near")).alias("is_nearest"))

"""Windowed statistics of incident events: counts, near counts and top-k keys.

The streaming side keeps one small table of **panes**: per one-hour tumbling
window of report time and per (metric, key), the number of events. Each event
is expanded into a few (metric, key, weight) rows -- its total, whether it is
near the watched place, its category, its area -- and one aggregation sums
them. One streaming query therefore feeds every statistic.

Every other statistic is derived from the panes, which are tiny (hours x
keys), never from raw events:

* tumbling windows are the panes themselves;
* a sliding window of h hours is the sum of its h panes (each pane is added to
  the h windows that contain it), instead of copying every raw event h times;
* top-k per window ranks the window's keys with a partitioned row_number.

Windows are ``[start, end)`` on report time, aligned to whole UTC hours. A
window exists when it holds at least one event; "near" is 0, not absent, when
a window has events but none near.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.geo import planar_distance, split_point
from blotter.operators.places import with_near_places
from blotter.operators.ranking import measure_order, top_k_per_group

PANE_SCHEMA = T.StructType([
    T.StructField("pane_start", T.TimestampType(), True),
    T.StructField("metric", T.StringType(), True),
    T.StructField("key", T.StringType(), True),
    T.StructField("value", T.LongType(), True),
])
PANE_KEYS = ["pane_start", "metric", "key"]

RANKED_METRICS = ("category", "area")


#: The event column that each metric needs.
METRIC_FIELDS = {"near": "location", "near_place": "location", "category": "category", "area": "area", "shard": "shard_id"}


def near_point_flag(anchor: tuple[float, float] | None, radius: float = 0.02, location: str = "location") -> Column:
    """True when the event's point is strictly within ``radius`` of ``anchor``;
    False for NULL, empty or unreadable locations, and when there is no anchor."""
    if anchor is None:
        return F.lit(False)
    pt = split_point(F.col(location))
    return F.coalesce(planar_distance(pt["lat"], pt["lon"], *map(F.lit, anchor)) < F.lit(radius), F.lit(False))


def metric_rows(metrics: Sequence[str], watched: tuple[float, float] | None = None, radius: float = 0.02) -> Column:
    """The array of (metric, key, weight) structs one event contributes. ``near_place``
    gives one for each place in the event's ``near`` column, and none for other places."""
    def entry(metric: str, key: Column, weight: Column = F.lit(1)) -> Column:
        return F.struct(F.lit(metric).alias("metric"), key.cast("string").alias("key"), weight.cast("long").alias("weight"))

    single = {
        "total": lambda: entry("total", F.lit(None)),
        "near": lambda: entry("near", F.lit(None), near_point_flag(watched, radius)),
        "category": lambda: entry("category", F.col("category")),
        "area": lambda: entry("area", F.col("area")),
        "shard": lambda: entry("shard", F.col("shard_id")),
    }
    rows = F.array(*[single[m]() for m in metrics if m != "near_place"])
    if "near_place" in metrics:
        rows = F.concat(rows, F.transform("near", lambda p: entry("near_place", p["place_id"])))
    return rows


def pane_counts(events: DataFrame, metrics: Sequence[str], watched: tuple[float, float] | None = None,
                places: DataFrame | None = None, radius: float = 0.02, size: str = "1 hour", ts: str = "report_ts") -> DataFrame:
    """The pane table of ``events``: per (tumbling window, metric, key), the summed weight.
    ``near_place`` needs ``places``."""
    if "near_place" in metrics:
        events = with_near_places(events.select("*", F.inline(F.array(split_point("location")))), places, radius, inclusive=False, keep_all=True)
    rows = events.select(F.window(ts, size)["start"].alias("pane_start"), F.inline(metric_rows(metrics, watched, radius)))
    return rows.groupBy(*PANE_KEYS).agg(F.sum("weight").alias("value"))


def sliding(panes: DataFrame, size_hours: int, slide_hours: int = 1) -> DataFrame:
    """Sum panes into windows of ``size_hours`` ending every ``slide_hours`` on whole
    hours: (window_end, metric, key, value). A pane starting at s lies in the
    windows ending at s + 1h ... s + size_hours."""
    offs = F.sequence(F.lit(1), F.lit(int(size_hours)))
    spread = panes.select("metric", "key", "value", F.explode(offs).alias("i"),
                          "pane_start").withColumn(
        "window_end", F.timestamp_add("HOUR", F.col("i"), F.col("pane_start")))
    if slide_hours != 1:
        spread = spread.where(F.pmod(F.unix_seconds(F.col("window_end")) / 3600, F.lit(slide_hours)) == 0)
    return spread.groupBy("window_end", "metric", "key").agg(F.sum("value").alias("value"))


def ranked(view: DataFrame, group: Sequence[str], k: int = 5) -> DataFrame:
    """Top ``k`` keys per group by value, ties by key ascending, NULL last."""
    return top_k_per_group(view, group, measure_order("value", ["key"]), k)


def multi_horizon(panes: DataFrame, horizons: Sequence[int] = (1, 6, 12), k: int = 5) -> DataFrame:
    """All statistics at every horizon: (horizon_hours, window_end, metric, rank, key, value).
    Totals and near counts carry NULL rank and key; category and area rows are
    the top ``k`` of each window."""
    out = None
    for h in horizons:
        view = sliding(panes, h).withColumn("horizon_hours", F.lit(int(h)))
        plain = view.where(~F.col("metric").isin(*RANKED_METRICS)).select(
            "horizon_hours", "window_end", "metric", F.lit(None).cast("int").alias("rank"),
            F.lit(None).cast("string").alias("key"), "value")
        top = ranked(view.where(F.col("metric").isin(*RANKED_METRICS)),
                     ["horizon_hours", "window_end", "metric"], k).select(
            "horizon_hours", "window_end", "metric", F.col("rank").cast("int"), "key", "value")
        part = plain.unionByName(top)
        out = part if out is None else out.unionByName(part)
    return out

"""Counting aggregates. Every group-by here is a hash aggregate with a map-side
partial step, so the shuffle carries one row per group and task, not raw rows;
a hot key costs no more than a cold one."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from blotter.functions.geo import grid_cell
from blotter.functions.temporal import year_month


def count_by(df: DataFrame, keys: Sequence[str | Column], name: str = "count") -> DataFrame:
    """Rows per distinct key tuple; NULL is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def with_group_share(df: DataFrame, measure: str, group: Sequence[str], name: str) -> DataFrame:
    """``measure`` divided by its sum over each ``group`` (on an aggregate)."""
    return df.withColumn(name, F.col(measure) / F.sum(measure).over(Window.partitionBy(*group)))


def hour_share(df: DataFrame, keys: Sequence[str], hour: int = 12, hour_col: str = "hour") -> DataFrame:
    """Per key: rows in hour ``hour``, all rows, and their ratio; keys never seen
    in that hour are absent. One aggregate pass, no join."""
    agg = df.groupBy(*keys).agg(
        F.count_if(F.col(hour_col) == F.lit(hour)).alias("count_noon"),
        F.count(F.lit(1)).alias("count_total"),
    )
    return agg.where(F.col("count_noon") > 0).withColumn("share", F.col("count_noon") / F.col("count_total"))


def monthly_counts(df: DataFrame, date: str = "occurred_date", keys: Sequence[str] = ("category",)) -> DataFrame:
    """Rows per (year, month, *keys); NULL dates form the NULL year/month group."""
    y, m = year_month(F.col(date))
    return count_by(df, [y.alias("year"), m.alias("month"), *keys])


def density_grid(df: DataFrame, cell: float, lat: str = "lat", lon: str = "lon",
                 keys: Sequence[str] = ()) -> DataFrame:
    """Rows per lat/lon grid cell (cell index = floor(coordinate / cell)) with the
    cell's lower corner; rows without a point are skipped."""
    pts = df.where(F.col(lat).isNotNull() & F.col(lon).isNotNull())
    counts = count_by(pts, [*keys, grid_cell(F.col(lat), cell).alias("cell_lat"),
                            grid_cell(F.col(lon), cell).alias("cell_lon")])
    return counts.select(
        *keys, "cell_lat", "cell_lon",
        (F.col("cell_lat") * F.lit(float(cell))).alias("min_lat"),
        (F.col("cell_lon") * F.lit(float(cell))).alias("min_lon"),
        "count",
    )

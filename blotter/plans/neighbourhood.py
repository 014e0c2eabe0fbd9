"""Reports for people who live near a place: everything at once, trends, and the safest hours.

``neighbourhood_report`` makes all counts of a first analysis in one pass over raw CSV files. The other two say which
categories rise or fall, and when it is safest to be out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.temporal import year_month
from blotter.functions.text import NOON_DEFAULT_CATEGORIES, is_watched
from blotter.operators.places import DEFAULT_RADIUS, near_place_pairs, parse_incident_fields, with_near_places
from blotter.plans.incident_sql import PAIRS_CTE, WATCHED
from blotter.plans.ingest import run_ingest
from blotter.plans.profiles import TOP_CATEGORY_TRENDS_SQL, parsed_incidents, top_category_trends
from blotter.session import run_folder
from blotter.sources.csv_lines import good_rows
from blotter.sources.tables import read_places

GROUP_COLUMNS = {"category": "string", "category_code": "int", "victim_age": "int", "victim_sex": "string", "hour": "long", "year": "int", "month": "int"}


def _sections() -> Column:
    """The (section, group) entries of one incident; ``is_near`` says whether it lies near a place."""
    def entry(section: str, *columns: str) -> Column:
        return F.struct(F.lit(section).alias("section"), *(
            (F.col(c) if c in columns else F.lit(None)).cast(kind).alias(c) for c, kind in GROUP_COLUMNS.items()))

    near, category = F.col("is_near"), F.col("category")
    entries = [
        entry("total"),
        F.when(near, entry("near")),
        F.when(near, entry("category", "category", "category_code")),
        F.when(near, entry("victim", "victim_age", "victim_sex")),
        F.when(near, entry("hour", "hour")),
        F.when(near & (F.col("hour") == 12), entry("noon", "category", "category_code")),
        F.when(near & (category == "THEFT OF IDENTITY"), entry("identity_theft", "hour")),
        F.when(near & ~category.isin(list(NOON_DEFAULT_CATEGORIES)), entry("without_noon", "hour")),
        F.when(near & is_watched(category), entry("watched", "hour")),
        F.when(near, entry("month", "category", "year", "month")),
    ]
    return F.filter(F.array(*entries), lambda e: e.isNotNull())


def count_sections(incidents: DataFrame, places: DataFrame, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Every count about ``incidents`` and the places, from one scan: each task adds up its own rows of all sections."""
    year, month = year_month("occurred_date")
    rows = with_near_places(parse_incident_fields(incidents), places, radius, keep_all=True).select(
        "*", (F.size("near") > 0).alias("is_near"), year.alias("year"), month.alias("month"))
    counted = rows.select(F.inline(_sections())).withColumn("n", F.lit(1).cast("long"))
    none = incidents.sparkSession.createDataFrame([("total", 0), ("near", 0)], "section string, n long").select(
        "section", *(F.lit(None).cast(kind).alias(c) for c, kind in GROUP_COLUMNS.items()), "n")
    return counted.unionByName(none).groupBy("section", *GROUP_COLUMNS).agg(F.sum("n").alias("count"))


def neighbourhood_report(spark: SparkSession, data_dir: str, csv: str | None = None, out: str | None = None) -> DataFrame:
    """All counts of the analysis, one row for each section and group, from raw incident CSV.

    ``csv`` is a file or folder of CSV files in any store that Spark reads; without it the stored table of lines is read.
    The report, the typed incidents and the lines that don't fit are written below ``out``.
    """
    out = out or run_folder(spark, "neighbourhood_report")
    incidents = good_rows(run_ingest(spark, data_dir, out, csv))
    count_sections(incidents, read_places(spark, data_dir)).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def category_trend_direction(spark: SparkSession, data_dir: str, k: int = 30) -> DataFrame:
    """Which of the ``k`` most frequent near categories rise and which fall, by the least-squares slope of their monthly counts.

    Months without incidents count 0, but need no rows: the slope follows from sums over the months that have some.
    """
    points = top_category_trends(spark, data_dir, k).where("year is not null").select(
        "category", (F.col("year").cast("long") * 12 + F.col("month")).alias("at"), "count")
    sums = points.groupBy("category").agg(
        F.min("at").alias("first"), (F.max("at") - F.min("at") + 1).alias("n"), F.sum("count").alias("y"), F.sum(F.col("at") * F.col("count")).alias("xy"))
    n, y, xy = F.col("n"), F.col("y"), F.col("xy") - F.col("first") * F.col("y")
    # The positions 0 to n - 1 add up to n (n - 1) / 2, and their squares deviate from their mean by n (n^2 - 1) / 12 in all.
    slope = (2 * xy - (n - 1) * y) * 6.0 / (n * (n * n - 1))
    sloped = sums.where("n >= 2").select(
        "category", n.cast("int").alias("months"), y.alias("total"), F.when(F.abs(slope) < 1e-9, F.lit(0.0)).otherwise(slope).alias("slope"))
    direction = F.when(F.col("slope") > 0, "rising").when(F.col("slope") < 0, "falling").otherwise("steady")
    return sloped.withColumn("direction", direction)


CATEGORY_TREND_DIRECTION_SQL = f"""
WITH t AS ({TOP_CATEGORY_TRENDS_SQL}),
s AS (SELECT category, year * 12 + month AS month_no, count FROM t WHERE year IS NOT NULL),
b AS (SELECT category, min(month_no) AS low, max(month_no) AS high FROM s GROUP BY ALL HAVING max(month_no) > min(month_no)),
g AS (SELECT b.category, r.month_no - b.low AS x, coalesce(s.count, 0) AS y
      FROM b, LATERAL (SELECT unnest(range(b.low, b.high + 1)) AS month_no) r LEFT JOIN s ON s.category = b.category AND s.month_no = r.month_no),
l AS (SELECT category, CAST(count(*) AS INT) AS months, CAST(sum(y) AS BIGINT) AS total, regr_slope(y, x) AS raw FROM g GROUP BY ALL)
SELECT category, months, total, CASE WHEN abs(raw) < 1e-9 THEN 0 ELSE raw END AS slope,
       CASE WHEN abs(raw) < 1e-9 THEN 'steady' WHEN raw > 0 THEN 'rising' ELSE 'falling' END AS direction FROM l"""


def _weekend_days(upto: Column) -> Column:
    """Saturdays and Sundays up to a day, numbered from 1970-01-01 (a Thursday), less a constant."""
    return F.floor((upto - 2) / 7) + F.floor((upto - 3) / 7)


def safer_schedule_by_place(spark: SparkSession, data_dir: str, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Assaults, burglaries and robberies near each place for every hour of weekdays and of weekends, safest first."""
    parsed, places = parsed_incidents(spark, data_dir), read_places(spark, data_dir)
    day_type = F.when(F.dayofweek("occurred_date").isin(1, 7), "weekend").otherwise("weekday")
    watched = parsed.where(is_watched(F.col("category")) & F.col("occurred_ts").isNotNull())
    counts = near_place_pairs(watched, places, radius).groupBy("place_id", day_type.alias("day_type"), "hour").agg(F.count("*").alias("found"))

    first, last = F.unix_date(F.min("occurred_date")), F.unix_date(F.max("occurred_date"))
    weekends = _weekend_days(last) - _weekend_days(first - 1)
    days = parsed.agg(F.coalesce(weekends, F.lit(0)).cast("long").alias("weekend"), F.coalesce(last - first + 1 - weekends, F.lit(0)).cast("long").alias("weekday"))
    calendar = days.select(F.inline(F.array(*(F.struct(F.lit(t).alias("day_type"), F.col(t).alias("days")) for t in ("weekday", "weekend")))))
    hours = places.select("place_id", F.explode(F.array(F.lit("weekday"), F.lit("weekend"))).alias("day_type")).select(
        "*", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(23).cast("long"))).alias("hour"))
    each = hours.join(calendar, "day_type").join(counts, ["place_id", "day_type", "hour"], "left").select(
        "place_id", "day_type", "hour", F.coalesce("found", F.lit(0).cast("long")).alias("count"), "days")
    rated = each.withColumn("per_day", F.when(F.col("days") > 0, F.col("count") / F.col("days")))
    order = Window.partitionBy("place_id").orderBy(F.col("per_day").asc_nulls_last(), "day_type", "hour")
    return rated.withColumn("rank", F.row_number().over(order))


SAFER_SCHEDULE_BY_PLACE_SQL = "WITH " + PAIRS_CTE + f""",
c AS (SELECT place_id, CASE WHEN dayofweek(occurred_date) IN (0, 6) THEN 'weekend' ELSE 'weekday' END AS day_type, hour, count(*) AS n
      FROM pairs WHERE {WATCHED} AND occurred_ts IS NOT NULL GROUP BY ALL),
d AS (SELECT unnest(range((SELECT min(occurred_date) FROM parsed)::TIMESTAMP,
                          (SELECT max(occurred_date) FROM parsed)::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS day),
k AS (SELECT t.day_type, (SELECT count(*) FROM d WHERE (dayofweek(day) IN (0, 6)) = (t.day_type = 'weekend')) AS days
      FROM (VALUES ('weekday'), ('weekend')) t(day_type)),
r AS (SELECT p.place_id, k.day_type, h.hour, coalesce(c.n, 0) AS count, k.days,
             CASE WHEN k.days > 0 THEN coalesce(c.n, 0) / k.days END AS per_day
      FROM places p CROSS JOIN k CROSS JOIN range(24) h(hour)
      LEFT JOIN c ON c.place_id = p.place_id AND c.day_type = k.day_type AND c.hour = h.hour)
SELECT *, CAST(row_number() OVER (PARTITION BY place_id ORDER BY per_day ASC NULLS LAST, day_type, hour) AS INT) AS rank FROM r"""

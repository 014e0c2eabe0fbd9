"""When and where the risk is higher: on holidays, and soon after an incident close by."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.geo import grid_cell, planar_distance
from blotter.functions.text import WATCHED_KEYWORDS
from blotter.operators.places import DEFAULT_RADIUS, with_near_places
from blotter.plans.profiles import parsed_incidents
from blotter.plans.quality import CLEAN_INCIDENT_TABLE_SQL, clean_incidents
from blotter.sources.tables import read_incidents, read_places


# --- holidays ----------------------------------------------------------------------------------

def public_holidays(first_year: Column, last_year: Column) -> Column:
    """The dates of 1 January, 4 July, the fourth Thursday of November and 25 December in a range of years."""
    def of(year: Column) -> Column:
        thanksgiving = F.date_add(F.next_day(F.make_date(year, F.lit(10), F.lit(31)), "Thu"), 21)
        return F.array(F.make_date(year, F.lit(1), F.lit(1)), F.make_date(year, F.lit(7), F.lit(4)), thanksgiving, F.make_date(year, F.lit(12), F.lit(25)))

    return F.flatten(F.transform(F.sequence(first_year, last_year), of))


def holiday_effect_by_category(spark: SparkSession, data_dir: str, holidays: DataFrame | None = None, radius: float = DEFAULT_RADIUS) -> DataFrame:
    """Incidents near the places per category, on holidays and on other days, and the ratio of their daily rates.

    ``holidays`` is a table of dates in its first column; repeated dates are one holiday.
    """
    clean = clean_incidents(read_incidents(spark, data_dir)).where(F.col("occurred_date").isNotNull())
    span = clean.agg(F.min("occurred_date").alias("first"), F.max("occurred_date").alias("last"))
    dates = span.select(F.explode(public_holidays(F.year("first"), F.year("last"))).alias("day")) if holidays is None else holidays.toDF("day", *holidays.columns[1:])
    listed = dates.select("day").distinct().where(F.col("day").between(span.select("first").scalar(), span.select("last").scalar()))
    near = with_near_places(clean, read_places(spark, data_dir), radius).where(F.size("near") > 0)
    by_day = near.groupBy("category", "occurred_date").agg(F.count("*").alias("n"))
    marked = by_day.join(listed, F.col("occurred_date") == F.col("day"), "left")
    on_holiday = F.col("day").isNotNull()
    counts = marked.groupBy("category").agg(
        F.sum(F.when(on_holiday, F.col("n")).otherwise(0)).alias("holiday_count"), F.sum(F.when(on_holiday, 0).otherwise(F.col("n"))).alias("other_count"))
    days = span.select((F.datediff("last", "first") + 1).cast("long")).scalar()
    dated = counts.withColumn("holiday_days", listed.select(F.count("*")).scalar()).withColumn("other_days", days - F.col("holiday_days"))
    rate = F.try_divide(F.try_divide("holiday_count", "holiday_days"), F.try_divide("other_count", "other_days"))
    return dated.withColumn("ratio", rate)


HOLIDAY_EFFECT_BY_CATEGORY_SQL = f"""
WITH clean AS ({CLEAN_INCIDENT_TABLE_SQL}),
s AS (SELECT min(occurred_date) AS low, max(occurred_date) AS high FROM clean),
d AS (SELECT CAST(unnest(range(low::TIMESTAMP, high::TIMESTAMP + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS DATE) AS day FROM s),
h AS (SELECT day, (month(day), day(day)) IN ((1, 1), (7, 4), (12, 25)) OR (month(day) = 11 AND dayofweek(day) = 4 AND day(day) BETWEEN 22 AND 28) AS holiday FROM d),
n AS (SELECT count(*) FILTER (WHERE holiday) AS holiday_days, count(*) FILTER (WHERE NOT holiday) AS other_days FROM h),
c AS (SELECT category, count(*) FILTER (WHERE holiday) AS holiday_count, count(*) FILTER (WHERE NOT holiday) AS other_count
      FROM clean JOIN h ON occurred_date = day
      WHERE EXISTS (SELECT 1 FROM places p WHERE sqrt((clean.lat - p.lat) * (clean.lat - p.lat) + (clean.lon - p.lon) * (clean.lon - p.lon)) <= 0.02)
      GROUP BY ALL)
SELECT category, holiday_count, other_count, holiday_days, other_days,
       CASE WHEN holiday_days > 0 AND other_days > 0 AND other_count > 0 THEN (holiday_count / holiday_days) / (other_count / other_days) END AS ratio
FROM c, n"""


# --- near repeats ------------------------------------------------------------------------------

#: Distances in degrees up to which events are close by: about one and two blocks. Band 0 is the same point.
BANDS = (0.00125, 0.00225)
WEEKS = 4
#: Width of a cell, in reaches. Wider cells need fewer copies of each event, but compare more events that are too far apart.
CELL_WIDTH = 1.5


def _count_pairs(events: DataFrame, close: bool, soon: bool) -> DataFrame:
    """Pairs of events of one keyword by ``band``, if only ``close`` ones count, and by ``week``, if only those ``soon`` after each other do.

    Events at one point, or on one day, are first added up; pairs are then products of such sums. Each sum has a cell of
    places and times as its home, and goes to those cells within its reach that don't come after its home.
    """
    side = BANDS[-1] * (1 + 1e-6)  # a little more, so that rounding can't hide a pair
    reach = ({"lat": side, "lon": side} if close else {}) | ({"date": 7 * WEEKS - 1} if soon else {})
    own = events.groupBy("keyword", *reach).agg(F.count("*").cast("double").alias("n"))
    names = [f"cell_{name}" for name in reach]
    for name, far in reach.items():
        # The test keeps both sides of the join alike up to here, so that Spark adds up the events only once.
        own = own.withColumn(f"cell_{name}", grid_cell(name, CELL_WIDTH * far)).where(F.col(f"cell_{name}").isNotNull())
    around = own.withColumn("home", F.struct(*names))
    for name, far in reach.items():
        first, last = (grid_cell(F.col(name) + step, CELL_WIDTH * far) for step in (-far, far))
        around = around.withColumn(f"cell_{name}", F.explode(F.sequence(first, last)))
    # Two sums with the same home meet there twice, once from each side. Others meet once, which counts double.
    cell = F.struct(*names)
    around = around.where(cell <= F.col("home")).withColumn("n", F.when(cell == F.col("home"), F.col("n")).otherwise(2 * F.col("n"))).drop("home")
    pairs = own.alias("a").join(around.alias("b"), ["keyword", *names])
    distance = planar_distance("a.lat", "a.lon", F.col("b.lat"), F.col("b.lon")) if close else F.lit(0.0)
    apart = F.abs(F.col("a.date") - F.col("b.date")) if soon else F.lit(0)
    band = F.when(distance == 0, 0).when(distance <= BANDS[0], 1).when(distance <= BANDS[1], 2)
    found = pairs.select("keyword", band.alias("band"), F.floor(apart / 7).cast("int").alias("week"), F.col("a.n").alias("n"), (F.col("a.n") * F.col("b.n")).alias("both"),
                         ((distance == 0) & (apart == 0)).alias("itself")).where(F.col("band").isNotNull() & (F.col("week") < WEEKS))
    # Each pair counts twice so far, and each event has met itself once.
    return found.groupBy("keyword", *(["band"] if close else []), *(["week"] if soon else [])).agg(
        ((F.sum("both") - F.sum(F.when(F.col("itself"), F.col("n")).otherwise(0))) / 2).alias("pairs"))


def near_repeats(events: DataFrame) -> DataFrame:
    """For each keyword, band and week: pairs of ``events`` (``keyword``, ``lat``, ``lon``, ``date`` as a day number), and how many chance would give."""
    each = events.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, WATCHED_KEYWORDS))).alias("keyword")).select(
        "keyword", F.explode(F.sequence(F.lit(0), F.lit(len(BANDS)))).alias("band")).select("*", F.explode(F.sequence(F.lit(0), F.lit(WEEKS - 1))).alias("week"))
    # By day first: so the total needs the same columns of the events as the pairs do, and they are read only once.
    total = events.groupBy("keyword", "date").agg(F.count("*").alias("n")).groupBy("keyword").agg((F.sum("n") * (F.sum("n") - 1) / 2).alias("all_pairs"))
    joined = each.join(_count_pairs(events, True, True), ["keyword", "band", "week"], "left").join(
        _count_pairs(events, True, False).withColumnRenamed("pairs", "close"), ["keyword", "band"], "left").join(
        _count_pairs(events, False, True).withColumnRenamed("pairs", "soon"), ["keyword", "week"], "left").join(total, "keyword", "left")
    none = lambda c: F.coalesce(c, F.lit(0.0))
    expected = F.try_divide(none("close") * none("soon"), F.col("all_pairs"))
    return joined.select("keyword", "band", "week", none("pairs").cast("long").alias("pairs"), expected.alias("expected")).withColumn(
        "ratio", F.try_divide(F.col("pairs"), F.col("expected")))


def near_repeat_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much likelier than by chance another assault, burglary or robbery is close by in the weeks after one.

    An incident counts once for each keyword, on its earliest date.
    """
    rows = parsed_incidents(spark, data_dir).where("occurred_date is not null and lat is not null and (lat != 0 or lon != 0)")
    keywords = F.filter(F.array(*map(F.lit, WATCHED_KEYWORDS)), lambda k: F.col("category").contains(k))
    first = rows.select("incident_id", F.explode(keywords).alias("keyword"), F.struct(F.unix_date("occurred_date").alias("date"), "lat", "lon").alias("event"))
    return near_repeats(first.groupBy("keyword", "incident_id").agg(F.min("event").alias("event")).select("keyword", "event.*"))

"""Data quality of the incident table: missing and malformed values, repeated
rows and ids, conflicting code texts, and distribution summaries.

All jobs are single-scan aggregations. Repeated-row detection groups by the
whole row (null-safe, exact text), which Spark runs as a hash aggregate with a
map-side partial step, so a hot incident id or row costs one partial row per
task, never a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.functions.geo import parse_point
from blotter.functions.temporal import hour_bin, minute_of, parse_date
from blotter.operators.joins import attach_columns
from blotter.operators.places import parse_incident_fields
from blotter.operators.ranking import preview
from blotter.plans.incident_sql import POINT_REGEX
from blotter.schema import INCIDENT_NAMES
from blotter.session import run_folder
from blotter.sources.tables import read_incidents

QUANTILE_ACCURACY = 10_000


def _invalid_rules() -> dict[str, F.Column]:
    """Per column, the test that marks a non-null value malformed."""
    t = F.col("time_occurred")
    pt = parse_point(F.col("location"))
    return {
        "date_occurred": parse_date(F.col("date_occurred")).isNull(),
        "time_occurred": (t < 0) | ~hour_bin(t).between(0, 23) | ~minute_of(t).between(0, 59),
        "location": pt["lat"].isNull() | ((pt["lat"] == 0) & (pt["lon"] == 0)),
        "victim_age": F.col("victim_age") < 1,
    }


def data_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of the incident table: total rows, NULLs, and malformed
    values for the columns that have a rule (NULL for the others). One scan."""
    df = read_incidents(spark, data_dir)
    rules = _invalid_rules()
    aggs = [F.count(F.lit(1)).alias("total")]
    for c in INCIDENT_NAMES:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"n_{c}"))
        if c in rules:
            aggs.append(F.count_if(F.col(c).isNotNull() & rules[c]).alias(f"i_{c}"))
    wide = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"n_{c}").alias("nulls"),
            (F.col(f"i_{c}") if c in rules else F.lit(None).cast("long")).alias("invalid"),
        )
        for c in INCIDENT_NAMES
    ])
    return wide.select("total", F.explode(entries).alias("e")).select(
        "e.column_name", "total", "e.nulls", "e.invalid")


DATA_QUALITY_SUMMARY_SQL = rf"""
WITH t AS (SELECT * FROM incident_reports),
d AS (SELECT count(*) AS total,
  {", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in INCIDENT_NAMES)},
  count(*) FILTER (WHERE date_occurred IS NOT NULL AND NOT (regexp_matches(date_occurred, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$')
        AND try_strptime(date_occurred, '%m/%d/%Y') IS NOT NULL)) AS i_date_occurred,
  count(*) FILTER (WHERE time_occurred IS NOT NULL AND (time_occurred < 0 OR floor(time_occurred / 100) > 23
        OR time_occurred % 100 > 59)) AS i_time_occurred,
  count(*) FILTER (WHERE location IS NOT NULL AND (NOT regexp_matches(location, '{POINT_REGEX}')
        OR (TRY_CAST(regexp_extract(location, '{POINT_REGEX}', 1) AS DOUBLE) = 0
            AND TRY_CAST(regexp_extract(location, '{POINT_REGEX}', 2) AS DOUBLE) = 0))) AS i_location,
  count(*) FILTER (WHERE victim_age < 1) AS i_victim_age
  FROM t)
{" UNION ALL ".join(
    f"SELECT '{c}' AS column_name, total, n_{c} AS nulls, "
    + (f"i_{c}" if c in ("date_occurred", "time_occurred", "location", "victim_age") else "CAST(NULL AS BIGINT)")
    + " AS invalid FROM d" for c in INCIDENT_NAMES)}"""


def duplicate_incident_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incident ids on two or more rows, with their row count and the number of
    distinct versions (whole rows compared null-safe, text exact)."""
    versions = read_incidents(spark, data_dir).groupBy(*INCIDENT_NAMES).agg(F.count(F.lit(1)).alias("n"))
    per_id = versions.groupBy("incident_id").agg(
        F.sum("n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_id.where(F.col("copies") >= 2)


DUPLICATE_INCIDENT_IDS_SQL = f"""
WITH v AS (SELECT {", ".join(INCIDENT_NAMES)}, count(*) AS n FROM incident_reports GROUP BY ALL)
SELECT incident_id, CAST(sum(n) AS BIGINT) AS copies, count(*) AS versions FROM v
GROUP BY incident_id HAVING sum(n) >= 2"""


def deduplicate_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The incident table without exact repeated rows (all 13 columns, null-safe)."""
    return read_incidents(spark, data_dir).dropDuplicates()


DEDUPLICATE_INCIDENTS_SQL = "SELECT DISTINCT * FROM incident_reports"


def write_deduplicated_incidents(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the deduplicated incident table as Parquet."""
    deduplicate_incidents(spark, data_dir).write.mode("overwrite").parquet(out_path)


def _usual_text(incidents: DataFrame, code: str, text: str) -> DataFrame:
    """The most frequent ``text`` of each ``code``, the first in code-point order among equals."""
    counts = incidents.where(F.col(code).isNotNull() & F.col(text).isNotNull()).groupBy(code, text).agg(F.count("*").alias("n"))
    return counts.groupBy(code).agg(F.min(F.struct((-F.col("n")).alias("n"), text))[text].alias(f"usual_{text}"))


def clean_incidents(incidents: DataFrame) -> DataFrame:
    """Incidents without exact repeats, with one text for each category code and area, real dates and points, and no impossible values."""
    rules, point = _invalid_rules(), parse_point(F.col("location"))
    valid = lambda c: F.when(~rules[c], F.col(c)).alias(c)
    coordinate = lambda c: F.when(~rules["location"], point[c]).alias(c)
    named = incidents.dropDuplicates().join(_usual_text(incidents, "category_code", "category"), "category_code", "left").join(
        _usual_text(incidents, "area_id", "area"), "area_id", "left")
    return named.select(
        "incident_id", parse_date("date_reported").alias("reported_date"), parse_date("date_occurred").alias("occurred_date"), valid("time_occurred"),
        "area_id", F.coalesce("usual_area", "area").alias("area"), "category_code", F.coalesce("usual_category", "category").alias("category"),
        valid("victim_age"), "victim_sex", "premise", "address", coordinate("lat"), coordinate("lon"))


def clean_incident_table(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """The cleaned incident table, written to ``out``; see :func:`clean_incidents`."""
    out = out or f"{run_folder(spark, 'clean_incident_table')}/incidents"
    clean_incidents(read_incidents(spark, data_dir)).write.parquet(out)
    return spark.read.parquet(out)


CLEAN_INCIDENT_TABLE_SQL = rf"""
WITH c AS (SELECT category_code, category, count(*) AS n FROM incident_reports WHERE category_code IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
cc AS (SELECT category_code, category FROM c QUALIFY row_number() OVER (PARTITION BY category_code ORDER BY n DESC, category) = 1),
a AS (SELECT area_id, area, count(*) AS n FROM incident_reports WHERE area_id IS NOT NULL AND area IS NOT NULL GROUP BY ALL),
aa AS (SELECT area_id, area FROM a QUALIFY row_number() OVER (PARTITION BY area_id ORDER BY n DESC, area) = 1),
p AS (SELECT *, TRY_CAST(NULLIF(regexp_extract(location, '{POINT_REGEX}', 1), '') AS DOUBLE) AS y,
             TRY_CAST(NULLIF(regexp_extract(location, '{POINT_REGEX}', 2), '') AS DOUBLE) AS x FROM (SELECT DISTINCT * FROM incident_reports))
SELECT incident_id,
       CASE WHEN regexp_matches(date_reported, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN CAST(try_strptime(date_reported, '%m/%d/%Y') AS DATE) END AS reported_date,
       CASE WHEN regexp_matches(date_occurred, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$') THEN CAST(try_strptime(date_occurred, '%m/%d/%Y') AS DATE) END AS occurred_date,
       CASE WHEN time_occurred BETWEEN 0 AND 2359 AND time_occurred % 100 < 60 THEN time_occurred END AS time_occurred,
       area_id, coalesce(aa.area, p.area) AS area, category_code, coalesce(cc.category, p.category) AS category,
       CASE WHEN victim_age >= 1 THEN victim_age END AS victim_age, victim_sex, premise, address,
       CASE WHEN y != 0 OR x != 0 THEN y END AS lat, CASE WHEN y != 0 OR x != 0 THEN x END AS lon
FROM p LEFT JOIN cc USING (category_code) LEFT JOIN aa USING (area_id)"""


def category_code_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes that appear with two or more distinct description texts, one row per
    (code, text) with its row count and the number of texts of the code."""
    pairs = (read_incidents(spark, data_dir)
             .where(F.col("category_code").isNotNull() & F.col("category").isNotNull())
             .groupBy("category_code", "category").agg(F.count(F.lit(1)).alias("count")))
    texts = pairs.withColumn("texts", F.count(F.lit(1)).over(Window.partitionBy("category_code")))
    return texts.where(F.col("texts") >= 2)


CATEGORY_CODE_CONFLICTS_SQL = """
WITH p AS (SELECT category_code, category, count(*) AS count FROM incident_reports
           WHERE category_code IS NOT NULL AND category IS NOT NULL GROUP BY ALL),
t AS (SELECT *, count(*) OVER (PARTITION BY category_code) AS texts FROM p)
SELECT category_code, category, count, texts FROM t WHERE texts >= 2"""


def victim_age_quantiles_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile victim age per category, over known
    ages (at least 1); the count and maximum are exact."""
    df = read_incidents(spark, data_dir).where(F.col("category").isNotNull() & (F.col("victim_age") >= 1))
    q = F.percentile_approx("victim_age", [0.5, 0.9], QUANTILE_ACCURACY)
    return df.groupBy("category").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("victim_age").alias("max_age")
    ).select("category", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
             "max_age")


def report_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of days from occurrence to report,
    per area, over rows where both dates are real; count and maximum exact."""
    df = read_incidents(spark, data_dir).select(
        "area", F.datediff(parse_date(F.col("date_reported")), parse_date(F.col("date_occurred"))).alias("delay"))
    df = df.where(F.col("delay").isNotNull())
    q = F.percentile_approx("delay", [0.5, 0.9], QUANTILE_ACCURACY)
    return df.groupBy("area").agg(
        F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("delay").alias("max_delay")
    ).select("area", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"),
             F.col("max_delay").cast("int"))


def preview_incidents(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """A repeatable preview: the ``n`` rows with the smallest incident numbers."""
    top = preview(read_incidents(spark, data_dir), n, [F.col("incident_id").asc_nulls_last()], "pos")
    return top.select(F.col("pos").cast("int"), "incident_id", "date_occurred", "time_occurred", "area",
                      "category", "location")


def attach_coordinates_by_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed lat and lon put back on the incident table by two full outer joins on
    the incident number, keeping outer-join multiplicities: an id on n rows
    yields n^3 rows. ``parse_incident_fields`` derives the same columns in place
    without a shuffle and is the form to use when ids are unique."""
    df = read_incidents(spark, data_dir)
    parsed = parse_incident_fields(df, keep_all=True)
    lat = parsed.select("incident_id", "lat")
    lon = parsed.select("incident_id", "lon")
    return attach_columns(df.drop("location"), [lat, lon], "incident_id")


ATTACH_COORDINATES_BY_SELF_JOIN_SQL = f"""
WITH p AS (SELECT incident_id,
    TRY_CAST(NULLIF(regexp_extract(location, '{POINT_REGEX}', 1), '') AS DOUBLE) AS lat,
    TRY_CAST(NULLIF(regexp_extract(location, '{POINT_REGEX}', 2), '') AS DOUBLE) AS lon FROM incident_reports)
SELECT {", ".join(c for c in INCIDENT_NAMES if c != "location")}, a.lat, b.lon
FROM incident_reports t FULL JOIN (SELECT incident_id, lat FROM p) a USING (incident_id)
FULL JOIN (SELECT incident_id, lon FROM p) b USING (incident_id)"""

"""DuckDB SQL that states the parsing and near-place rules of the batch jobs.

These fragments are the independent statement of the rules that the tests
compare the Spark jobs with; each job module builds its reference query from
them. Views named ``incident_reports`` and ``places`` must exist.
"""

# "(lat, lon)" with an optional sign and fraction, no exponent; see blotter.functions.geo.
POINT_REGEX = r"^\(([+-]?\d+(?:\.\d+)?), *([+-]?\d+(?:\.\d+)?)\)"

PARSED_CTE = rf"""
parsed_raw AS (
  SELECT *,
    TRY_CAST(NULLIF(regexp_extract(location, '{POINT_REGEX}', 1), '') AS DOUBLE) AS lat,
    TRY_CAST(NULLIF(regexp_extract(location, '{POINT_REGEX}', 2), '') AS DOUBLE) AS lon,
    CAST(floor(time_occurred / 100) AS BIGINT) AS hour,
    CASE WHEN regexp_matches(date_occurred, '^\d{{1,2}}/\d{{1,2}}/\d{{4}}$')
         THEN CAST(try_strptime(date_occurred, '%m/%d/%Y') AS DATE) END AS occurred_date
  FROM incident_reports
),
parsed AS (
  SELECT *,
    CASE WHEN occurred_date IS NOT NULL AND time_occurred >= 0
              AND floor(time_occurred / 100) BETWEEN 0 AND 23 AND time_occurred % 100 BETWEEN 0 AND 59
         THEN CAST(occurred_date AS TIMESTAMP) + to_hours(CAST(floor(time_occurred / 100) AS BIGINT))
              + to_minutes(CAST(time_occurred % 100 AS BIGINT)) END AS occurred_ts
  FROM parsed_raw
)"""

# Distance from a parsed row to place p, planar, in degrees.
PAIR_DISTANCE = "sqrt((parsed.lat - p.lat) * (parsed.lat - p.lat) + (parsed.lon - p.lon) * (parsed.lon - p.lon))"

NEAR_CTE = PARSED_CTE + f""",
near AS (
  SELECT parsed.*, np.place_id AS nearest_place_id, np.d AS distance
  FROM parsed, LATERAL (
    SELECT p.place_id, {PAIR_DISTANCE} AS d
    FROM places p ORDER BY d ASC NULLS LAST, p.place_id ASC LIMIT 1) np
  WHERE np.d <= 0.02
)"""

# One row per (incident row, place within reach), with the row's nearest place.
PAIRS_CTE = NEAR_CTE + f""",
pairs AS (
  SELECT near.*, p.place_id
  FROM near JOIN places p
    ON sqrt((near.lat - p.lat) * (near.lat - p.lat) + (near.lon - p.lon) * (near.lon - p.lon)) <= 0.02
)"""

WATCHED = "(category LIKE '%ASSAULT%' OR category LIKE '%BURGLARY%' OR category LIKE '%ROBBERY%')"

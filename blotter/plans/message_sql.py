"""DuckDB SQL stating the decoding rules and results of the message-log jobs.

Tests compare the Spark jobs with these statements. They read a view named
``incident_messages`` (and ``places`` for near counts) and run in a session
whose time zone is UTC.
"""

from __future__ import annotations


def _int(field: str, typ: str = "INTEGER") -> str:
    """An integral JSON number as an integer; NULL for text, null or fractions."""
    path = f"'$.\"{field}\"'"
    return (f"CASE WHEN json_type(obj, {path}) IN ('UBIGINT', 'BIGINT') "
            f"THEN TRY_CAST(json_extract_string(obj, {path}) AS {typ}) "
            f"WHEN json_type(obj, {path}) = 'DOUBLE' AND json_extract(obj, {path})::DOUBLE = "
            f"floor(json_extract(obj, {path})::DOUBLE) THEN TRY_CAST(json_extract(obj, {path})::DOUBLE AS {typ}) END")


def _text(field: str) -> str:
    return f"json_extract_string(obj, '$.\"{field}\"')"


DECODED_CTE = f"""
m_txt AS (SELECT message_id, topic_partition, log_offset, arrival_ts, value, TRY(decode(value)) AS txt
          FROM incident_messages),
m_js AS (SELECT *, CASE WHEN json_valid(txt) THEN txt::JSON END AS js FROM m_txt),
m_obj AS (SELECT *, CASE WHEN json_type(js) = 'OBJECT' THEN js END AS obj FROM m_js),
decoded AS (
  SELECT message_id, topic_partition, log_offset, arrival_ts, value,
    {_int("DR Number", "BIGINT")} AS incident_id,
    {_text("Date Occurred")} AS date_occurred,
    {_int("Time Occurred")} AS time_occurred,
    {_int("Area ID")} AS area_id,
    {_text("Area Name")} AS area,
    {_int("Crime Code")} AS category_code,
    {_text("Crime Code Description")} AS category,
    {_int("Victim Age")} AS victim_age,
    {_text("Victim Sex")} AS victim_sex,
    {_text("Location ")} AS location,
    CASE WHEN json_type(obj, '$."Stream Time"') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
         THEN epoch_ms(CAST(trunc(json_extract(obj, '$."Stream Time"')::DOUBLE) AS BIGINT)) END AS report_ts,
    {_int("Officer Id")} AS shard_id,
    value IS NULL AS no_value, txt IS NULL AS no_text, js IS NULL AS no_json, obj IS NULL AS no_object,
    json_type(obj, '$."Crime Code Description"') AS category_type
  FROM m_obj),
classified AS (
  SELECT *, CASE WHEN no_value THEN 'not_json' WHEN no_text THEN 'not_utf8' WHEN no_json THEN 'not_json'
                 WHEN no_object THEN 'not_object'
                 WHEN incident_id IS NULL OR report_ts IS NULL THEN 'missing_key' END AS reason
  FROM decoded),
good AS (SELECT * FROM classified WHERE reason IS NULL)"""

EVENT_SELECT = """message_id, arrival_ts, incident_id, date_occurred, time_occurred, area_id, area, category_code,
       category, victim_age, victim_sex, location, report_ts, shard_id"""

DECODE_INCIDENT_MESSAGES_SQL = f"WITH {DECODED_CTE}\nSELECT {EVENT_SELECT} FROM good"

MESSAGE_QUARANTINE_SQL = f"""WITH {DECODED_CTE}
SELECT message_id, topic_partition, log_offset, arrival_ts, reason, value FROM classified WHERE reason IS NOT NULL"""

# Near the watched place (place_id 1), strictly inside 0.02 degrees, reading the
# point leniently: drop the first and last character, split at commas, two
# trimmed decimal numbers.
NEAR_CTE = DECODED_CTE + r""",
pts AS (
  SELECT good.*, string_split(substr(location, 2, length(location) - 2), ',') AS parts FROM good),
pt AS (
  SELECT *, CASE WHEN length(location) >= 2 AND len(parts) = 2
                  AND regexp_full_match(trim(parts[1], ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND regexp_full_match(trim(parts[2], ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN CAST(trim(parts[1], ' ') AS DOUBLE) END AS plat,
            CASE WHEN length(location) >= 2 AND len(parts) = 2
                  AND regexp_full_match(trim(parts[1], ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                  AND regexp_full_match(trim(parts[2], ' '), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             THEN CAST(trim(parts[2], ' ') AS DOUBLE) END AS plon
  FROM pts),
ev AS (
  SELECT pt.*, date_trunc('hour', report_ts) AS pane,
         coalesce((SELECT sqrt((pt.plat - p.lat) * (pt.plat - p.lat) + (pt.plon - p.lon) * (pt.plon - p.lon)) < 0.02
                   FROM places p WHERE p.place_id = 1), false) AS near
  FROM pt)"""

HOURLY_INCIDENT_COUNT_SQL = f"""WITH {DECODED_CTE}
SELECT date_trunc('hour', report_ts) AS window_start, date_trunc('hour', report_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS count FROM good GROUP BY ALL"""

HOURLY_NEAR_COUNT_SQL = f"""WITH {NEAR_CTE}
SELECT pane AS window_start, pane + INTERVAL 1 HOUR AS window_end, count(*) FILTER (WHERE near) AS near
FROM ev GROUP BY ALL"""

HOURLY_NEAR_COUNT_BY_PLACE_SQL = f"""WITH {NEAR_CTE}
SELECT pane AS window_start, p.place_id,
       count(*) FILTER (WHERE coalesce(sqrt((ev.plat - p.lat) * (ev.plat - p.lat) + (ev.plon - p.lon) * (ev.plon - p.lon)) < 0.02, false)) AS near
FROM ev, places p GROUP BY ALL"""

HOURLY_CATEGORY_COUNTS_SQL = f"""WITH {DECODED_CTE}
SELECT date_trunc('hour', report_ts) AS window_start, date_trunc('hour', report_ts) + INTERVAL 1 HOUR AS window_end,
       category, count(*) AS count FROM good GROUP BY ALL"""

SHARD_HOURLY_COUNTS_SQL = f"""WITH {DECODED_CTE}
SELECT date_trunc('hour', report_ts) AS window_start, date_trunc('hour', report_ts) + INTERVAL 1 HOUR AS window_end,
       shard_id, count(*) AS count FROM good GROUP BY ALL"""


def _hourly_top(key: str) -> str:
    return f"""WITH {DECODED_CTE},
c AS (SELECT date_trunc('hour', report_ts) AS window_start, {key}, count(*) AS count FROM good GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, {key} ASC NULLS LAST) AS INT) AS rank FROM c)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, rank, {key}, count FROM r WHERE rank <= 5"""


HOURLY_TOP_CATEGORIES_SQL = _hourly_top("category")
HOURLY_TOP_AREAS_SQL = _hourly_top("area")

# Each event lies in the windows ending 1 .. size hours after its hour starts.
SPREAD = "CROSS JOIN (SELECT unnest([6, 12]) AS size_hours) s CROSS JOIN range(1, 13) r(i) WHERE r.i <= s.size_hours"

SLIDING_INCIDENT_COUNT_SQL = f"""WITH {DECODED_CTE}
SELECT CAST(size_hours AS INT) AS size_hours, date_trunc('hour', report_ts) + to_hours(r.i) AS window_end, count(*) AS count
FROM good {SPREAD} GROUP BY ALL"""

SLIDING_NEAR_COUNT_SQL = f"""WITH {NEAR_CTE}
SELECT CAST(size_hours AS INT) AS size_hours, pane + to_hours(r.i) AS window_end, count(*) FILTER (WHERE near) AS near
FROM ev {SPREAD} GROUP BY ALL"""


def _sliding_top(key: str) -> str:
    return f"""WITH {DECODED_CTE},
c AS (SELECT CAST(size_hours AS INT) AS size_hours, date_trunc('hour', report_ts) + to_hours(r.i) AS window_end,
             {key}, count(*) AS count FROM good {SPREAD} GROUP BY ALL),
k AS (SELECT *, CAST(row_number() OVER (PARTITION BY size_hours, window_end ORDER BY count DESC, {key} ASC NULLS LAST) AS INT) AS rank FROM c)
SELECT size_hours, window_end, rank, {key}, count FROM k WHERE rank <= 5"""


SLIDING_TOP_CATEGORIES_SQL = _sliding_top("category")
SLIDING_TOP_AREAS_SQL = _sliding_top("area")

SLIDING_CATEGORY_COUNTS_SQL = f"""WITH {DECODED_CTE}
SELECT date_trunc('hour', report_ts) + to_hours(r.i) AS window_end, category, count(*) AS count
FROM good CROSS JOIN range(1, 6) r(i) GROUP BY ALL"""

MULTI_HORIZON_REPORT_SQL = f"""WITH {NEAR_CTE},
w AS (SELECT CAST(h AS INT) AS horizon_hours, pane + to_hours(r.i) AS window_end, ev.*
      FROM ev CROSS JOIN (SELECT unnest([1, 6, 12]) AS h) hs CROSS JOIN range(1, 13) r(i) WHERE r.i <= hs.h),
plain AS (
  SELECT horizon_hours, window_end, 'total' AS metric, CAST(NULL AS INT) AS rank, CAST(NULL AS VARCHAR) AS key,
         count(*) AS value FROM w GROUP BY ALL
  UNION ALL
  SELECT horizon_hours, window_end, 'near', CAST(NULL AS INT), CAST(NULL AS VARCHAR), count(*) FILTER (WHERE near)
  FROM w GROUP BY ALL),
keyed AS (
  SELECT horizon_hours, window_end, 'category' AS metric, category AS key, count(*) AS value FROM w GROUP BY ALL
  UNION ALL
  SELECT horizon_hours, window_end, 'area', area, count(*) FROM w GROUP BY ALL),
ranked AS (
  SELECT horizon_hours, window_end, metric,
         CAST(row_number() OVER (PARTITION BY horizon_hours, window_end, metric ORDER BY value DESC, key ASC NULLS LAST) AS INT) AS rank,
         key, value FROM keyed)
SELECT * FROM plain UNION ALL SELECT * FROM ranked WHERE rank <= 5"""

PER_TICK_REPORT_SQL = f"""WITH board AS ({MULTI_HORIZON_REPORT_SQL})
SELECT window_end, metric, rank,
       CASE WHEN metric = 'total' THEN 'Number of crimes in the most recent batch'
            WHEN metric = 'near' THEN 'Number of crimes near place 1' ELSE key END AS label,
       value,
       coalesce(CASE WHEN metric = 'total' THEN 'Number of crimes in the most recent batch'
                     WHEN metric = 'near' THEN 'Number of crimes near place 1' ELSE key END, 'null')
         || ': ' || CAST(value AS VARCHAR) AS line
FROM board WHERE horizon_hours = 1"""

RUNNING_CATEGORY_LEADERBOARD_SQL = f"""WITH {DECODED_CTE},
k AS (SELECT CASE WHEN category_type = 'VARCHAR' THEN category END AS category FROM classified),
c AS (SELECT category, count(*) AS count FROM k GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY count DESC, category ASC NULLS LAST) AS INT) AS rank, category, count FROM c"""

RUNNING_TOP5_CATEGORIES_SQL = f"SELECT * FROM ({RUNNING_CATEGORY_LEADERBOARD_SQL}) WHERE rank <= 5"

ARCHIVE_INCIDENT_STREAM_SQL = f"""WITH {DECODED_CTE},
last AS (SELECT arg_max(good, (arrival_ts, topic_partition, log_offset)) AS g FROM good GROUP BY incident_id)
SELECT g.message_id, g.arrival_ts, g.incident_id, g.date_occurred, g.time_occurred, g.area_id, g.area,
       g.category_code, g.category, g.victim_age, g.victim_sex, g.location, g.report_ts, g.shard_id,
       CAST(g.report_ts AS DATE) AS report_date FROM last"""

DEDUPLICATE_MESSAGES_SQL = f"""WITH {DECODED_CTE},
first AS (SELECT arg_min(good, (arrival_ts, topic_partition, log_offset)) AS g FROM good GROUP BY value)
SELECT g.message_id, g.arrival_ts, g.incident_id, g.category, g.area, g.location, g.report_ts, g.shard_id FROM first"""

LATE_MESSAGE_REPORT_SQL = f"""WITH {DECODED_CTE},
s AS (SELECT *, max(report_ts) OVER (ORDER BY arrival_ts, topic_partition, log_offset
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) - INTERVAL 2 HOUR AS watermark_ts
      FROM good)
SELECT message_id, incident_id, shard_id, report_ts, arrival_ts, watermark_ts,
       (epoch_us(watermark_ts) - epoch_us(report_ts)) // 1000000 AS behind_seconds
FROM s WHERE report_ts < watermark_ts"""

HOURLY_DISTINCT_INCIDENTS_SQL = f"""WITH {DECODED_CTE}
SELECT date_trunc('hour', report_ts) AS window_start, date_trunc('hour', report_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS messages, count(DISTINCT incident_id) AS incidents FROM good GROUP BY ALL"""

ARRIVAL_TIME_HOURLY_COUNT_SQL = f"""WITH {DECODED_CTE}
SELECT date_trunc('hour', arrival_ts) AS window_start, date_trunc('hour', arrival_ts) + INTERVAL 1 HOUR AS window_end,
       count(*) AS count, count(*) FILTER (WHERE report_ts < date_trunc('hour', arrival_ts)) AS late FROM good GROUP BY ALL"""

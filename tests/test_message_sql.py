"""Message-log jobs compared with their DuckDB statements."""

from __future__ import annotations

import pytest

from blotter.plans import message_sql as Q
from blotter.plans import messages as M
from blotter.plans import streams as S
from tests.conftest import assert_same_rows, duck

CASES = [
    (S.decode_incident_messages, Q.DECODE_INCIDENT_MESSAGES_SQL),
    (S.message_quarantine, Q.MESSAGE_QUARANTINE_SQL),
    (S.hourly_incident_count, Q.HOURLY_INCIDENT_COUNT_SQL),
    (S.hourly_near_count, Q.HOURLY_NEAR_COUNT_SQL),
    (S.hourly_near_count_by_place, Q.HOURLY_NEAR_COUNT_BY_PLACE_SQL),
    (S.hourly_category_counts, Q.HOURLY_CATEGORY_COUNTS_SQL),
    (S.shard_hourly_counts, Q.SHARD_HOURLY_COUNTS_SQL),
    (S.hourly_top_categories, Q.HOURLY_TOP_CATEGORIES_SQL),
    (S.hourly_top_areas, Q.HOURLY_TOP_AREAS_SQL),
    (S.sliding_incident_count, Q.SLIDING_INCIDENT_COUNT_SQL),
    (S.sliding_near_count, Q.SLIDING_NEAR_COUNT_SQL),
    (S.sliding_top_categories, Q.SLIDING_TOP_CATEGORIES_SQL),
    (S.sliding_top_areas, Q.SLIDING_TOP_AREAS_SQL),
    (S.sliding_category_counts, Q.SLIDING_CATEGORY_COUNTS_SQL),
    (S.multi_horizon_report, Q.MULTI_HORIZON_REPORT_SQL),
    (S.per_tick_report, Q.PER_TICK_REPORT_SQL),
    (S.running_category_leaderboard, Q.RUNNING_CATEGORY_LEADERBOARD_SQL),
    (S.running_top5_categories, Q.RUNNING_TOP5_CATEGORIES_SQL),
    (S.archive_incident_stream, Q.ARCHIVE_INCIDENT_STREAM_SQL),
    (M.deduplicate_messages, Q.DEDUPLICATE_MESSAGES_SQL),
    (M.late_message_report, Q.LATE_MESSAGE_REPORT_SQL),
    (M.hourly_distinct_incidents, Q.HOURLY_DISTINCT_INCIDENTS_SQL),
    (M.arrival_time_hourly_count, Q.ARRIVAL_TIME_HOURLY_COUNT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, job, sql):
    assert_same_rows(job(spark, sf001), duck(sf001), sql)

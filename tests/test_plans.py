"""Plan shape: no Python evaluation in any batch job, and near-place jobs read the
incidents once and join them where they are."""

from __future__ import annotations

import pytest

from blotter.plans import feed, ingest, messages, profiles, quality, risk
from blotter.sources.tables import read_message_log

BATCH_JOBS = [
    profiles.parsed_incidents, profiles.incidents_near_places, profiles.category_profile_near_places,
    profiles.category_hour_matrix, profiles.top_category_trends, profiles.density_grid_near_places,
    profiles.incidents_per_place, profiles.monthly_counts_by_place, quality.data_quality_summary,
    quality.duplicate_incident_ids, quality.report_delay_quantiles, ingest.ingest_incident_csv,
    feed.build_incident_feed, messages.deduplicate_messages, messages.message_lag_quantiles,
    messages.hourly_distinct_incidents,
]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_evaluation(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert node not in text


def test_flagship_reads_incidents_once_and_never_shuffles_them(spark, sf0001):
    df = profiles.category_profile_near_places(spark, sf0001)
    df.collect()
    text = plan_text(df)
    assert df._jdf.queryExecution().optimizedPlan().toString().count("Relation") == 2 and "BroadcastHashJoin" in text
    assert "SortMergeJoin" not in text and "partial_count" in text


def test_counts_read_incidents_once(spark, sf0001):
    plan = profiles.incident_counts(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 2  # incidents and places


def test_trends_read_incidents_once(spark, sf0001):
    plan = profiles.top_category_trends(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation") == 2  # incidents and places


def shuffles(node) -> list:
    """The shuffles of a plan that has run; one that is reused counts once."""
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return shuffles(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return shuffles(node.plan())
    below = node.children()
    found = [x for i in range(below.size()) for x in shuffles(below.apply(i))]
    return [*found, node] if kind == "ShuffleExchangeExec" else found


def shuffled(df, metric: str) -> int:
    """Runs ``df`` without broadcasts and adds up a metric of its shuffles."""
    conf, name = df.sparkSession.conf, "spark.sql.autoBroadcastJoinThreshold"
    before = conf.get(name)
    conf.set(name, "-1")
    try:
        df.collect()
        return sum(x.metrics().apply(metric).value() for x in shuffles(df._jdf.queryExecution().executedPlan()))
    finally:
        conf.set(name, before)


def test_near_repeats_copy_events_to_few_cells(spark):
    n = 2000
    events = spark.range(n).selectExpr("'ASSAULT' as keyword", "34 + id * 0.0017D as lat", "-118 - id * 0.0013D as lon", "cast(id * 17 as int) as date")
    assert shuffled(risk.near_repeats(events), "shuffleRecordsWritten") < 20 * n


def test_near_repeats_read_incidents_once(spark, sf0001):
    df = risk.near_repeat_risk(spark, sf0001)
    df.collect()
    final = plan_text(df).split("Initial Plan")[0]
    assert final.count("FileScan") == 1


def test_deduplication_moves_bytes_and_positions_only(spark, sf0001):
    n, size = read_message_log(spark, sf0001).selectExpr("count(*)", "sum(octet_length(value))").first()
    assert shuffled(messages.deduplicate_messages(spark, sf0001), "dataSize") < size + 120 * n

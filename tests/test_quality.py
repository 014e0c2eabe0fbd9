"""Data-quality jobs: DuckDB statements where exact, error bounds where approximate."""

from __future__ import annotations

import duckdb
import pytest

from blotter.plans import quality as Q
from tests.conftest import assert_same_rows, duck

CASES = [
    (Q.data_quality_summary, Q.DATA_QUALITY_SUMMARY_SQL),
    (Q.duplicate_incident_ids, Q.DUPLICATE_INCIDENT_IDS_SQL),
    (Q.deduplicate_incidents, Q.DEDUPLICATE_INCIDENTS_SQL),
    (Q.category_code_conflicts, Q.CATEGORY_CODE_CONFLICTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), duck(data_dir), sql)


def test_self_join_keeps_outer_join_multiplicity(spark, sf0001):
    assert_same_rows(Q.attach_coordinates_by_self_join(spark, sf0001), duck(sf0001),
                     Q.ATTACH_COORDINATES_BY_SELF_JOIN_SQL)


def test_self_join_cubes_repeated_ids(spark):
    rows = [(1, "(1.0, 2.0)"), (1, "(3.0, 4.0)"), (2, "(5.0, 6.0)")]
    df = spark.createDataFrame(rows, "incident_id long, location string")
    from blotter.operators.joins import attach_columns
    from blotter.operators.places import parse_incident_fields
    full = df
    for c in ["date_reported", "date_occurred", "area", "category", "victim_sex", "premise", "address"]:
        full = full.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("string"))
    for c in ["time_occurred", "area_id", "category_code", "victim_age"]:
        full = full.withColumn(c, __import__("pyspark.sql.functions", fromlist=["lit"]).lit(None).cast("int"))
    parsed = parse_incident_fields(full, keep_all=True)
    out = attach_columns(full.drop("location"), [parsed.select("incident_id", "lat"),
                                                 parsed.select("incident_id", "lon")], "incident_id")
    counts = {r[0]: r[1] for r in out.groupBy("incident_id").count().collect()}
    assert counts == {1: 8, 2: 1}


def _within_rank(values, q, got):
    values = sorted(values)
    n = len(values)
    lo, hi = q * n - (0.01 * n + 1), q * n + (0.01 * n + 1)
    ranks = [i + 1 for i, v in enumerate(values) if v == got]
    return any(lo <= r <= hi for r in ranks)


def test_victim_age_quantiles_within_error(spark, sf001):
    res = {r["category"]: r for r in Q.victim_age_quantiles_by_category(spark, sf001).collect()}
    con = duck(sf001)
    ages = {}
    for cat, age in con.execute(
            "SELECT category, victim_age FROM incident_reports WHERE category IS NOT NULL AND victim_age >= 1"
    ).fetchall():
        ages.setdefault(cat, []).append(age)
    assert set(res) == set(ages)
    for cat, vals in ages.items():
        r = res[cat]
        assert r["n"] == len(vals) and r["max_age"] == max(vals)
        assert _within_rank(vals, 0.5, r["p50"]) and _within_rank(vals, 0.9, r["p90"])


def test_report_delay_quantiles_within_error(spark, odd):
    res = {r["area"]: r for r in Q.report_delay_quantiles(spark, odd).collect()}
    con = duck(odd)
    rows = con.execute(r"""
        SELECT area, datediff('day', try_strptime(date_occurred, '%m/%d/%Y'), try_strptime(date_reported, '%m/%d/%Y'))
        FROM incident_reports
        WHERE regexp_matches(date_occurred, '^\d{1,2}/\d{1,2}/\d{4}$') AND regexp_matches(date_reported, '^\d{1,2}/\d{1,2}/\d{4}$')
          AND try_strptime(date_occurred, '%m/%d/%Y') IS NOT NULL AND try_strptime(date_reported, '%m/%d/%Y') IS NOT NULL
    """).fetchall()
    delays = {}
    for area, d in rows:
        delays.setdefault(area, []).append(d)
    assert set(res) == set(delays)
    for area, vals in delays.items():
        r = res[area]
        assert r["n"] == len(vals) and r["max_delay"] == max(vals)
        assert _within_rank(vals, 0.5, r["p50"]) and _within_rank(vals, 0.9, r["p90"])


def test_preview_takes_smallest_ids(spark, odd):
    got = Q.preview_incidents(spark, odd).orderBy("pos").collect()
    want = duckdb.sql(f"SELECT incident_id FROM read_parquet('{odd}/incident_reports.parquet') "
                      "ORDER BY incident_id LIMIT 5").fetchall()
    assert [r["pos"] for r in got] == [1, 2, 3, 4, 5]
    assert [r["incident_id"] for r in got] == [w[0] for w in want]

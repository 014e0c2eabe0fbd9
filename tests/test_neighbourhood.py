"""Reports about the neighbourhood of places: against SQL, and against the single queries that they sum up."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from blotter.plans import neighbourhood as N
from blotter.plans import profiles as P
from blotter.plans import quality as Q
from blotter.plans.ingest import ingest_incident_csv
from blotter.schema import INCIDENT_NAMES
from tests.conftest import assert_same_rows, duck, rows_of_spark

STATED = {
    "category_trend_direction": (N.category_trend_direction, N.CATEGORY_TREND_DIRECTION_SQL),
    "safer_schedule_by_place": (N.safer_schedule_by_place, N.SAFER_SCHEDULE_BY_PLACE_SQL),
    "clean_incident_table": (Q.clean_incident_table, Q.CLEAN_INCIDENT_TABLE_SQL),
}


@pytest.mark.parametrize("name, scale", [(name, "sf001") for name in STATED] + [("category_trend_direction", "odd"), ("clean_incident_table", "odd")])
def test_same_as_sql(spark, request, name, scale):
    folder = request.getfixturevalue(scale)
    job, sql = STATED[name]
    assert_same_rows(job(spark, folder), duck(folder), sql)


def test_a_slope_counts_months_without_incidents(spark, monkeypatch):
    rows = [("A", 2015, 11, 2), ("A", 2016, 1, 4), ("B", 2015, 1, 5), ("B", 2015, 2, 5), ("C", 2015, 1, 9), ("D", 2015, 1, 9), ("D", 2015, 3, 1), ("D", None, None, 7)]
    series = spark.createDataFrame(rows, "category string, year int, month int, count long")
    monkeypatch.setattr(N, "top_category_trends", lambda *_: series)
    found = {r.category: tuple(r)[1:] for r in N.category_trend_direction(spark, "").collect()}
    assert found == {"A": (3, 6, 1.0, "rising"), "B": (2, 10, 0.0, "steady"), "D": (3, 10, -4.0, "falling")}


def test_report_agrees_with_the_single_queries(spark, sf001, tmp_path):
    ingest_incident_csv(spark, sf001).select(*INCIDENT_NAMES).write.parquet(f"{tmp_path}/incident_reports.parquet")
    os.symlink(f"{sf001}/places.parquet", f"{tmp_path}/places.parquet")
    os.symlink(f"{sf001}/incident_csv_lines.parquet", f"{tmp_path}/incident_csv_lines.parquet")
    report = N.neighbourhood_report(spark, str(tmp_path))
    single = {
        "category": (P.category_profile_near_places, ["category", "category_code"]), "victim": (P.victim_profile_near_places, ["victim_age", "victim_sex"]),
        "hour": (P.hourly_profile_near_places, ["hour"]), "noon": (P.noon_categories_near_places, ["category", "category_code"]),
        "identity_theft": (P.hourly_identity_theft, ["hour"]), "without_noon": (P.hourly_excluding_noon_categories, ["hour"]),
        "watched": (P.hourly_watched_categories, ["hour"]), "month": (P.monthly_category_counts, ["year", "month", "category"])}
    for section, (job, keys) in single.items():
        found = report.where(report.section == section)
        assert rows_of_spark(found.select(*keys, "count")) == rows_of_spark(job(spark, str(tmp_path)).select(*keys, "count"))
        assert found.dropna("all", subset=[c for c in N.GROUP_COLUMNS if c not in keys]).count() == 0
    counts = P.incident_counts(spark, str(tmp_path)).first()
    totals = {r.section: r["count"] for r in report.where("section in ('total', 'near')").collect()}
    assert totals == {"total": counts.total, "near": counts.near_places}


def test_csv_files_give_the_same_report(spark, sf001, tmp_path):
    files = defaultdict(dict)
    for r in spark.read.parquet(f"{sf001}/incident_csv_lines.parquet").collect():
        files[r.file_name][r.line_no] = r.line
    (tmp_path / "csv").mkdir()
    for name, lines in files.items():
        with open(tmp_path / "csv" / name, "w", newline="", encoding="utf-8") as file:
            file.writelines(lines.get(k, "") + "\n" for k in range(1, max(lines) + 1))
    out = str(tmp_path / "out")
    assert rows_of_spark(N.neighbourhood_report(spark, sf001, str(tmp_path / "csv"), out)) == rows_of_spark(N.neighbourhood_report(spark, sf001))
    for r in spark.read.parquet(f"{out}/quarantine").collect():
        assert files[r.file_name.split("/")[-1]][r.line_no] == r.line

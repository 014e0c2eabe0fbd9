"""Alerts for areas: against SQL, on made-up counts, and while a log arrives in many parts."""

from __future__ import annotations

import datetime as dt
import os

from blotter.plans.surges import AREA_SURGE_ALERTS_SQL, CHANGE_SCHEMA, COUNT_SCHEMA, alert_changes, area_surge_alerts, judge_hours
from blotter.streaming import runner
from blotter.streaming.runner import Run
from tests.conftest import assert_same_rows, duck, rows_of_spark
from tests.test_messages import _split_log


def test_same_as_sql(spark, sf001, odd):
    for folder in (sf001, odd):
        assert_same_rows(area_surge_alerts(spark, folder), duck(folder), AREA_SURGE_ALERTS_SQL)


def test_what_is_usual(spark):
    day = lambda n: dt.datetime(2016, 3, 1 + n, 10)
    rows = [(day(n), None, 4) for n in range(7)] + [(day(7), None, 10), (day(8), None, 12), (day(7), "NORTH", 4), (day(8), "NORTH", 3)]
    found = {(r.window_start, r.area): (r.usual, r.alert) for r in judge_hours(spark.createDataFrame(rows, COUNT_SCHEMA)).collect()}
    assert found[day(6), None] == (None, False)
    assert found[day(7), None] == (4.0, False)  # 10 is not above 4 + 3 * 2
    assert found[day(8), None] == (34 / 7, True)
    assert found[day(7), "NORTH"] == (0.0, True) and found[day(8), "NORTH"] == (4 / 7, False)


def test_alerts_change_while_the_log_arrives(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(runner, "BATCHES_PER_SNAPSHOT", 2)
    (tmp_path / "log").mkdir()
    run = Run(out=str(tmp_path / "out"), log=str(tmp_path / "log"), source={"max_files_per_trigger": 1})
    files = _split_log(sf001, 6, "message_id")  # in no order of time, so that many alerts are withdrawn again
    for new in (files[:3], files[3:]):
        for f in new:
            os.link(f, tmp_path / "log" / os.path.basename(f))
        found = area_surge_alerts(spark, sf001, run)
        standing = set()
        for r in runner.read_sink(spark, f"{run.out}/alerts", CHANGE_SCHEMA).orderBy("batch_id").collect():
            assert ((r.window_start, r.area) in standing) != r.alert  # none is raised twice, or withdrawn without being raised
            (standing.add if r.alert else standing.remove)((r.window_start, r.area))
        assert standing == {(r.window_start, r.area) for r in found.where("alert").collect()}
    assert rows_of_spark(found) == rows_of_spark(area_surge_alerts(spark, sf001))
    assert alert_changes(spark, run.out).where("not alert").count() > 0

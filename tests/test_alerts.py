"""Alerts near places: against SQL, for several thresholds, and through a stop."""

from __future__ import annotations

import os

import pytest

from blotter.plans.alerts import NEAR_PLACE_ALERTS_SQL, near_place_alerts, raised_alerts
from blotter.streaming.runner import Run
from tests.conftest import assert_same_rows, duck, rows_of_spark
from tests.test_messages import _split_log


def test_same_as_sql(spark, sf001):
    assert_same_rows(near_place_alerts(spark, sf001), duck(sf001), NEAR_PLACE_ALERTS_SQL)


def test_thresholds(spark, sf0001):
    alerts = {n: {(r.window_start, r.place_id) for r in near_place_alerts(spark, sf0001, threshold=n).where("alert").collect()} for n in (1, 2, 4)}
    assert alerts[4] <= alerts[2] <= alerts[1]
    assert alerts[1] == {(r.window_start, r.place_id) for r in near_place_alerts(spark, sf0001).where("near > 0").collect()}
    with pytest.raises(ValueError):
        near_place_alerts(spark, sf0001, threshold=0)


def test_a_restart_repeats_no_alert(spark, sf0001, tmp_path):
    (tmp_path / "log").mkdir()
    run = Run(out=str(tmp_path / "out"), log=str(tmp_path / "log"), source={"max_files_per_trigger": 1})
    files = _split_log(sf0001, 4)
    for new in (files[:2], files[2:]):
        for f in new:
            os.link(f, tmp_path / "log" / os.path.basename(f))
        found = near_place_alerts(spark, sf0001, run, threshold=2)
    assert rows_of_spark(found) == rows_of_spark(near_place_alerts(spark, sf0001, threshold=2))
    raised = [(r.window_start, r.place_id) for r in raised_alerts(spark, run.out).collect()]
    assert len(raised) == len(set(raised)) > 0
    assert set(raised) == {(r.window_start, r.place_id) for r in found.where("alert").collect()}

"""Updates of the incident table, risk reports and the replayed feed, against SQL and plain Python."""

from __future__ import annotations

import math
import random
from collections import Counter
from itertools import combinations

from blotter.plans import quality, replay, risk, streams, updates
from blotter.plans.ingest import ingest_incident_csv
from blotter.schema import INCIDENT_NAMES
from blotter.streaming.runner import Run
from tests.conftest import assert_same_rows, duck, rows_of_spark


def test_update_replaces_delivered_incidents(spark, sf0001, tmp_path):
    con = duck(sf0001)
    con.register("delivered", ingest_incident_csv(spark, sf0001).toArrow())
    table = str(tmp_path / "table")
    found = updates.update_incident_table(spark, sf0001, table=table)
    assert_same_rows(found, con, updates.UPDATE_INCIDENT_TABLE_SQL)
    before = rows_of_spark(found.select(*INCIDENT_NAMES))
    again = updates.update_incident_table(spark, sf0001, table=table)
    assert rows_of_spark(again.select(*INCIDENT_NAMES)) == before
    assert {r.change for r in again.select("change").distinct().collect()} <= {"kept", "same"}


def test_changed_and_new_incidents(spark):
    row = lambda i, area: (i, "01/01/2015", None, 5, 1, area, None, None, None, None, None, None, None)
    schema = spark.createDataFrame([], "incident_id long, date_reported string, date_occurred string, time_occurred int, area_id int, area string, category_code int, "
                                       "category string, victim_age int, victim_sex string, premise string, address string, location string").schema
    stored = spark.createDataFrame([row(1, "A"), row(1, "A"), row(2, "A"), row(2, "B"), row(3, "A"), row(3, "A")], schema)
    delivered = spark.createDataFrame([row(1, "A"), row(2, "A"), row(4, "A")], schema)
    found = Counter((r.incident_id, r.change) for r in updates.merge_delivered(stored, delivered).collect())
    assert found == {(1, "same"): 1, (2, "changed"): 1, (3, "kept"): 2, (4, "new"): 1}


def test_holidays(spark, sf001):
    assert_same_rows(risk.holiday_effect_by_category(spark, sf001), duck(sf001), risk.HOLIDAY_EFFECT_BY_CATEGORY_SQL)
    days = spark.sql("select explode(array(date'2014-05-01', date'2014-05-01', date'1999-01-01')) as d")
    assert {r.holiday_days for r in risk.holiday_effect_by_category(spark, sf001, days).collect()} == {1}


def test_near_repeats(spark):
    draw, keywords = random.Random(3), ("ASSAULT", "BURGLARY", "ROBBERY")
    place = lambda: round(34 + draw.randrange(60) / 10_000, 4)
    events = [(draw.choice(keywords[:2]), place(), -place(), draw.randrange(16_000, 16_070)) for _ in range(300)]
    events += [(k, 34.001, -34.001, 16_000 + draw.randrange(3)) for k, *_ in events[:40]] + [("ROBBERY", 34.0, -34.0, 16_000)]
    pairs = Counter()
    for a, b in combinations(events, 2):
        if a[0] == b[0]:
            distance, week = math.hypot(a[1] - b[1], a[2] - b[2]), abs(a[3] - b[3]) // 7
            band = 0 if distance == 0 else 1 if distance <= 0.00125 else 2 if distance <= 0.00225 else None
            pairs.update({(a[0], band, week), (a[0], band, "any"), (a[0], "any", week), (a[0], "any", "any")})
    found = risk.near_repeats(spark.createDataFrame(events, "keyword string, lat double, lon double, date int")).collect()
    assert len({(r.keyword, r.band, r.week) for r in found}) == len(found) == 36
    for r in found:
        every = pairs[r.keyword, "any", "any"]
        assert r.pairs == pairs[r.keyword, r.band, r.week]
        if not every:
            assert r.expected is None and r.ratio is None
            continue
        expected = pairs[r.keyword, r.band, "any"] * pairs[r.keyword, "any", r.week] / every
        assert abs(r.expected - expected) < 1e-6
        assert r.ratio is None if expected == 0 else abs(r.ratio - r.pairs / expected) < 1e-9


def test_near_repeats_with_missing_values(spark):
    events = [("ASSAULT", 34.0, -118.0, 100), ("ASSAULT", 34.0, -118.0, 101), ("ASSAULT", 34.0, -118.0, None), ("ASSAULT", None, None, 100), (None, 34.0, -118.0, 100)]
    found = {(r.keyword, r.band, r.week): r for r in risk.near_repeats(spark.createDataFrame(events, "keyword string, lat double, lon double, date int")).collect()}
    assert len(found) == 36 and sum(r.pairs for r in found.values()) == 1
    same = found["ASSAULT", 0, 0]  # three pairs at one point, three within a week, six in all
    assert (same.pairs, same.expected) == (1, 1.5)


def test_replayed_board(spark, sf0001, tmp_path):
    messages = replay.incident_messages(quality.read_incidents(spark, sf0001))
    run = Run(out=str(tmp_path / "a"))
    board = replay.simulated_live_board(spark, sf0001, run)
    totals = {r.horizon_hours: r.n for r in board.where("metric = 'total'").groupBy("horizon_hours").sum("value").toDF("horizon_hours", "n").collect()}
    n = messages.count()
    assert n > 0 and totals == {1: n, 6: 6 * n, 12: 12 * n}
    replay.send_in_portions(messages, str(tmp_path / "log"), 5)
    parts = streams.multi_horizon_report(spark, sf0001, Run(out=str(tmp_path / "b"), log=str(tmp_path / "log"), source={"max_files_per_trigger": 6}))
    assert rows_of_spark(parts) == rows_of_spark(board) == rows_of_spark(replay.simulated_live_board(spark, sf0001, run))

"""Message decoding, stream statistics and log scans against a brute-force reading."""

from __future__ import annotations

import collections
import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from blotter.plans import messages as M
from blotter.plans import streams as S
from blotter.streaming.runner import Run
from blotter.streaming.windows import PANE_SCHEMA, sliding
from tests import msgref
from tests.conftest import rows_of_spark

H = dt.timedelta(hours=1)


@pytest.fixture(scope="module")
def ref(sf001):
    return msgref.load_log(sf001)


@pytest.fixture(scope="module")
def ref_odd(odd):
    return msgref.load_log(odd)


def _good(log):
    return [m for m in log if m["reason"] is None]


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_decode_and_quarantine(spark, request, which):
    data_dir = request.getfixturevalue(which)
    log = msgref.load_log(data_dir)
    got = {r["message_id"]: r for r in S.decode_incident_messages(spark, data_dir).collect()}
    want = {m["message_id"]: m for m in _good(log)}
    assert set(got) == set(want)
    for mid, m in want.items():
        r = got[mid]
        for c, v in m["f"].items():
            assert r[c] == v, (mid, c, r[c], v)
        assert r["arrival_ts"] == m["arrival_ts"]
    bad = {r["message_id"]: r["reason"] for r in S.message_quarantine(spark, data_dir).collect()}
    assert bad == {m["message_id"]: m["reason"] for m in log if m["reason"] is not None}
    assert len(bad) + len(got) == len(log)


def test_a_stored_batch_has_the_bytes_of_rejected_messages_only(spark, sf0001, monkeypatch):
    kept, good_events = [], S.good_events

    def look(batch):
        kept.append(tuple(batch.selectExpr("count_if(reason is null and value is not null)", "count_if(reason is not null and value is not null)").first()))
        return good_events(batch)

    monkeypatch.setattr(S, "good_events", look)
    rejected = S.message_quarantine(spark, sf0001).where("value is not null").count()
    assert kept == [(0, rejected)] and rejected > 0


def test_hourly_counts_and_near(spark, sf001, ref):
    good = _good(ref)
    anchor = [(a, b) for pid, a, b in msgref.places(sf001) if pid == 1][0]
    total, near = collections.Counter(), collections.Counter()
    for m in good:
        h = msgref.hour_of(m["f"]["report_ts"])
        total[h] += 1
        near[h] += msgref.near(m["f"]["location"], anchor)
    got = {r["window_start"]: r["count"] for r in S.hourly_incident_count(spark, sf001).collect()}
    assert got == dict(total)
    got_near = {r["window_start"]: r["near"] for r in S.hourly_near_count(spark, sf001).collect()}
    assert got_near == {h: near[h] for h in total}


def _ranked(counter_by_window, k=5):
    out = {}
    for w, c in counter_by_window.items():
        items = sorted(c.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
        out[w] = items[:k]
    return out


def test_hourly_and_sliding_top_categories(spark, sf001, ref):
    per_hour = collections.defaultdict(collections.Counter)
    for m in _good(ref):
        per_hour[msgref.hour_of(m["f"]["report_ts"])][m["f"]["category"]] += 1
    got = collections.defaultdict(list)
    for r in S.hourly_top_categories(spark, sf001).collect():
        got[r["window_start"]].append((r["rank"], r["category"], r["count"]))
    want = _ranked(per_hour)
    assert set(got) == set(want)
    for w, items in want.items():
        assert sorted(got[w]) == [(i + 1, k, v) for i, (k, v) in enumerate(items)]
    windows = collections.defaultdict(collections.Counter)
    for h, c in per_hour.items():
        for i in range(1, 7):
            windows[h + i * H].update(c)
    got6 = collections.defaultdict(list)
    for r in S.sliding_top_categories(spark, sf001).where("size_hours = 6").collect():
        got6[r["window_end"]].append((r["rank"], r["category"], r["count"]))
    want6 = _ranked(windows)
    assert set(got6) == set(want6)
    for w, items in want6.items():
        assert sorted(got6[w]) == [(i + 1, k, v) for i, (k, v) in enumerate(items)]


def test_sliding_counts_follow_logged_sequence(spark):
    t0 = dt.datetime(2016, 3, 1, 0, 0)
    panes = spark.createDataFrame(
        [(t0, "total", None, 100), (t0 + H, "total", None, 19), (t0 + 2 * H, "total", None, 29)], PANE_SCHEMA)
    got = sorted((r["window_end"], r["value"]) for r in sliding(panes, 6).collect())
    assert [v for _, v in got] == [100, 119, 148, 148, 148, 148, 48, 29]
    assert got[0][0] == t0 + H


def test_multi_horizon_matches_single_reports(spark, sf001):
    board = S.multi_horizon_report(spark, sf001)
    hourly = {(r["window_end"]): r["count"] for r in S.hourly_incident_count(spark, sf001).collect()}
    b1 = {r["window_end"]: r["value"] for r in board.where("horizon_hours = 1 AND metric = 'total'").collect()}
    assert b1 == hourly
    s12 = {r["window_end"]: r["count"] for r in S.sliding_incident_count(spark, sf001).where("size_hours = 12").collect()}
    b12 = {r["window_end"]: r["value"] for r in board.where("horizon_hours = 12 AND metric = 'total'").collect()}
    assert b12 == s12
    areas = {(r["window_end"], r["rank"]): (r["area"], r["count"])
             for r in S.sliding_top_areas(spark, sf001).where("size_hours = 6").collect()}
    b6 = {(r["window_end"], r["rank"]): (r["key"], r["value"])
          for r in board.where("horizon_hours = 6 AND metric = 'area'").collect()}
    assert b6 == areas
    lines = S.per_tick_report(spark, sf001).where("metric = 'total'").limit(3).collect()
    assert all(r["line"] == f"Number of crimes in the most recent batch: {r['value']}" for r in lines)


def test_leaderboard(spark, sf001, ref):
    want = collections.Counter()
    for m in ref:
        key = None
        if m["reason"] in (None, "missing_key"):
            import json
            v = json.loads(m["value"].decode("utf-8")).get("Crime Code Description")
            key = v if isinstance(v, str) else None
        want[key] += 1
    got = {r["category"]: (r["count"], r["rank"]) for r in S.running_category_leaderboard(spark, sf001).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(want)
    order = sorted(want.items(), key=lambda kv: (-kv[1], kv[0] is None, kv[0] or ""))
    assert [got[k][1] for k, _ in order] == list(range(1, len(order) + 1))
    top5 = S.running_top5_categories(spark, sf001).collect()
    assert sorted((r["rank"], r["category"]) for r in top5) == [(i + 1, k) for i, (k, _) in enumerate(order[:5])]


def test_late_messages(spark, sf001, ref):
    good = sorted(_good(ref), key=lambda m: (m["arrival_ts"], m["topic_partition"], m["log_offset"]))
    want, best = {}, None
    for m in good:
        ts = m["f"]["report_ts"]
        if best is not None and ts < best - 2 * H:
            wm = best - 2 * H
            want[m["message_id"]] = (wm, int((wm - ts).total_seconds() // 1))
        best = ts if best is None else max(best, ts)
    got = {r["message_id"]: (r["watermark_ts"], r["behind_seconds"]) for r in M.late_message_report(spark, sf001).collect()}
    assert got == want and len(want) > 0


def test_deduplicate_messages(spark, odd, ref_odd):
    first = {}
    for m in sorted(_good(ref_odd), key=lambda m: (m["arrival_ts"], m["topic_partition"], m["log_offset"])):
        first.setdefault(m["value"], m["message_id"])
    got = [r["message_id"] for r in M.deduplicate_messages(spark, odd).collect()]
    assert sorted(got) == sorted(first.values())


def test_the_first_copy_stays(spark, tmp_path):
    one, other = (f'{{"DR Number":7,"Stream Time":{t}}}'.encode() for t in (1000, 2000))  # made-up messages
    early, late = dt.datetime(2016, 3, 1), dt.datetime(2016, 3, 2)
    log = [(1, 0, 5, late, one), (2, 1, 0, early, one), (3, 0, 9, early, one), (4, 0, 8, early, one), (5, 0, 1, late, other),
           (6, 0, 2, None, other), (7, 0, 3, early, b"{"), (8, 0, 4, early, None), (9, 0, 6, early, None)]
    columns = "message_id long, topic_partition int, log_offset long, arrival_ts timestamp, value binary"
    spark.createDataFrame(log, columns).write.parquet(f"{tmp_path}/incident_messages.parquet")
    found = M.deduplicate_messages(spark, str(tmp_path)).collect()
    assert sorted((r.message_id, r.arrival_ts, r.incident_id) for r in found) == [(4, early, 7), (6, None, 7)]


def test_distinct_and_arrival_counts(spark, sf001, ref):
    msgs, ids, arrivals, late = collections.Counter(), collections.defaultdict(set), collections.Counter(), collections.Counter()
    for m in _good(ref):
        h = msgref.hour_of(m["f"]["report_ts"])
        msgs[h] += 1
        ids[h].add(m["f"]["incident_id"])
        a = msgref.hour_of(m["arrival_ts"])
        arrivals[a] += 1
        late[a] += m["f"]["report_ts"] < a
    exact = {r["window_start"]: (r["messages"], r["incidents"]) for r in M.hourly_distinct_incidents(spark, sf001).collect()}
    assert exact == {h: (msgs[h], len(ids[h])) for h in msgs}
    for r in S.hourly_distinct_incidents_approx(spark, sf001).collect():
        n = len(ids[r["window_start"]])
        assert r["messages"] == msgs[r["window_start"]] and abs(r["incidents_approx"] - n) <= 0.1 * n
    arr = {r["window_start"]: (r["count"], r["late"]) for r in M.arrival_time_hourly_count(spark, sf001).collect()}
    assert arr == {a: (arrivals[a], late[a]) for a in arrivals}


def test_lag_quantiles_within_error(spark, sf001, ref):
    lags = collections.defaultdict(list)
    for m in _good(ref):
        lags[m["f"]["shard_id"]].append((m["arrival_ts"] - m["f"]["report_ts"]).total_seconds())
    for r in M.message_lag_quantiles(spark, sf001).collect():
        vals = sorted(lags[r["shard_id"]])
        n = len(vals)
        assert r["n"] == n and abs(r["max_lag"] - vals[-1]) < 1e-6
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"])):
            ranks = [i + 1 for i, v in enumerate(vals) if abs(v - got) < 1e-6]
            assert any(q * n - (0.01 * n + 1) <= k <= q * n + (0.01 * n + 1) for k in ranks)


def test_archive_keeps_last_message(spark, sf001, ref):
    last = {}
    for m in sorted(_good(ref), key=lambda m: (m["arrival_ts"], m["topic_partition"], m["log_offset"])):
        last[m["f"]["incident_id"]] = m["message_id"]
    got = {r["incident_id"]: r["message_id"] for r in S.archive_incident_stream(spark, sf001).collect()}
    assert got == last


def _split_log(src_dir: str, parts: int, order: str = "log_offset") -> list[str]:
    table = pq.read_table(f"{src_dir}/incident_messages.parquet").sort_by(order)
    folder = tempfile.mkdtemp(prefix="blotter-log-")
    step = (table.num_rows + parts - 1) // parts
    paths = []
    for i in range(parts):
        path = os.path.join(folder, f"part-{i}.parquet")
        pq.write_table(table.slice(i * step, step), path)
        paths.append(path)
    return paths


RESUMED = [
    S.hourly_near_count_by_place, S.multi_horizon_report, S.running_category_leaderboard, S.archive_incident_stream,
    S.hourly_distinct_incidents_approx, S.message_quarantine,
]


@pytest.mark.parametrize("job", RESUMED, ids=lambda job: job.__name__)
def test_a_stopped_stream_resumes(spark, sf0001, tmp_path, job):
    files = _split_log(sf0001, 4)
    (tmp_path / "log").mkdir()
    run = Run(out=str(tmp_path / "out"), log=str(tmp_path / "log"), source={"max_files_per_trigger": 1})
    for new in (files[:2], files[2:]):
        for f in new:
            os.link(f, tmp_path / "log" / os.path.basename(f))
        got = job(spark, sf0001, run)
    assert rows_of_spark(got) == rows_of_spark(job(spark, sf0001))
    before = len(os.listdir(tmp_path / "out" / "_checkpoint" / "commits"))
    job(spark, sf0001, run)
    assert len(os.listdir(tmp_path / "out" / "_checkpoint" / "commits")) == before


def test_a_live_run_prints_each_hour(spark, sf0001, tmp_path, capsys):
    run = Run(out=str(tmp_path / "out"), every="1 second", seconds=25)
    lines = S.per_tick_report(spark, sf0001, run).where("metric = 'total'").orderBy("window_end").collect()
    printed = capsys.readouterr().out.splitlines()
    assert f"{lines[0]['window_end']} {lines[0]['line']}" in printed


def test_batches_of_one_tick_add_up(spark, sf0001, tmp_path):
    run = Run(out=str(tmp_path), log=os.path.dirname(_split_log(sf0001, 3)[0]), source={"max_files_per_trigger": 1})
    rows = S.processing_time_tick_counts(spark, sf0001, run, tick="365 days").collect()
    good = _good(msgref.load_log(sf0001))
    assert [r["value"] for r in rows if r["metric"] == "total"] == [len(good)]
    top = _ranked({0: collections.Counter(m["f"]["category"] for m in good)})[0]
    assert sorted((r["rank"], r["key"], r["value"]) for r in rows if r["metric"] == "category") == [
        (i + 1, k, v) for i, (k, v) in enumerate(top)]

"""Streams of many batches: snapshots, the merged archive and the ledger, also when a run is stopped half-way."""

from __future__ import annotations

import os
from collections import Counter

import pytest

from blotter.plans import streams as S
from blotter.plans.alerts import near_place_alerts
from blotter.plans.ledger import hourly_ledger_with_corrections
from blotter.plans.messages import late_message_report
from blotter.streaming import runner
from blotter.streaming.runner import Run
from tests.conftest import rows_of_spark
from tests.test_messages import _split_log


@pytest.fixture
def many_batches(sf0001, tmp_path, monkeypatch):
    """A run over a log in ten files, one batch each, with a snapshot after every three."""
    monkeypatch.setattr(runner, "BATCHES_PER_SNAPSHOT", 3)
    files = _split_log(sf0001, 10, "arrival_ts")
    for k, path in enumerate(files):  # files are read in the order of their times
        os.utime(path, (k, k))
    return Run(out=str(tmp_path / "out"), log=os.path.dirname(files[0]), source={"max_files_per_trigger": 1})


def _folders_read(df) -> int:
    return len({os.path.dirname(path) for path in df.inputFiles()})


@pytest.mark.parametrize("job, sink", [(S.multi_horizon_report, "board"), (S.running_category_leaderboard, "ranking"), (near_place_alerts, "counts"),
                                       (S.message_quarantine, "quarantine"), (S.hourly_distinct_incidents_approx, "windows")], ids=lambda x: getattr(x, "__name__", x))
def test_readers_open_few_folders(spark, sf0001, many_batches, job, sink):
    found = rows_of_spark(job(spark, sf0001, many_batches))
    assert found == rows_of_spark(job(spark, sf0001))
    path = f"{many_batches.out}/{sink}"
    assert len(runner.numbered_folders(spark, path, "batch_id")) == 10
    last = runner.last_complete(spark, f"{path}/_snapshots", "upto")
    assert last >= 5
    os.remove(f"{path}/_snapshots/upto={last}/_SUCCESS")  # as if the run had stopped while it wrote the snapshot
    assert rows_of_spark(job(spark, sf0001, many_batches)) == found


def test_few_folders(spark, sf0001, many_batches):
    S.hourly_incident_count(spark, sf0001, many_batches)
    assert _folders_read(S.panes_table(spark, many_batches.out)) <= 5


def test_the_archive_has_one_row_for_each_incident(spark, sf0001, many_batches):
    found = S.archive_incident_stream(spark, sf0001, many_batches)
    assert rows_of_spark(found) == rows_of_spark(S.archive_incident_stream(spark, sf0001))
    dates = S._dates_at(spark, many_batches.out)
    assert len(set(dates.values())) > 1 and _folders_read(found) == len(dates)
    kept = Counter(name for _, names, _ in os.walk(f"{many_batches.out}/archive") for name in names if name.startswith("report_date"))
    assert sum(kept.values()) < 3 * len(dates)


def test_the_ledger_loses_nothing(spark, sf0001, many_batches):
    total = {(r.window_start, r.category): r["count"] for r in S.hourly_category_counts(spark, sf0001).collect()}
    late = Counter()
    reported = {r.message_id: r for r in S.decode_incident_messages(spark, sf0001).collect()}
    for r in late_message_report(spark, sf0001).collect():
        late[r.report_ts.replace(minute=0, second=0, microsecond=0), reported[r.message_id].category] += 1
    for run in (Run(), many_batches):
        found = hourly_ledger_with_corrections(spark, sf0001, run).collect()
        assert {(r.window_start, r.category): r.total for r in found} == total and len(found) == len(total)
        assert all(r.published + r.corrections == r.total for r in found)
    assert any(r.corrections for r in found)
    assert all(0 <= r.corrections <= late[r.window_start, r.category] for r in found)
    published = runner.read_appended(spark, f"{many_batches.out}/published", S.T.StructType.fromDDL("window_start timestamp, category string, count long"))
    assert published.groupBy("window_start", "category").count().where("count > 1").count() == 0
    assert len(runner.numbered_folders(spark, f"{many_batches.out}/open", "batch_id")) == 2

"""Values at the edge of what feeds and files may hold. The messages and lines are made up for the test."""

from __future__ import annotations

import datetime as dt

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from blotter.jobs import main
from blotter.operators.filters import sample_about, sample_fraction
from blotter.plans import streams
from blotter.sources.csv_lines import _clean, split_fields
from blotter.sources.tables import scan_csv
from blotter.streaming.decode import decode_log
from blotter.streaming.runner import Run

MESSAGES = {
    '{"DR Number": 1, "Stream Time": 1457000000000}': None,
    '{"DR Number": 2, "Stream Time": 1457000000000000000}': None,
    ' {"DR Number": 3.0, "Stream Time": 1.457e12, "Victim Age": 25.0000000001} ': None,
    '{"DR Number": 9, "DR Number": 4, "Stream Time": 1, "Victim Age": 2.5e1}': None,
    '{"DR Number": 5, "Stream Time": 1} junk': "not_json",
    '{"DR Number": 5, "Stream Time": 1} {"DR Number": 6}': "not_json",
    '{"DR Number": 5, "Stream Time": 1}}': "not_json",
    '{"DR Number": 5, "Stream Time": 1}, "end": 0}': "not_json",
    '{"DR Number": 5, "Stream Ti': "not_json",
    "": "not_json",
    "null": "not_object",
    "[1]": "not_object",
    "7": "not_object",
    '{"DR Number": 5.5, "Stream Time": 1}': "missing_key",
    '{"DR Number": "5", "Stream Time": 1}': "missing_key",
    '{"DR Number": 1e30, "Stream Time": 1}': "missing_key",
    '{"DR Number": 5, "Stream Time": "1"}': "missing_key",
}


def log_table() -> pa.Table:
    n, start = len(MESSAGES), dt.datetime(2016, 3, 3, tzinfo=dt.timezone.utc)
    return pa.table({
        "message_id": pa.array(range(n), pa.int64()), "topic": ["t"] * n, "topic_partition": pa.array([0] * n, pa.int32()),
        "log_offset": pa.array(range(n), pa.int64()), "arrival_ts": pa.array([start] * n, pa.timestamp("us", "UTC")),
        "msg_key": pa.array([None] * n, pa.binary()), "value": [m.encode() for m in MESSAGES],
    })


def test_messages_are_judged_by_exactly_one_json_value(spark, tmp_path):
    pq.write_table(log_table(), tmp_path / "log.parquet")
    rows = decode_log(spark.read.parquet(str(tmp_path))).orderBy("message_id").collect()
    assert [r["reason"] for r in rows] == list(MESSAGES.values())
    assert [r["incident_id"] for r in rows[:4]] == [1, 2, 3, 4]
    assert [r["report_ts"] and r["report_ts"].year for r in rows[:4]] == [2016, None, 2016, 1970]
    assert [r["victim_age"] for r in rows[:4]] == [None, None, None, 25]


def test_no_message_stops_a_stream(spark, tmp_path):
    pq.write_table(log_table(), tmp_path / "log.parquet")
    run = Run(log=str(tmp_path))
    assert streams.decode_incident_messages(spark, "", run).count() == 4
    assert {r["count"] for r in streams.hourly_incident_count(spark, "", run).collect()} == {2, 1}
    assert [tuple(r) for r in streams.running_category_leaderboard(spark, "", run).collect()] == [(1, None, len(MESSAGES))]


def test_csv_fields_are_read_from_left_to_right(spark):
    lines = {
        'a,b,"c, d",e': ["a", "b", "c, d", "e"],
        '1,2,unknown"': ["1", "2", 'unknown"'],
        ',"x ""y"", z",,': ["", 'x "y", z', "", ""],
        'a,"never, closed': ["a", '"never, closed'],
        "": [""],
        '"a"b,c': ['"a"b', "c"],
    }
    df = spark.createDataFrame([(line,) for line in lines], "line string")
    assert [r[0] for r in df.select(split_fields(F.col("line"))).collect()] == list(lines.values())


def test_one_final_carriage_return_is_removed(spark):
    df = spark.createDataFrame([("a\r\r",), ("b\r",), ("c\rd",)], "line string")
    assert [r[0] for r in df.select(_clean(F.col("line"))).collect()] == ["a\r", "b", "c\rd"]


def test_the_command_line_resumes_streams(spark, tmp_path):
    (tmp_path / "log").mkdir()
    pq.write_table(log_table(), tmp_path / "log" / "log.parquet")
    args = ["run", "hourly_incident_count", "--data", "", "--out", str(tmp_path / "out"), "--state", str(tmp_path / "state"),
            "--log", str(tmp_path / "log"), "--source", "max_files_per_trigger=1"]
    for _ in range(2):
        main(args)
        assert spark.read.parquet(str(tmp_path / "out")).count() == 2
    assert (tmp_path / "state" / "_checkpoint" / "commits" / "0").exists()


def test_csv_files_are_read_with_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text('DR Number,Address\n1,"1 MAIN ST, ""REAR"""\n')
    assert [tuple(r) for r in scan_csv(spark, str(tmp_path), "id long, address string").collect()] == [(1, '1 MAIN ST, "REAR"')]


def test_copies_of_a_row_are_drawn_one_by_one(spark):
    df = spark.createDataFrame([(1, None)] * 3000 + [(k, 0.5) for k in range(3000)], "id long, lat double")
    kept = sample_fraction(df, 0.1, seed=4)
    copies = kept.where("lat is null").count()
    assert abs(copies - 300) < 70 and abs(kept.count() - copies - 300) < 70
    assert sorted(map(str, sample_fraction(df.repartition(9), 0.1, seed=4).collect())) == sorted(map(str, kept.collect()))
    assert sample_fraction(df, 1.0).count() == sample_about(df, 10_000).count() == 6000
    assert sample_fraction(df, 0.0).count() == sample_about(df.limit(0), 10).count() == 0

"""The incident feed: round trip through decoding, balance, determinism, order."""

from __future__ import annotations

import collections
import datetime as dt
import glob
import json
import os

import duckdb
from pyspark.sql import functions as F

from blotter.plans.feed import build_incident_feed, publish_incident_feed, write_incident_feed
from blotter.streaming.decode import decode_log
from tests.conftest import rows_of_spark


def test_feed_round_trips_and_balances(spark, sf001):
    feed = build_incident_feed(spark, sf001, seed=11)
    rows = feed.collect()
    assert len(rows) >= 1000
    shares = collections.Counter(r["shard_id"] for r in rows)
    assert set(shares) == {0, 1, 2, 3}
    assert all(0.2 <= c / len(rows) <= 0.3 for c in shares.values())
    assert all(r["report_ts"] > dt.datetime(2013, 12, 1) for r in rows)
    log = feed.select(F.lit(1).cast("long").alias("message_id"), F.lit(0).alias("topic_partition"),
                      F.lit(0).cast("long").alias("log_offset"), F.current_timestamp().alias("arrival_ts"),
                      F.col("value").cast("binary").alias("value"), "incident_id", "shard_id", "report_ts")
    dec = decode_log(log.select("message_id", "topic_partition", "log_offset", "arrival_ts", "value"))
    assert dec.where(F.col("reason").isNotNull()).count() == 0
    back = dec.select("incident_id", "shard_id", "report_ts").exceptAll(
        feed.select("incident_id", "shard_id", "report_ts"))
    assert back.count() == 0
    again = build_incident_feed(spark, sf001, seed=11).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, rows))


def test_feed_keeps_watched_rows_with_delay_bounds(spark, sf001):
    rows = build_incident_feed(spark, sf001, seed=3).collect()
    for r in rows:
        msg = json.loads(r["value"])
        m, d, y = map(int, msg["Date Occurred"].split("/"))
        t = msg["Time Occurred"]
        occurred = dt.datetime(y, m, d, t // 100, t % 100)
        minutes = (r["report_ts"] - occurred).total_seconds() / 60
        assert 30 <= minutes <= 89 and minutes == int(minutes)
        assert msg["Stream Time"] == int((r["report_ts"] - dt.datetime(1970, 1, 1)).total_seconds() * 1000)
        assert msg["Officer Id"] == r["shard_id"] and msg["DR Number"] == r["incident_id"]
        assert any(k in msg["Crime Code Description"] for k in ("ASSAULT", "BURGLARY", "ROBBERY"))
        assert "Location " in msg
    ids = collections.Counter(r["incident_id"] for r in rows)
    want = collections.Counter(r[0] for r in duckdb.sql(f"""
        SELECT incident_id FROM read_parquet('{sf001}/incident_reports.parquet')
        WHERE category LIKE '%ASSAULT%' OR category LIKE '%BURGLARY%' OR category LIKE '%ROBBERY%'""").fetchall())
    assert all(ids[k] <= want[k] for k in ids)


def test_written_shards_are_time_ordered(spark, sf001, tmp_path):
    out = str(tmp_path / "feed")
    write_incident_feed(spark, sf001, out, seed=5)
    for shard in range(4):
        files = sorted(glob.glob(os.path.join(out, f"shard_id={shard}", "part-*")))
        times = []
        for f in files:
            with open(f) as fh:
                times.extend(json.loads(line)["Stream Time"] for line in fh)
        assert times == sorted(times) and times


def test_published_messages_are_those_of_the_feed(spark, sf0001, tmp_path):
    written = publish_incident_feed(spark, sf0001, str(tmp_path / "feed"), seed=5)
    assert rows_of_spark(written) == rows_of_spark(build_incident_feed(spark, sf0001, seed=5))
    for shard in range(4):
        times = [r.report_ts for f in sorted(glob.glob(f"{tmp_path}/feed/shard_id={shard}/part-*")) for r in spark.read.parquet(f).collect()]
        assert times == sorted(times) and times

"""Turning the incident table into a feed of JSON event messages.

Watched incidents get a simulated report time (30 to 89 whole minutes after
the occurrence) and a reporting shard, both drawn from a seeded hash of the
row, so the same seed gives the same feed on any cluster layout and after
task retries. The feed is written range-partitioned on (shard, report time)
and sorted within partitions: each shard's folder holds its messages in
report-time order across files, and no shard funnels into a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codec import encode_incident
from blotter.functions.temporal import delay_timestamp, seeded_unit_hash
from blotter.functions.text import is_watched
from blotter.operators.places import parse_incident_fields
from blotter.schema import INCIDENT_NAMES
from blotter.session import run_folder
from blotter.sources.messages import write_events
from blotter.sources.tables import read_incidents

FEED_START = dt.datetime(2013, 12, 1)
SHARDS = 4


def build_incident_feed(spark: SparkSession, data_dir: str, seed: int = 0, shards: int = SHARDS,
                        start: dt.datetime = FEED_START, lo_minutes: int = 30, hi_minutes: int = 90) -> DataFrame:
    """One message per watched incident row with a valid occurrence time and a
    simulated report time after ``start`` (UTC): incident_id, shard_id, report_ts and
    the JSON ``value``."""
    rows = parse_incident_fields(read_incidents(spark, data_dir), keep_all=True)
    rows = rows.where(F.col("category").isNotNull() & is_watched(F.col("category"))
                      & F.col("occurred_ts").isNotNull())
    key = [F.col(c) for c in INCIDENT_NAMES]
    rows = rows.withColumn("report_ts", delay_timestamp(F.col("occurred_ts"), seed, key, lo_minutes, hi_minutes))
    rows = rows.where(F.col("report_ts") > F.timestamp_seconds(F.lit(int(start.replace(tzinfo=dt.timezone.utc).timestamp()))))
    rows = rows.withColumn("shard_id", F.pmod(seeded_unit_hash(seed, "shard", *key), F.lit(shards)).cast("int"))
    return rows.select("incident_id", "shard_id", "report_ts", encode_incident().alias("value"))


def shard_and_sort(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """Range-partition on (shard_id, report_ts) and sort within partitions, so each
    shard's rows come out in report-time order, spread over many tasks."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, "shard_id", "report_ts").sortWithinPartitions("shard_id", "report_ts")


def publish_incident_feed(spark: SparkSession, data_dir: str, path: str | None = None, seed: int = 0) -> DataFrame:
    """Write the feed to ``path``, one folder per shard with its messages in order of report time, and return what was written."""
    path = path or f"{run_folder(spark, 'incident_feed')}/messages"
    feed = build_incident_feed(spark, data_dir, seed)
    shard_and_sort(feed).write.partitionBy("shard_id").parquet(path)
    return spark.read.schema(feed.schema).parquet(path).select(*feed.columns)


def write_incident_feed(spark: SparkSession, data_dir: str, path: str, seed: int = 0, **kwargs) -> None:
    """Write the feed as text, one JSON message per line, one folder per shard."""
    write_events(shard_and_sort(build_incident_feed(spark, data_dir, seed, **kwargs)), path,
                 format="text", partition_by="shard_id", mode="overwrite")

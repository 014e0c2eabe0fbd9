"""Batch jobs over the decoded message log: redeliveries, lateness, lag and
distinct counts. Each decodes the log in one narrow projection and runs a
single aggregation; none moves a whole group or the whole log into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.operators.scan import running_max_before
from blotter.sources.tables import read_message_log
from blotter.streaming.decode import LOG_ORDER, decode_log, good_events

QUANTILE_ACCURACY = 10_000
WATERMARK_DELAY_S = 2 * 3600


def decoded_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Good events of the message log, with their log position."""
    return good_events(decode_log(read_message_log(spark, data_dir)), keep_log_position=True)


DEDUP_COLUMNS = ["message_id", "arrival_ts", "incident_id", "category", "area", "location", "report_ts", "shard_id"]


def deduplicate_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """One message per set of redelivered copies (identical value bytes): the
    first by arrival time, then partition, then offset."""
    # Copies are told by their bytes, so they go before anything is decoded, and only the bytes and the log position are moved.
    first = read_message_log(spark, data_dir).groupBy("value").agg(F.min(F.struct(*LOG_ORDER, "message_id")).alias("_first"))
    return good_events(decode_log(first.select("value", "_first.*"), DEDUP_COLUMNS)).select(*DEDUP_COLUMNS)


def late_message_report(spark: SparkSession, data_dir: str, delay_s: int = WATERMARK_DELAY_S) -> DataFrame:
    """Messages that arrive more than ``delay_s`` behind the stream's event-time
    progress: in log order, a message is late when its report time is before
    the largest report time of all earlier messages minus the delay -- the rows
    a watermark of that delay would drop."""
    events = decoded_log(spark, data_dir).select(
        "message_id", "incident_id", "shard_id", "report_ts", *LOG_ORDER)
    scanned = running_max_before(events, "report_ts", LOG_ORDER, out="max_before")
    wm = F.timestamp_add("SECOND", F.lit(-int(delay_s)), F.col("max_before"))
    late = scanned.withColumn("watermark_ts", wm).where(F.col("report_ts") < F.col("watermark_ts"))
    return late.select(
        "message_id", "incident_id", "shard_id", "report_ts", "arrival_ts", "watermark_ts",
        (F.unix_micros(F.col("watermark_ts")) - F.unix_micros(F.col("report_ts"))).alias("_us"),
    ).withColumn("behind_seconds", F.floor(F.col("_us") / F.lit(1_000_000)).cast("long")).drop("_us")


def write_late_messages(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the late messages to a side output instead of dropping them silently."""
    late_message_report(spark, data_dir).write.mode("overwrite").parquet(path)


def message_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reporting shard: message count, approximate median and 95th percentile
    of delivery lag (arrival minus report time, seconds) and the exact maximum."""
    lag = (F.unix_micros(F.col("arrival_ts")) - F.unix_micros(F.col("report_ts"))) / F.lit(1e6)
    ev = decoded_log(spark, data_dir).select("shard_id", lag.alias("lag"))
    q = F.percentile_approx("lag", [0.5, 0.95], QUANTILE_ACCURACY)
    return ev.groupBy("shard_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"), F.max("lag").alias("max_lag")).select(
        "shard_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p95"), "max_lag")


def hourly_distinct_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of report time: good messages and distinct incidents among them."""
    ev = decoded_log(spark, data_dir)
    agg = ev.groupBy(F.window("report_ts", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("messages"), F.count_distinct("incident_id").alias("incidents"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "messages", "incidents")


def arrival_time_hourly_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per hour of arrival at the broker, and how many of them were reported
    in an earlier hour."""
    ev = decoded_log(spark, data_dir).withColumn("w", F.window("arrival_ts", "1 hour"))
    agg = ev.groupBy("w").agg(F.count(F.lit(1)).alias("count"),
                              F.count_if(F.col("report_ts") < F.col("w.start")).alias("late"))
    return agg.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "count", "late")

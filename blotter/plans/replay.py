"""The whole live job on stored incidents: they are sent again as messages, and the board runs on them.

A run that stops by itself reads what was sent before it began. A live run starts at once, and the messages arrive in
portions while it works.
"""

from __future__ import annotations

import threading
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.functions.codec import encode_incident
from blotter.functions.text import is_watched
from blotter.operators.places import parse_incident_fields
from blotter.plans.feed import FEED_START, SHARDS, shard_and_sort
from blotter.plans.streams import multi_horizon_report
from blotter.schema import MESSAGE_LOG_SCHEMA
from blotter.sources.tables import read_incidents
from blotter.streaming.runner import Run, exists

DELAY_MINUTES = 30


def incident_messages(incidents: DataFrame) -> DataFrame:
    """One message for each watched incident with a time, in the columns of the message log.

    The incident number decides the delay of the report, 30 to 89 minutes, and the shard.
    """
    rows = parse_incident_fields(incidents, keep_all=True).where(is_watched("category") & F.col("occurred_ts").isNotNull())
    delay = DELAY_MINUTES + F.pmod(F.col("incident_id"), F.lit(60))
    timed = rows.withColumns({"report_ts": F.timestamp_add("MINUTE", delay.cast("int"), F.col("occurred_ts")),
                              "shard_id": F.pmod(F.col("incident_id"), F.lit(SHARDS)).cast("int")})
    sent = timed.where(F.unix_micros("report_ts") > (F.unix_date(F.lit(FEED_START.date())).cast("long") * 86_400_000_000))
    return shard_and_sort(sent.select("shard_id", "report_ts", encode_incident().cast("binary").alias("value"))).select(
        F.monotonically_increasing_id().alias("message_id"), F.lit("incident-replay").alias("topic"), F.col("shard_id").alias("topic_partition"),
        F.monotonically_increasing_id().alias("log_offset"), F.col("report_ts").alias("arrival_ts"), F.lit(None).cast("binary").alias("msg_key"), "value")


def send_in_portions(messages: DataFrame, log: str, portions: int) -> None:
    """Append ``messages`` to the folder ``log`` by report time, an equal share of the time span at once, each shard in order."""
    span = messages.agg(F.min(F.unix_seconds("arrival_ts")), F.max(F.unix_seconds("arrival_ts"))).first()
    if span[0] is None:
        return
    step = (span[1] - span[0]) // portions + 1
    for start in range(span[0], span[1] + 1, step):
        messages.where(F.unix_seconds("arrival_ts").between(start, start + step - 1)).write.mode("append").parquet(log)


def simulated_live_board(spark: SparkSession, data_dir: str, run: Run = Run(), portions: int = 10) -> DataFrame:
    """The 1, 6 and 12 hour board over the incident table, sent again as a feed.

    The messages lie in ``log`` below the folder of the run, or where ``run.log`` says. A run that resumes sends nothing again.
    """
    out = run.folder(spark, "simulated_live_board")
    log = run.log or f"{out}/log"
    run = replace(run, out=out, log=log)
    if exists(spark, f"{log}/_SUCCESS"):
        return multi_horizon_report(spark, data_dir, run)
    messages = incident_messages(read_incidents(spark, data_dir))
    spark.createDataFrame([], MESSAGE_LOG_SCHEMA).write.mode("append").parquet(log)
    if not run.every:
        send_in_portions(messages, log, 1)
        return multi_horizon_report(spark, data_dir, run)
    sender = threading.Thread(target=send_in_portions, args=(messages, log, portions), daemon=True)
    sender.start()
    board = multi_horizon_report(spark, data_dir, run)
    sender.join()
    return board

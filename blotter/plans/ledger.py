"""Counting a feed that never ends: hours are published once, and what comes later is booked as corrections.

An hour closes when an event has been read that was reported two hours after its end. Until then its counts are kept in a
small table of open hours, which every batch reads from the batch before it and writes anew. So the state does not grow
with the feed, and a batch that runs again after a failure gives the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.plans.streams import HOUR, messages
from blotter.streaming.decode import decode_log, good_events
from blotter.streaming.runner import Run, compact, last_complete, read_appended, read_batch, remove_own, write_batch

BOOKED = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("category", T.StringType()), T.StructField("count", T.LongType())])
#: Open hours. ``newest`` is the latest report time that was read; a row without an hour keeps it when no hour is open.
OPEN = T.StructType([*BOOKED.fields, T.StructField("newest", T.TimestampType())])


def _open_hours(spark: SparkSession, out: str, before: int | None = None) -> DataFrame:
    last = last_complete(spark, f"{out}/open", "batch_id", before)
    return spark.createDataFrame([], OPEN) if last is None else read_batch(spark, f"{out}/open", OPEN, last)


def run_ledger(spark: SparkSession, data_dir: str, run: Run = Run(), delay_hours: int = 2) -> str:
    """Write ``published`` hours, once each, and ``corrections`` to the folder that is returned."""
    out, made = run.folder(spark, "hourly_ledger"), []
    events = good_events(decode_log(messages(spark, data_dir, run), ["category", "report_ts"]))
    closed = lambda newest: F.coalesce(F.timestamp_add("HOUR", F.lit(1 + delay_hours), F.col("window_start")) <= newest, F.lit(False))

    def each(batch: DataFrame, batch_id: int) -> None:
        known = _open_hours(spark, out, batch_id)
        counts = batch.groupBy(F.window("report_ts", HOUR)["start"].alias("window_start"), "category").agg(
            F.count("*").alias("count"), F.max("report_ts").alias("newest")).persist()
        try:
            before = known.agg(F.max("newest").alias("newest"))
            after = known.select("newest").union(counts.select("newest")).agg(F.max("newest").alias("newest"))
            late = closed(before.scalar())
            write_batch(counts.where(late).select(*BOOKED.names), f"{out}/corrections", batch_id)
            hours = known.where("window_start is not null").unionByName(counts.where(~late)).groupBy("window_start", "category").agg(
                F.sum("count").alias("count")).withColumn("newest", after.scalar())
            write_batch(hours.where(closed(F.col("newest"))).select(*BOOKED.names), f"{out}/published", batch_id)
            mark = after.select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in BOOKED.fields), "newest")
            write_batch(hours.where(~closed(F.col("newest"))).unionByName(mark), f"{out}/open", batch_id)
        finally:
            counts.unpersist()
        for sink in ("published", "corrections"):
            compact(spark, f"{out}/{sink}", BOOKED, batch_id, lambda rows: rows)
        made.append(batch_id)
        if len(made) > 2:  # the batch before this one may still be needed
            remove_own(spark, f"{out}/open/batch_id={made.pop(0)}")

    run.start(events.writeStream.foreachBatch(each), out)
    return out


def hourly_ledger_with_corrections(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Per hour and category: events counted when the hour was published, later ones, and both together.

    Hours that are still open when the run ends are shown as published so far. A later run goes on with them.
    """
    out = run_ledger(spark, data_dir, run)
    booked = lambda rows, column: rows.select("window_start", "category", *(
        (F.col("count") if c == column else F.lit(0).cast("long")).alias(c) for c in ("published", "corrections")))
    rows = booked(read_appended(spark, f"{out}/published", BOOKED), "published").unionByName(
        booked(_open_hours(spark, out).where("window_start is not null"), "published")).unionByName(
        booked(read_appended(spark, f"{out}/corrections", BOOKED), "corrections"))
    return rows.groupBy("window_start", "category").agg(F.sum("published").alias("published"), F.sum("corrections").alias("corrections")).select(
        "window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"), "category",
        "published", "corrections", (F.col("published") + F.col("corrections")).alias("total"))

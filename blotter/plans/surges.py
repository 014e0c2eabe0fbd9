"""The alarm for the whole city: areas that have far more incidents in an hour than is usual there at that hour of the day.

A streaming query drops redelivered messages and counts each hour and area. A late event changes what was usual for a week
of later hours, so each batch judges these hours again and writes only what changes: an alert that is raised, or one that is
withdrawn. A batch that runs again after a failure sees the alerts of the batches before it, and replaces what it had written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.plans.message_sql import DECODED_CTE
from blotter.plans.streams import HOUR, messages
from blotter.streaming.decode import decode_log
from blotter.streaming.runner import Run, compact, latest, read_appended, read_latest, read_sink, write_batch

#: The days before an hour whose counts say what is usual.
DAYS = 7
KEYS = ["window_start", "area"]
COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("area", T.StringType()), T.StructField("count", T.LongType())])
#: ``alert`` is true where an alert is raised and false where it is withdrawn.
CHANGE_SCHEMA = T.StructType([*COUNT_SCHEMA.fields, T.StructField("usual", T.DoubleType()), T.StructField("alert", T.BooleanType())])


def _days_later(first: int) -> F.Column:
    """The same hour of the day, from ``first`` to :data:`DAYS` days later."""
    return F.transform(F.sequence(F.lit(first), F.lit(DAYS)), lambda d: F.timestamp_add("HOUR", 24 * d, F.col("window_start")))


def judge_hours(counts: DataFrame, hours: DataFrame | None = None) -> DataFrame:
    """``counts`` with ``usual``, the mean count of the area at the same hour of the seven days before, and ``alert``.

    An hour without events counts 0. ``usual`` is null while the counts don't reach back so far. Only ``hours``
    (``window_start``) are judged, or all. Each count is added to the hours that it matters to, so nothing is joined by area.
    """
    first = counts.select(F.min("window_start")).scalar()
    day = F.posexplode(_days_later(0)).alias("day", "window_start")
    spread = counts.select("area", "count", day)
    if hours is not None:
        spread = spread.join(hours, "window_start", "left_semi")
    sums = spread.groupBy(*KEYS).agg(F.sum(F.when(F.col("day") == 0, F.col("count"))).alias("count"),
                                     F.sum(F.when(F.col("day") > 0, F.col("count")).otherwise(0)).alias("before"))
    known = F.timestamp_add("HOUR", F.lit(-24 * DAYS), F.col("window_start")) >= first
    usual = sums.where(F.col("count").isNotNull()).select(*KEYS, "count", F.when(known, F.col("before") / DAYS).alias("usual"))
    above = F.col("count") > F.col("usual") + 3 * F.sqrt(F.greatest("usual", F.lit(1.0)))
    return usual.withColumn("alert", F.coalesce(above, F.lit(False)))


def _to_judge(changed: DataFrame, before: DataFrame, now: DataFrame) -> DataFrame:
    """The hours whose verdict the ``changed`` counts can alter.

    An event older than all others moves the beginning of the feed, so hours a week after it can now be judged.
    """
    start = lambda counts, days: F.timestamp_add("HOUR", F.lit(24 * days), counts.select(F.min("window_start")).scalar())
    reached = now.where((F.col("window_start") >= start(now, DAYS)) & (F.col("window_start") < start(before, DAYS)))
    return changed.select(F.explode(_days_later(0)).alias("window_start")).union(reached.select("window_start")).distinct()


def run_area_surge_alerts(spark: SparkSession, data_dir: str, run: Run = Run()) -> str:
    """Count and raise alerts; ``counts`` and ``alerts`` lie below the folder that is returned.

    The state of the stream holds a digest of each message, as a copy may come at any time.
    """
    out = run.folder(spark, "area_surge_alerts")
    log = decode_log(messages(spark, data_dir, run), ["area", "report_ts"]).where("reason is null")
    events = log.select("report_ts", "area", F.unhex(F.sha2("value", 256)).alias("digest")).dropDuplicates(["digest"])
    hourly = events.groupBy(F.window("report_ts", HOUR)["start"].alias("window_start"), "area").agg(F.count("*").alias("count"))

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*COUNT_SCHEMA.names), f"{out}/counts", batch_id)
        before, now = (latest(read_sink(spark, f"{out}/counts", COUNT_SCHEMA, n), KEYS) for n in (batch_id, batch_id + 1))
        changed = now.where(F.col("batch_id") == batch_id)
        judged = judge_hours(now, _to_judge(changed, before, now))
        raised = latest(read_sink(spark, f"{out}/alerts", CHANGE_SCHEMA, batch_id), KEYS).where("alert")
        both = judged.withColumn("was", F.lit(False)).unionByName(raised.select(*KEYS, F.lit(True).alias("was")), allowMissingColumns=True)
        verdicts = both.groupBy(*KEYS).agg(F.max("count").alias("count"), F.max("usual").alias("usual"), F.max("alert").alias("alert"), F.max("was").alias("was"))
        write_batch(verdicts.where("alert != was").select(*CHANGE_SCHEMA.names), f"{out}/alerts", batch_id)
        compact(spark, f"{out}/counts", COUNT_SCHEMA, batch_id, lambda rows: latest(rows, KEYS))
        compact(spark, f"{out}/alerts", CHANGE_SCHEMA, batch_id, lambda rows: rows)

    run.start(hourly.writeStream.outputMode("update").foreachBatch(each), out)
    return out


def alert_changes(spark: SparkSession, out: str) -> DataFrame:
    """Every alert that was raised or withdrawn, from the folder of :func:`run_area_surge_alerts`."""
    return read_appended(spark, f"{out}/alerts", CHANGE_SCHEMA)


def area_surge_alerts(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Incidents per hour and area, what is usual there at that hour, and whether they are far above it.

    Redelivered messages count once, late ones count. An alert needs more than the usual count plus three times its root.
    """
    counts = read_latest(spark, f"{run_area_surge_alerts(spark, data_dir, run)}/counts", COUNT_SCHEMA, KEYS)
    return judge_hours(counts).select("window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"),
                                      "area", "count", "usual", "alert")


AREA_SURGE_ALERTS_SQL = f"""WITH {DECODED_CTE},
c AS (SELECT date_trunc('hour', report_ts) AS pane, area, count(DISTINCT value) AS n FROM good GROUP BY ALL),
u AS (SELECT c.pane, c.area, c.n,
             CASE WHEN c.pane - INTERVAL 168 HOUR >= (SELECT min(pane) FROM c)
                  THEN coalesce(sum(p.n), 0)::DOUBLE / 7 END AS usual
      FROM c LEFT JOIN c p ON p.area IS NOT DISTINCT FROM c.area AND p.pane >= c.pane - INTERVAL 168 HOUR
                          AND p.pane < c.pane AND hour(p.pane) = hour(c.pane)
      GROUP BY c.pane, c.area, c.n)
SELECT pane AS window_start, pane + INTERVAL 1 HOUR AS window_end, area, n AS count, usual,
       coalesce(n > usual + 3 * sqrt(greatest(usual, 1)), false) AS alert FROM u"""

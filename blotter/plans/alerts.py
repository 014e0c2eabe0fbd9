"""The alarm: hours in which many incidents are reported near a place of interest.

One streaming query counts the events near each place in every hour. Its state holds, for each hour and place, that
count and the earliest ``threshold`` arrival times, so it stays small however many events an hour has. An alert is
written in the batch in which the count reaches the threshold, once for each hour and place: a batch that is run
again after a failure starts from the state it had before and replaces what it had written.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from blotter.functions.geo import split_point
from blotter.operators.places import DEFAULT_RADIUS, with_near_places
from blotter.plans.message_sql import NEAR_CTE
from blotter.plans.streams import HOUR, messages
from blotter.sources.tables import read_places
from blotter.streaming.decode import decode_log, good_events
from blotter.streaming.runner import Run, compact, latest, read_appended, read_latest, write_batch

#: Every event says that its hour exists. Such rows are spread over so many groups an hour.
MARKS = 4
COUNT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("place_id", T.LongType()),
    T.StructField("near", T.LongType()), T.StructField("crossed_at", T.TimestampType()),
])
ALERT_SCHEMA = COUNT_SCHEMA


def count_until(threshold: int):
    """Keeps the count of a group and its earliest arrivals, and gives both after each batch.

    ``crossed`` is true in the batch in which the count reaches ``threshold``.
    """
    def update(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        hour, place, mark = key
        before, earliest = state.get if state.exists else (0, [])
        if mark >= 0:
            for _ in batches:
                pass
            if not before:
                state.update((1, []))
                yield pd.DataFrame({"hour": [hour], "place_id": [None], "near": [0], "arrival": [None], "crossed": [False]})
            return
        near = before
        for rows in batches:
            near += len(rows)
            earliest = sorted([*earliest, *rows["arrival"].nsmallest(threshold).tolist()])[:threshold]
        state.update((near, earliest))
        reached = earliest[-1] if near >= threshold else None
        yield pd.DataFrame({"hour": [hour], "place_id": [place], "near": [near], "arrival": [reached], "crossed": [before < threshold <= near]})

    return update


def run_near_place_alerts(spark: SparkSession, data_dir: str, run: Run = Run(), threshold: int = 3, radius: float = DEFAULT_RADIUS) -> str:
    """Count and raise alerts; ``counts`` and ``alerts`` lie below the folder that is returned."""
    if threshold < 1:
        raise ValueError("threshold must be a positive whole number")
    out = run.folder(spark, "near_place_alerts")
    events = good_events(decode_log(messages(spark, data_dir, run), ["location", "report_ts"])).select(
        F.unix_seconds(F.window("report_ts", HOUR)["start"]).alias("hour"), F.unix_micros("arrival_ts").alias("arrival"),
        F.inline(F.array(split_point("location"))))
    near = with_near_places(events, read_places(spark, data_dir), radius, inclusive=False, keep_all=True)
    group = lambda place, mark: F.struct(place.cast("long").alias("place_id"), mark.cast("int").alias("mark"))
    groups = F.concat(F.transform("near", lambda p: group(p["place_id"], F.lit(-1))),
                      F.array(group(F.lit(None), F.pmod(F.xxhash64("arrival"), F.lit(MARKS)))))
    rows = near.select("hour", "arrival", F.inline(groups))
    counts = rows.groupBy("hour", "place_id", "mark").applyInPandasWithState(
        count_until(threshold), "hour long, place_id long, near long, arrival long, crossed boolean",
        "near long, earliest array<long>", "update", GroupStateTimeout.NoTimeout)

    def each(batch: DataFrame, batch_id: int) -> None:
        named = batch.select(F.timestamp_seconds("hour").alias("window_start"), "place_id", "near",
                             F.timestamp_micros("arrival").alias("crossed_at"), "crossed").persist()
        try:
            write_batch(named.where("crossed").select(*ALERT_SCHEMA.names), f"{out}/alerts", batch_id)
            write_batch(named.select(*COUNT_SCHEMA.names), f"{out}/counts", batch_id)
        finally:
            named.unpersist()
        compact(spark, f"{out}/counts", COUNT_SCHEMA, batch_id, lambda rows: latest(rows, ["window_start", "place_id"]))

    run.start(counts.writeStream.outputMode("update").foreachBatch(each), out)
    return out


def raised_alerts(spark: SparkSession, out: str) -> DataFrame:
    """Every alert as it was raised, once for each hour and place, from the folder of :func:`run_near_place_alerts`."""
    return read_appended(spark, f"{out}/alerts", ALERT_SCHEMA)


def near_place_alerts(spark: SparkSession, data_dir: str, run: Run = Run(), threshold: int = 3) -> DataFrame:
    """Events per hour near each place, and whether and when they reached ``threshold``.

    ``crossed_at`` is the arrival of the event that reached it, in order of arrival. Late events count. Each place has a
    row for every hour with an event anywhere.
    """
    latest = read_latest(spark, f"{run_near_place_alerts(spark, data_dir, run, threshold)}/counts", COUNT_SCHEMA, ["window_start", "place_id"])
    ids = read_places(spark, data_dir).select(F.collect_set("place_id")).scalar()
    hours = latest.where("place_id is null").select("window_start", F.explode(ids).alias("place_id"))
    return hours.join(latest, ["window_start", "place_id"], "left").select(
        "window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"), "place_id",
        F.coalesce("near", F.lit(0).cast("long")).alias("near"), F.col("crossed_at").isNotNull().alias("alert"), "crossed_at")


NEAR_PLACE_ALERTS_SQL = f"""WITH {NEAR_CTE},
e AS (SELECT pane, p.place_id, arrival_ts,
             coalesce(sqrt((ev.plat - p.lat) * (ev.plat - p.lat) + (ev.plon - p.lon) * (ev.plon - p.lon)) < 0.02, false) AS is_near
      FROM ev, places p),
c AS (SELECT pane, place_id, list_sort(list(arrival_ts) FILTER (WHERE is_near)) AS arrivals FROM e GROUP BY ALL)
SELECT pane AS window_start, pane + INTERVAL 1 HOUR AS window_end, place_id, coalesce(len(arrivals), 0) AS near,
       coalesce(len(arrivals), 0) >= 3 AS alert, arrivals[3] AS crossed_at FROM c"""

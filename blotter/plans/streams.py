"""Streaming jobs over the incident message log.

Every job reads the log with Structured Streaming, keeps its state in a
checkpoint and writes restart-safe outputs (see ``blotter.streaming.runner``).
A job function runs the stream and returns the job's current output. Its
``run`` says where the state is kept, which log is read, and whether the job
stops once it has handled everything or runs live:

    hourly_incident_count(spark, data_dir, Run(out="/jobs/hourly"))   # call again to resume
    hourly_incident_count(spark, data_dir, Run(out="/jobs/hourly", every="10 seconds"))
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.functions.codec import format_metric
from blotter.operators.ranking import measure_order, rank_rows
from blotter.schema import EVENT_COLUMNS
from blotter.sources.messages import read_event_stream
from blotter.sources.tables import read_places, table_path
from blotter.streaming.decode import category_keys, decode_log, good_events, rejected_messages, with_report_date
from blotter.streaming.runner import (
    Run,
    compact,
    last_complete,
    latest_groups,
    newest_batch,
    read_appended,
    read_batch,
    read_last_batch,
    read_latest_groups,
    read_sink,
    remove_own,
    versioned_sink,
    write_batch,
)
from blotter.streaming.windows import (
    METRIC_FIELDS,
    PANE_KEYS,
    PANE_SCHEMA,
    multi_horizon,
    pane_counts,
    ranked,
    sliding,
)

EVENT_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("incident_id", T.LongType()), T.StructField("date_occurred", T.StringType()),
    T.StructField("time_occurred", T.IntegerType()), T.StructField("area_id", T.IntegerType()),
    T.StructField("area", T.StringType()), T.StructField("category_code", T.IntegerType()),
    T.StructField("category", T.StringType()), T.StructField("victim_age", T.IntegerType()),
    T.StructField("victim_sex", T.StringType()), T.StructField("location", T.StringType()),
    T.StructField("report_ts", T.TimestampType()), T.StructField("shard_id", T.IntegerType()),
])
QUARANTINE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()), T.StructField("topic_partition", T.IntegerType()),
    T.StructField("log_offset", T.LongType()), T.StructField("arrival_ts", T.TimestampType()),
    T.StructField("reason", T.StringType()), T.StructField("value", T.BinaryType()),
])
HOUR = "1 hour"
WATCHED_PLACE_ID = 1


def messages(spark: SparkSession, data_dir: str, run: Run) -> DataFrame:
    """The log that ``run`` names, as a stream."""
    return read_event_stream(spark, run.log or table_path(data_dir, "incident_messages"), **run.source)


# --- decoding ----------------------------------------------------------------------------------

def run_decode(spark: SparkSession, data_dir: str, run: Run = Run()) -> str:
    """Decode the log as a stream: good events to ``events``, rejected messages
    with their reason to ``quarantine``, both below the folder that is returned."""
    out = run.folder(spark, "decode")

    def each(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(good_events(batch), f"{out}/events", batch_id)
            write_batch(rejected_messages(batch), f"{out}/quarantine", batch_id)
        finally:
            batch.unpersist()
        compact(spark, f"{out}/quarantine", QUARANTINE_SCHEMA, batch_id, lambda rows: rows)

    # Both outputs come from one stored batch. Only rejected messages need their bytes there, which are most of a message.
    bytes_of_rejected = F.when(F.col("reason").isNotNull(), F.col("value"))
    decoded = decode_log(messages(spark, data_dir, run)).withColumn("value", bytes_of_rejected)
    run.start(decoded.writeStream.foreachBatch(each), out)
    return out


def decoded_events(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/events", EVENT_SCHEMA)


def quarantined(spark: SparkSession, out: str) -> DataFrame:
    return read_appended(spark, f"{out}/quarantine", QUARANTINE_SCHEMA)


def decode_incident_messages(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Read the message log as a stream and decode each good message into a typed
    incident event; bad messages go to the quarantine output instead."""
    return decoded_events(spark, run_decode(spark, data_dir, run)).select(*EVENT_COLUMNS)


def message_quarantine(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Messages that cannot be decoded, with the first reason, set aside by the
    decoding stream so that it keeps running."""
    return quarantined(spark, run_decode(spark, data_dir, run))


# --- hourly panes ------------------------------------------------------------------------------

def _watched(spark: SparkSession, data_dir: str) -> tuple[float, float] | None:
    """The point that near counts refer to; one row is read."""
    row = read_places(spark, data_dir).where(F.col("place_id") == WATCHED_PLACE_ID).select("lat", "lon").first()
    return row and (row["lat"], row["lon"])


def run_panes(spark: SparkSession, data_dir: str, metrics: Sequence[str], run: Run = Run(),
              after: Callable[[str, DataFrame, int], None] | None = None) -> str:
    """Decode the fields that ``metrics`` need, and write what each batch adds to the hourly
    panes to ``panes`` below the folder that is returned; then ``after`` gets the folder,
    those panes and the batch's number. The counts add up when they are read, so the stream
    keeps no state however long it runs, and events count however late they arrive."""
    out = run.folder(spark, "panes")
    columns = ["report_ts", *{METRIC_FIELDS[m] for m in metrics if m in METRIC_FIELDS}]
    events = good_events(decode_log(messages(spark, data_dir, run), columns))
    watched = _watched(spark, data_dir) if "near" in metrics else None
    places = read_places(spark, data_dir) if "near_place" in metrics else None

    def each(batch: DataFrame, batch_id: int) -> None:
        write_batch(pane_counts(batch, metrics, watched, places, size=HOUR), f"{out}/panes", batch_id)
        compact(spark, f"{out}/panes", PANE_SCHEMA, batch_id, added_up)
        if after:
            after(out, read_batch(spark, f"{out}/panes", PANE_SCHEMA, batch_id), batch_id)

    run.start(events.writeStream.foreachBatch(each), out)
    return out


def added_up(panes: DataFrame) -> DataFrame:
    """What the batches have added to each pane, as one row."""
    return panes.groupBy(*PANE_KEYS).agg(F.sum("value").alias("value"), F.max("batch_id").alias("batch_id"))


def panes_table(spark: SparkSession, out: str) -> DataFrame:
    """The current pane counts of every (pane, metric, key)."""
    return added_up(read_sink(spark, f"{out}/panes", PANE_SCHEMA)).drop("batch_id")


def feed_panes(spark: SparkSession, data_dir: str, metrics: Sequence[str], run: Run = Run()) -> DataFrame:
    return panes_table(spark, run_panes(spark, data_dir, metrics, run))


def _hourly(panes: DataFrame, metric: str) -> DataFrame:
    return panes.where(F.col("metric") == metric).select(
        F.col("pane_start").alias("window_start"),
        F.timestamp_add("HOUR", F.lit(1), F.col("pane_start")).alias("window_end"), "key", "value")


def hourly_incident_count(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Events per hour of report time, however late they arrive."""
    return _hourly(feed_panes(spark, data_dir, ["total"], run), "total").select(
        "window_start", "window_end", F.col("value").alias("count"))


def hourly_near_count(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Events per hour strictly within 0.02 degrees of the watched place; 0 when none."""
    return _hourly(feed_panes(spark, data_dir, ["near"], run), "near").select(
        "window_start", "window_end", F.col("value").alias("near"))


def hourly_near_count_by_place(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Per hour and place, events strictly within 0.02 degrees of it; 0 when none."""
    panes = feed_panes(spark, data_dir, ["total", "near_place"], run)
    ids = read_places(spark, data_dir).select(F.collect_list("place_id")).scalar()
    windows = _hourly(panes, "total").select("window_start", F.explode(ids).alias("place_id"))
    near = _hourly(panes, "near_place").select("window_start", F.col("key").cast("long").alias("place_id"), F.col("value").alias("near"))
    return windows.join(near, ["window_start", "place_id"], "left").select(
        "window_start", "place_id", F.coalesce("near", F.lit(0).cast("long")).alias("near"))


def hourly_category_counts(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Per hour and category, the event count: the panes of every category statistic."""
    return _hourly(feed_panes(spark, data_dir, ["category"], run), "category").select(
        "window_start", "window_end", F.col("key").alias("category"), F.col("value").alias("count"))


def _hourly_top(spark: SparkSession, data_dir: str, run: Run, metric: str, k: int) -> DataFrame:
    view = _hourly(feed_panes(spark, data_dir, [metric], run), metric)
    return ranked(view, ["window_start"], k).select(
        "window_start", "window_end", F.col("rank").cast("int"), F.col("key").alias(metric),
        F.col("value").alias("count"))


def hourly_top_categories(spark: SparkSession, data_dir: str, run: Run = Run(), k: int = 5) -> DataFrame:
    """The ``k`` most frequent categories in each hour of report time."""
    return _hourly_top(spark, data_dir, run, "category", k)


def hourly_top_areas(spark: SparkSession, data_dir: str, run: Run = Run(), k: int = 5) -> DataFrame:
    """The ``k`` most frequent areas in each hour of report time."""
    return _hourly_top(spark, data_dir, run, "area", k)


def shard_hourly_counts(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Messages per reporting shard and hour of report time (feed balance)."""
    return _hourly(feed_panes(spark, data_dir, ["shard"], run), "shard").select(
        "window_start", "window_end", F.col("key").cast("int").alias("shard_id"), F.col("value").alias("count"))


def _sliding_sizes(panes: DataFrame, metric: str, sizes) -> DataFrame:
    out = None
    for h in sizes:
        v = sliding(panes.where(F.col("metric") == metric), h).withColumn("size_hours", F.lit(int(h)))
        out = v if out is None else out.unionByName(v)
    return out


def sliding_incident_count(spark: SparkSession, data_dir: str, run: Run = Run(), sizes=(6, 12)) -> DataFrame:
    """Events in the last 6 and 12 hours, every hour."""
    v = _sliding_sizes(feed_panes(spark, data_dir, ["total"], run), "total", sizes)
    return v.select("size_hours", "window_end", F.col("value").alias("count"))


def sliding_near_count(spark: SparkSession, data_dir: str, run: Run = Run(), sizes=(6, 12)) -> DataFrame:
    """Events near the watched place in the last 6 and 12 hours, every hour."""
    v = _sliding_sizes(feed_panes(spark, data_dir, ["near"], run), "near", sizes)
    return v.select("size_hours", "window_end", F.col("value").alias("near"))


def _sliding_top(spark: SparkSession, data_dir: str, run: Run, metric: str, sizes, k: int) -> DataFrame:
    v = _sliding_sizes(feed_panes(spark, data_dir, [metric], run), metric, sizes)
    return ranked(v, ["size_hours", "window_end"], k).select(
        "size_hours", "window_end", F.col("rank").cast("int"), F.col("key").alias(metric),
        F.col("value").alias("count"))


def sliding_top_categories(spark: SparkSession, data_dir: str, run: Run = Run(), sizes=(6, 12), k: int = 5) -> DataFrame:
    """Top ``k`` categories by window count over the last 6 and 12 hours, every hour."""
    return _sliding_top(spark, data_dir, run, "category", sizes, k)


def sliding_top_areas(spark: SparkSession, data_dir: str, run: Run = Run(), sizes=(6, 12), k: int = 5) -> DataFrame:
    """Top ``k`` areas by window count over the last 6 and 12 hours, every hour."""
    return _sliding_top(spark, data_dir, run, "area", sizes, k)


def sliding_category_counts(spark: SparkSession, data_dir: str, run: Run = Run(), size: int = 5) -> DataFrame:
    """Every category's count over five-hour windows sliding by one hour, unranked."""
    v = sliding(feed_panes(spark, data_dir, ["category"], run), size)
    return v.select("window_end", F.col("key").alias("category"), F.col("value").alias("count"))


REPORT_METRICS = ["total", "near", "category", "area"]


BOARD_SCHEMA = T.StructType([
    T.StructField("horizon_hours", T.IntegerType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("metric", T.StringType()), T.StructField("rank", T.IntegerType()),
    T.StructField("key", T.StringType()), T.StructField("value", T.LongType()),
])


def run_board(spark: SparkSession, data_dir: str, run: Run = Run(), horizons=(1, 6, 12), k: int = 5,
              show: Callable[[DataFrame], None] | None = None) -> DataFrame:
    """Write the rows of every window that a batch has changed to ``board``, so that a
    window is there at once and is written anew when late events change it. ``show``
    gets the rows of those windows that are over. Returns the current board."""
    def write(out: str, changed: DataFrame, batch_id: int) -> None:
        starts = changed.select("pane_start").distinct()
        ends = None
        for h in horizons:
            part = starts.select(F.lit(h).alias("horizon_hours"), F.explode(F.transform(
                F.sequence(F.lit(1), F.lit(h)), lambda i: F.timestamp_add("HOUR", i, F.col("pane_start")))).alias("window_end"))
            ends = part if ends is None else ends.unionByName(part)
        panes, widest = panes_table(spark, out), max(horizons) - 1
        around = starts.select(F.explode(F.transform(
            F.sequence(F.lit(-widest), F.lit(widest)), lambda i: F.timestamp_add("HOUR", i, F.col("pane_start")))).alias("pane_start")).distinct()
        board = multi_horizon(panes.join(around, "pane_start", "left_semi"), horizons, k)
        board = board.join(ends.distinct(), ["horizon_hours", "window_end"], "left_semi")
        write_batch(board.select(*BOARD_SCHEMA.names), f"{out}/board", batch_id)
        compact(spark, f"{out}/board", BOARD_SCHEMA, batch_id, lambda rows: latest_groups(rows, ["horizon_hours", "window_end"]))
        if show:
            newest = panes.select(F.max("pane_start")).scalar()
            show(read_batch(spark, f"{out}/board", BOARD_SCHEMA, batch_id).where(F.col("window_end") <= newest))

    out = run_panes(spark, data_dir, REPORT_METRICS, run, after=write)
    return read_latest_groups(spark, f"{out}/board", BOARD_SCHEMA, ["horizon_hours", "window_end"])


def multi_horizon_report(spark: SparkSession, data_dir: str, run: Run = Run(), horizons=(1, 6, 12), k: int = 5) -> DataFrame:
    """The alarm board: total, near, top categories and top areas over the last 1,
    6 and 12 hours, all from one streaming query."""
    return run_board(spark, data_dir, run, horizons, k)


TOTAL_LABEL = "Number of crimes in the most recent batch"
NEAR_LABEL = "Number of crimes near place 1"


def _report_lines(board: DataFrame) -> DataFrame:
    label = (F.when(F.col("metric") == "total", F.lit(TOTAL_LABEL))
             .when(F.col("metric") == "near", F.lit(NEAR_LABEL))
             .otherwise(F.col("key")))
    return board.select("window_end", "metric", "rank", label.alias("label"), "value").withColumn(
        "line", format_metric(F.col("label"), F.col("value")))


def per_tick_report(spark: SparkSession, data_dir: str, run: Run = Run(), k: int = 5) -> DataFrame:
    """Per hourly window: the total, the near count, the top categories and areas,
    each with a printable ``label: value`` line. A live run prints the lines of
    each hour once it is over, and again when late events change them."""
    def show(board: DataFrame) -> None:
        order = [F.col("window_end"), F.col("metric").isin("category", "area"), F.desc("metric"), F.col("rank")]
        for row in _report_lines(board).orderBy(*order).toLocalIterator():
            print(f"{row['window_end']} {row['line']}", flush=True)

    return _report_lines(run_board(spark, data_dir, run, (1,), k, show if run.every else None))


# --- running leaderboard -----------------------------------------------------------------------

LEADERBOARD_SCHEMA = T.StructType([
    T.StructField("rank", T.IntegerType()), T.StructField("category", T.StringType()),
    T.StructField("count", T.LongType()),
])


def run_leaderboard(spark: SparkSession, data_dir: str, run: Run = Run(), k: int | None = None) -> str:
    """Running count per category over every message since the start, in complete
    mode: after every trigger the whole ranking (or its top ``k``) is written
    again as that batch's output."""
    out = run.folder(spark, "leaderboard")
    counts = category_keys(messages(spark, data_dir, run)).groupBy("category").count()

    def rank(batch: DataFrame) -> DataFrame:
        r = rank_rows(batch, measure_order("count", ["category"]))
        if k:
            r = r.where(F.col("rank") <= k)
        return r.select(F.col("rank").cast("int"), "category", "count")

    writer = counts.writeStream.outputMode("complete").foreachBatch(
        versioned_sink(f"{out}/ranking", LEADERBOARD_SCHEMA, rank, newest_batch))
    run.start(writer, out)
    return out


def running_category_leaderboard(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """Running count per category since the stream started, re-ranked every batch."""
    out = run_leaderboard(spark, data_dir, run)
    return read_last_batch(spark, f"{out}/ranking", LEADERBOARD_SCHEMA)


def running_top5_categories(spark: SparkSession, data_dir: str, run: Run = Run(), k: int = 5) -> DataFrame:
    """The running leaderboard limited to its ``k`` leading categories."""
    out = run_leaderboard(spark, data_dir, run, k=k)
    return read_last_batch(spark, f"{out}/ranking", LEADERBOARD_SCHEMA)


# --- archive -----------------------------------------------------------------------------------

ARCHIVE_SCHEMA = T.StructType(list(EVENT_SCHEMA.fields) + [
    T.StructField("topic_partition", T.IntegerType()), T.StructField("log_offset", T.LongType()),
    T.StructField("report_date", T.DateType()),
])
ARCHIVE_COLUMNS = EVENT_COLUMNS + ["report_date"]
COMMIT_SCHEMA = T.StructType([T.StructField("report_date", T.DateType()), T.StructField("version", T.LongType())])


def _last_per_incident(events: DataFrame) -> DataFrame:
    order = F.struct("arrival_ts", "topic_partition", "log_offset")
    cols = [c for c in ARCHIVE_SCHEMA.names if c != "incident_id"]
    best = events.groupBy("incident_id").agg(F.max_by(F.struct(*cols), order).alias("_r"))
    return best.select("incident_id", *[F.col(f"_r.{c}").alias(c) for c in cols]).select(*ARCHIVE_SCHEMA.names)


def _dates_at(spark: SparkSession, out: str, before: int | None = None) -> dict:
    """Which version of each report date belongs to the archive, by its newest commit, or the newest ``before`` a batch."""
    commit = last_complete(spark, f"{out}/commits", "batch", before)
    return {} if commit is None else {r["report_date"]: r["version"] for r in spark.read.schema(COMMIT_SCHEMA).parquet(f"{out}/commits/batch={commit}").collect()}


def _archived(spark: SparkSession, out: str, dates: dict) -> DataFrame:
    """The rows of the given versions of report dates."""
    paths = [f"{out}/archive/version={version}/report_date={date}" for date, version in dates.items()]
    if not paths:
        return spark.createDataFrame([], ARCHIVE_SCHEMA)
    return spark.read.schema(ARCHIVE_SCHEMA).option("basePath", f"{out}/archive").parquet(*paths).select(*ARCHIVE_SCHEMA.names)


def run_archive(spark: SparkSession, data_dir: str, run: Run = Run()) -> str:
    """Merge decoded events into an archive with one row per incident, partitioned by report date.

    A batch rewrites only the report dates that it touches: those of its events, and those that its incidents had before.
    The new version of these dates is written beside the old one, and a small table of the version of every date, written
    last, makes it valid. So readers see all of a batch or nothing, and a batch that runs again starts from the same archive.
    Versions that were replaced in this run are deleted one batch later, when readers have moved on.
    """
    out = run.folder(spark, "archive")
    events = with_report_date(good_events(decode_log(messages(spark, data_dir, run)), keep_log_position=True))
    made, replaced = set(), []

    def each(batch: DataFrame, batch_id: int) -> None:
        dates, changes = _dates_at(spark, out, batch_id), _last_per_incident(batch).persist()
        try:
            known = _archived(spark, out, dates).join(changes.select("incident_id"), "incident_id", "left_semi")
            touched = {r["report_date"] for r in known.select("report_date").union(changes.select("report_date")).distinct().collect()}
            old = _archived(spark, out, {d: v for d, v in dates.items() if d in touched})
            merged = _last_per_incident(old.unionByName(changes))
            merged.repartition("report_date").write.mode("overwrite").partitionBy("report_date").parquet(f"{out}/archive/version={batch_id}")
        finally:
            changes.unpersist()
        filled = spark.read.schema(ARCHIVE_SCHEMA).parquet(f"{out}/archive/version={batch_id}").select("report_date").distinct().collect()
        now = {d: v for d, v in dates.items() if d not in touched} | {r["report_date"]: batch_id for r in filled}
        spark.createDataFrame(list(now.items()), COMMIT_SCHEMA).coalesce(1).write.mode("overwrite").parquet(f"{out}/commits/batch={batch_id}")
        while replaced:
            remove_own(spark, replaced.pop())
        gone = {(d, dates[d]) for d in touched if d in dates} & made
        replaced.extend(f"{out}/archive/version={v}/report_date={d}" for d, v in gone)
        made.difference_update(gone)
        made.update((r["report_date"], batch_id) for r in filled)

    run.start(events.writeStream.foreachBatch(each), out)
    return out


def archive_table(spark: SparkSession, out: str) -> DataFrame:
    """The current archive: per incident, the values of its last message."""
    return _archived(spark, out, _dates_at(spark, out)).select(*ARCHIVE_COLUMNS)


def archive_incident_stream(spark: SparkSession, data_dir: str, run: Run = Run()) -> DataFrame:
    """One current row per incident, upserted from the decoded stream."""
    return archive_table(spark, run_archive(spark, data_dir, run))


# --- approximate distinct ----------------------------------------------------------------------

DISTINCT_SCHEMA = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("messages", T.LongType()), T.StructField("incidents", T.BinaryType()),
])


def _merged_sketches(rows: DataFrame) -> DataFrame:
    """What the batches have added to each hour, as one row."""
    return rows.groupBy("window_start").agg(F.sum("messages").alias("messages"), F.hll_union_agg("incidents").alias("incidents"), F.max("batch_id").alias("batch_id"))


def hourly_distinct_incidents_approx(spark: SparkSession, data_dir: str, run: Run = Run(), registers_log2: int = 12) -> DataFrame:
    """Per hour of report time: exact message count and a HyperLogLog estimate of distinct incidents.

    Each batch writes a sketch of fixed size for each of its hours. Sketches merge when they are read, so the stream keeps no state.
    With 2^12 registers the standard error is 1.6%.
    """
    out = run.folder(spark, "distinct")
    events = good_events(decode_log(messages(spark, data_dir, run), ["incident_id", "report_ts"]))
    sketches = lambda batch: batch.groupBy(F.window("report_ts", HOUR)["start"].alias("window_start")).agg(
        F.count(F.lit(1)).alias("messages"), F.hll_sketch_agg("incident_id", registers_log2).alias("incidents"))
    run.start(events.writeStream.foreachBatch(versioned_sink(f"{out}/windows", DISTINCT_SCHEMA, sketches, _merged_sketches)), out)
    return _merged_sketches(read_sink(spark, f"{out}/windows", DISTINCT_SCHEMA)).select(
        "window_start", F.timestamp_add("HOUR", F.lit(1), F.col("window_start")).alias("window_end"), "messages",
        F.hll_sketch_estimate("incidents").alias("incidents_approx"))


# --- processing-time ticks ---------------------------------------------------------------------

def processing_time_tick_counts(spark: SparkSession, data_dir: str, run: Run = Run(), tick: str = "1 second", k: int = 5) -> DataFrame:
    """Count, near count and top categories per tick of the engine's own clock:
    each event is stamped with the processing time of its micro-batch, as live
    per-batch jobs count. Batches within one tick add up, and the top ``k`` are
    taken from the tick's sums. Results depend on when messages are processed."""
    out = run.folder(spark, "ticks")
    metrics = ["total", "near", "category"]
    events = good_events(decode_log(messages(spark, data_dir, run), ["location", "category"])).withColumn(
        "processed_ts", F.current_timestamp())
    watched = _watched(spark, data_dir)
    run.start(events.writeStream.foreachBatch(versioned_sink(
        f"{out}/panes", PANE_SCHEMA, lambda batch: pane_counts(batch, metrics, watched, size=tick, ts="processed_ts"), added_up)), out)
    panes = panes_table(spark, out).withColumnRenamed("pane_start", "tick_start")
    top = ranked(panes.where("metric = 'category'"), ["tick_start"], k).withColumn("rank", F.col("rank").cast("int"))
    return panes.where("metric != 'category'").withColumn("rank", F.lit(None).cast("int")).unionByName(top).select(
        "tick_start", "metric", "rank", "key", "value")

"""Running streaming queries with checkpoints and restart-safe sinks.

Sinks written through ``foreachBatch`` are idempotent: batch ``n`` always goes
to its own folder ``<sink>/batch_id=n`` in overwrite mode. When a query is
stopped or its executors are lost mid-batch, Spark re-runs that batch with the
same id and the same input offsets after restart, and the rewrite replaces the
partial output, so no row is lost or written twice.

Readers resolve such a sink into its current rows: ``read_appended`` for
append-only outputs, ``read_latest`` for keyed outputs whose later versions
replace earlier ones, ``read_last_batch`` for outputs re-emitted whole.

A stream that runs for long would leave ever more folders to read. ``compact``
merges them: every so many batches, the rows that still count go to a snapshot,
``<sink>/_snapshots/upto=n``, and readers take the newest snapshot and the
batches after it. Spark writes the file ``_SUCCESS`` last, so a snapshot counts only
once it is whole; until then the batches that it merges are read as before.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter

from blotter.session import run_folder

BATCH_COL = "batch_id"


#: Batches after which the folders of a sink are merged.
BATCHES_PER_SNAPSHOT = 20


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system of ``path``, and the path for it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    files, hadoop_path = _file_system(spark, path)
    return files.exists(hadoop_path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Deletes a folder that the same run has written and replaced."""
    files, hadoop_path = _file_system(spark, path)
    files.delete(hadoop_path, True)


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers n of all folders ``<path>/<name>=<n>``, in order."""
    if not exists(spark, path):
        return []
    files, hadoop_path = _file_system(spark, path)
    found = [status.getPath().getName() for status in files.listStatus(hadoop_path)]
    return sorted(int(x.split("=")[1]) for x in found if x.startswith(f"{name}="))


def last_complete(spark: SparkSession, path: str, name: str, before: int | None = None) -> int | None:
    """The largest n, below ``before`` if given, of a folder ``<path>/<name>=<n>`` that was written to its end."""
    numbers = [n for n in numbered_folders(spark, path, name) if before is None or n < before]
    return next((n for n in reversed(numbers) if exists(spark, f"{path}/{name}={n}/_SUCCESS")), None)


def write_batch(df: DataFrame, sink: str, batch_id: int, partition_by: Sequence[str] = ()) -> None:
    """Write one micro-batch's rows to ``<sink>/batch_id=<n>``, replacing any earlier attempt."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(f"{sink.rstrip('/')}/{BATCH_COL}={int(batch_id)}")


def versioned_sink(sink: str, schema: T.StructType, transform: Callable[[DataFrame], DataFrame],
                   keep: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each batch, after ``transform``, to its own folder; ``keep`` is that of :func:`compact`."""
    def run(batch: DataFrame, batch_id: int) -> None:
        write_batch(transform(batch), sink, batch_id)
        compact(batch.sparkSession, sink, schema, batch_id, keep)
    return run


def _schema_with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType(list(schema.fields) + [T.StructField(BATCH_COL, T.LongType(), True)])


def read_sink(spark: SparkSession, sink: str, schema: T.StructType, before: int | None = None) -> DataFrame:
    """The rows of a versioned sink with their ``batch_id``: the newest snapshot and all later batches, or those ``before`` one."""
    full, sink = _schema_with_batch(schema), sink.rstrip("/")
    upto = last_complete(spark, f"{sink}/_snapshots", "upto", before)
    later = [f"{sink}/{BATCH_COL}={n}" for n in numbered_folders(spark, sink, BATCH_COL) if (upto is None or n > upto) and (before is None or n < before)]
    rows = spark.read.schema(full).option("basePath", sink).parquet(*later) if later else spark.createDataFrame([], full)
    return rows if upto is None else rows.unionByName(spark.read.schema(full).parquet(f"{sink}/_snapshots/upto={upto}"))


def compact(spark: SparkSession, sink: str, schema: T.StructType, batch_id: int, keep: Callable[[DataFrame], DataFrame]) -> None:
    """Merge all batches before ``batch_id`` into a snapshot if enough have come since the last one.

    ``keep`` gives the rows that still count, with their ``batch_id``. The batch at work may run again, so it is left out.
    """
    upto = last_complete(spark, f"{sink}/_snapshots", "upto", batch_id)
    if len([n for n in numbered_folders(spark, sink, BATCH_COL) if (upto is None or n > upto) and n < batch_id]) >= BATCHES_PER_SNAPSHOT:
        keep(read_sink(spark, sink, schema, batch_id)).write.mode("overwrite").parquet(f"{sink}/_snapshots/upto={batch_id - 1}")


def read_batch(spark: SparkSession, sink: str, schema: T.StructType, batch_id: int) -> DataFrame:
    """What one micro-batch has written."""
    return spark.read.schema(schema).parquet(f"{sink.rstrip('/')}/{BATCH_COL}={int(batch_id)}")


def read_appended(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """Every row ever appended to a versioned sink."""
    return read_sink(spark, sink, schema).drop(BATCH_COL)


def latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch."""
    others = [c for c in rows.columns if c not in keys]
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col(BATCH_COL)).alias("_v"))
    return best.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others]).select(*rows.columns)


def latest_groups(rows: DataFrame, group: Sequence[str]) -> DataFrame:
    """Per group, all rows of the latest batch that wrote the group."""
    last = rows.withColumn("_last", F.max(BATCH_COL).over(Window.partitionBy(*group)))
    return last.where(F.col(BATCH_COL) == F.col("_last")).select(*rows.columns)


def newest_batch(rows: DataFrame) -> DataFrame:
    """The rows of the newest batch only."""
    return rows.where(F.col(BATCH_COL) == rows.select(F.max(BATCH_COL)).scalar())


def read_latest(spark: SparkSession, sink: str, schema: T.StructType, keys: Sequence[str]) -> DataFrame:
    """Per key, the row of the latest batch (update-mode outputs: each batch holds
    the new full value of every key it changed)."""
    return latest(read_sink(spark, sink, schema), keys).drop(BATCH_COL)


def read_latest_groups(spark: SparkSession, sink: str, schema: T.StructType, group: Sequence[str]) -> DataFrame:
    """Per group, all rows of the latest batch that wrote the group (outputs whose
    batches re-emit a group's rows together, such as a group's top-k)."""
    return latest_groups(read_sink(spark, sink, schema), group).drop(BATCH_COL)


def read_last_batch(spark: SparkSession, sink: str, schema: T.StructType) -> DataFrame:
    """The rows of the newest batch only (outputs re-emitted whole every trigger)."""
    return newest_batch(read_sink(spark, sink, schema)).drop(BATCH_COL)


@dataclass(frozen=True)
class Run:
    """Where a streaming job keeps its state, what it reads and how long it runs."""

    #: Folder of the checkpoint and the outputs. A later run with the same folder resumes. None: a new folder.
    out: str | None = None
    #: None handles everything that has arrived and stops; "10 seconds" runs live on that cadence.
    every: str | None = None
    #: When a live run ends by itself, in seconds. None: when it is stopped.
    seconds: float | None = None
    #: The message log: a folder of stored log files, or one file. None: the stored table of messages.
    log: str | None = None
    #: Further arguments of ``read_event_stream``, such as ``format="kafka"`` with its options.
    source: dict = field(default_factory=dict)

    def folder(self, spark: SparkSession, job: str) -> str:
        return self.out or run_folder(spark, job)

    def start(self, writer: DataStreamWriter, folder: str) -> None:
        """Run a configured writer with its checkpoint in ``folder``, from where the last run got to."""
        trigger = {"processingTime": self.every} if self.every else {"availableNow": True}
        query = writer.option("checkpointLocation", f"{folder}/_checkpoint").trigger(**trigger).start()
        try:
            query.awaitTermination(self.seconds if self.every else None)
        finally:
            query.stop()

"""Message logs: reading them as streams or tables, and publishing events.

A message log is the envelope a broker delivers: message_id, topic,
topic_partition, log_offset, arrival_ts, msg_key and the raw ``value`` bytes.
Stored logs are Parquet folders (or single files); a Kafka topic gives the
same columns through the Kafka source. The Kafka connector is an optional
package: without it on the classpath only the file forms run.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.schema import MESSAGE_LOG_SCHEMA


def _file_source(spark: SparkSession, path: str, max_files_per_trigger: int | None):
    reader = spark.readStream.schema(MESSAGE_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    local = path.replace("file:", "", 1) if "://" not in path or path.startswith("file:") else None
    if local is not None and os.path.isfile(local):
        # A stream source watches a folder; one stored file is read as the
        # single matching file of its folder.
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


def read_event_stream(spark: SparkSession, path: str | None = None, format: str = "parquet",
                      max_files_per_trigger: int | None = None, **options) -> DataFrame:
    """Subscribe to a message log as a streaming DataFrame with the envelope columns.

    ``format="parquet"`` watches a folder of stored log files (or one file).
    ``format="kafka"`` passes ``options`` (``kafka.bootstrap.servers``,
    ``subscribe``...) to the Kafka source and maps its columns onto the
    envelope; message_id is then derived from (topic, partition, offset).
    """
    if format == "parquet":
        return _file_source(spark, path, max_files_per_trigger)
    if format == "kafka":
        raw = spark.readStream.format("kafka").options(**options).load()
        return raw.select(
            F.xxhash64("topic", "partition", "offset").alias("message_id"),
            "topic",
            F.col("partition").alias("topic_partition"),
            F.col("offset").alias("log_offset"),
            F.col("timestamp").alias("arrival_ts"),
            F.col("key").alias("msg_key"),
            "value",
        )
    reader = spark.readStream.schema(MESSAGE_LOG_SCHEMA).format(format).options(**options)
    return reader.load(path) if path else reader.load()


def write_events(df: DataFrame, path: str | None = None, format: str = "text", partition_by: str | None = None,
                 mode: str = "errorifexists", **options) -> None:
    """Publish one keyless message per row from a string or binary ``value`` column.

    ``format="text"`` writes one JSON text per line (optionally one folder per
    ``partition_by`` value); ``format="kafka"`` sends the rows to a topic.
    Row order within each written file follows the DataFrame's partitions.
    """
    if format == "kafka":
        df.select(F.col("value").cast("binary").alias("value")).write.format("kafka").options(**options).save()
        return
    cols = ["value"] + ([partition_by] if partition_by else [])
    writer = df.select(F.col("value").cast("string").alias("value"), *cols[1:]).write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.format(format).save(path)


def write_console(sdf: DataFrame, mode: str = "update", num_rows: int = 20, truncate: bool = False,
                  checkpoint: str | None = None):
    """Print each trigger's result to the console; returns the running query."""
    w = (sdf.writeStream.outputMode(mode).format("console")
         .option("numRows", num_rows).option("truncate", str(truncate).lower()))
    if checkpoint:
        w = w.option("checkpointLocation", checkpoint)
    return w.start()

"""Readers for the stored tables, each with an explicit schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from blotter.schema import CSV_LINES_SCHEMA, INCIDENT_SCHEMA, MESSAGE_LOG_SCHEMA, PLACES_SCHEMA


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as Parquet in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_incidents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw incident table (13 columns, repeats and dirty values included)."""
    return spark.read.schema(INCIDENT_SCHEMA).parquet(table_path(data_dir, "incident_reports"))


def read_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of interest: place_id, name, lat, lon."""
    return spark.read.schema(PLACES_SCHEMA).parquet(table_path(data_dir, "places"))


def read_message_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message log as a batch table (envelope columns, raw ``value`` bytes)."""
    return spark.read.schema(MESSAGE_LOG_SCHEMA).parquet(table_path(data_dir, "incident_messages"))


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw lines of incident CSV files: line_id, file_name, line_no, line."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(table_path(data_dir, "incident_csv_lines"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of text files as ``file_name`` (the whole path), ``line_no`` from 1, and ``line``.

    Spark reads large files in splits. The lines of each split are counted first; those of the splits before it in
    the same file tell the number of its first line, so no line is moved to be numbered. A carriage return stays.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("place"), F.col("value").alias("line"))
    splits = lines.groupBy("file_name", "split").agg(F.min("place").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    starts = splits.select("file_name", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    # One row for each split, of which the driver already holds a list.
    numbered = lines.join(F.broadcast(starts), ["file_name", "split"]).select("file_name", (F.col("place") + F.col("shift")).alias("line_no"), "line")
    mark = F.when(F.col("line_no") == 1, F.regexp_replace("line", "^\ufeff", "")).otherwise(F.col("line"))
    return numbered.withColumn("line", mark)


def scan_csv(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read CSV files with a header row; the schema is given, or inferred when absent.

    Quoted fields may hold commas and doubled quotes. A given schema maps the
    columns by position; pass one for production reads, since inference costs
    an extra pass over the files.
    """
    reader = spark.read.option("header", "true").option("quote", '"').option("escape", '"')
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", "true")
    return reader.csv(path)

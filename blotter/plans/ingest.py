"""Ingesting raw incident CSV files into the typed incident table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import run_folder
from blotter.sources.csv_lines import STATUS_BAD, bad_lines, good_rows, line_counts, parse_csv_lines
from blotter.sources.tables import read_csv_lines, read_text_lines


def run_ingest(spark: SparkSession, data_dir: str, out: str, csv: str | None = None) -> DataFrame:
    """Parse every line once and write the result below ``out``; returns the parsed lines as they are stored.

    ``lines`` holds them by ``status``, ``quarantine`` the bad ones with file, line number and text, and ``line_counts``
    the good, bad and blank lines of each file. ``csv`` is a file or folder of CSV files; without it the stored table
    of lines is read.
    """
    parsed = parse_csv_lines(read_text_lines(spark, csv) if csv else read_csv_lines(spark, data_dir))
    kept_text = F.when(F.col("status") == STATUS_BAD, F.col("line"))
    parsed.withColumn("line", kept_text).write.partitionBy("status").parquet(f"{out}/lines")
    stored = spark.read.schema(parsed.schema).parquet(f"{out}/lines")
    bad_lines(stored).write.parquet(f"{out}/quarantine")
    line_counts(stored).write.parquet(f"{out}/line_counts")
    return stored


def ingest_incident_csv(spark: SparkSession, data_dir: str, csv: str | None = None, out: str | None = None) -> DataFrame:
    """Typed incident rows from raw CSV lines, one per data line that parses, with the file and line it came from.

    Lines that don't fit are set aside; see :func:`run_ingest`.
    """
    return good_rows(run_ingest(spark, data_dir, out or run_folder(spark, "ingest_incident_csv"), csv))

"""Keeping the stored incident table up to date with newly delivered CSV files.

The table is a folder of versions. An update reads the newest whole version and writes the next one beside it, so readers
see the old table or the new one, and an update that stops half-way leaves the old one in use.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.plans.ingest import run_ingest
from blotter.schema import INCIDENT_NAMES, INCIDENT_SCHEMA
from blotter.session import run_folder
from blotter.sources.csv_lines import good_rows
from blotter.sources.tables import read_incidents
from blotter.streaming.runner import last_complete

TABLE_SCHEMA = T.StructType([*INCIDENT_SCHEMA.fields, T.StructField("change", T.StringType())])


def last_delivered(rows: DataFrame) -> DataFrame:
    """One row per incident: that of the last file by name, and in it of the last line."""
    return rows.groupBy("incident_id").agg(F.max_by(F.struct(*INCIDENT_NAMES), F.struct("file_name", "line_no")).alias("row")).select("row.*")


def merge_delivered(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """``stored`` with all rows of delivered incidents replaced by the one delivered row.

    ``change`` says what happened: ``kept`` rows weren't delivered; delivered ones are ``new``, the ``same`` as all stored
    rows of their incident, or ``changed``. Incident numbers are compared in joins that carry each side's rows once.
    """
    new = delivered.select(F.col("incident_id").alias("id"), F.struct(*INCIDENT_NAMES).alias("row"))
    same = reduce(lambda a, b: a & b, (F.col(c).eqNullSafe(F.col(f"row.{c}")) for c in INCIDENT_NAMES))
    known = stored.join(new, F.col("incident_id") == F.col("id")).groupBy("id").agg(F.bool_and(same).alias("same"))
    change = F.when(F.col("same").isNull(), "new").when(F.col("same"), "same").otherwise("changed")
    replaced = new.join(known, "id", "left").select("row.*", change.alias("change"))
    kept = stored.join(new, F.col("incident_id") == F.col("id"), "left_anti").select(*INCIDENT_NAMES, F.lit("kept").alias("change"))
    return kept.unionByName(replaced)


def current_incidents(spark: SparkSession, table: str) -> DataFrame | None:
    """The newest whole version of the table in the folder ``table``; None before the first update."""
    version = last_complete(spark, table, "version")
    return None if version is None else spark.read.schema(TABLE_SCHEMA).parquet(f"{table}/version={version}")


def update_incident_table(spark: SparkSession, data_dir: str, csv: str | None = None, table: str | None = None) -> DataFrame:
    """Apply delivered CSV files to the incident table and return its new version with the ``change`` of each row.

    ``table`` is the folder of versions; before the first one, the stored table of incidents is updated. ``csv`` names the
    delivered files; without it the stored table of lines is read. Lines that don't fit are set aside.
    """
    table = table or run_folder(spark, "update_incident_table")
    stored = current_incidents(spark, table)
    stored = read_incidents(spark, data_dir) if stored is None else stored.drop("change")
    delivered = last_delivered(good_rows(run_ingest(spark, data_dir, run_folder(spark, "delivered_incidents"), csv)))
    version = last_complete(spark, table, "version")
    merge_delivered(stored, delivered).write.mode("overwrite").parquet(f"{table}/version={0 if version is None else version + 1}")
    return current_incidents(spark, table)


UPDATE_INCIDENT_TABLE_SQL = f"""
WITH d AS (SELECT * FROM delivered QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY file_name DESC, line_no DESC) = 1),
k AS (SELECT s.incident_id, bool_and({" AND ".join(f"s.{c} IS NOT DISTINCT FROM d.{c}" for c in INCIDENT_NAMES)}) AS same
      FROM incident_reports s JOIN d ON s.incident_id = d.incident_id GROUP BY ALL)
SELECT {", ".join(INCIDENT_NAMES)}, 'kept' AS change FROM incident_reports WHERE incident_id NOT IN (SELECT incident_id FROM d)
UNION ALL
SELECT {", ".join(f"d.{c}" for c in INCIDENT_NAMES)}, CASE WHEN k.same IS NULL THEN 'new' WHEN k.same THEN 'same' ELSE 'changed' END
FROM d LEFT JOIN k ON d.incident_id = k.incident_id"""

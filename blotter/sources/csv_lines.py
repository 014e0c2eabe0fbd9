"""Parsing raw CSV lines into the typed incident table, with quarantine.

The lines come as rows (file_name, line_no, line): a regular expression reads
the fields of a line from left to right, quotes are stripped and doubled quotes
undone, and each column is picked by its header name. Lines meet the header of
their file in a join on file_name. Spark measures the header side and
broadcasts it while it is small; beyond that, adaptive execution splits the
lines of a file that holds most of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from blotter.schema import INCIDENT_COLUMNS

# A comma and the field behind it: plain runs and quoted runs, in which commas
# belong to the field. A quote that is never closed runs to the end of the line.
FIELD = r',((?:[^",]++|"[^"]*+"?+)*+)'
INTEGER_TEXT = r"^[+-]?\d+$"
INTEGER_COLUMNS = {"time_occurred", "area_id", "category_code", "victim_age"}

STATUS_GOOD, STATUS_BAD, STATUS_BLANK = "good", "bad", "blank"


def split_fields(line: Column) -> Column:
    """A CSV line (final carriage return removed) to its unquoted field texts."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD), F.lit(1))

    def unquote(f: Column) -> Column:
        quoted = (F.length(f) >= 2) & f.startswith('"') & f.endswith('"')
        inner = F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"')
        return F.when(quoted, inner).otherwise(f)

    return F.transform(raw, unquote)


def _clean(line: Column) -> Column:
    return F.regexp_replace(line, r"\r\z", "")


def _typed(text: Column, name: str, dtype: T.DataType) -> tuple[Column, Column | None]:
    """(value, failed) for one field text: empty is NULL; integer columns must be integer text."""
    empty = text.isNull() | (text == "")
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        cast = F.when(text.rlike(INTEGER_TEXT), text.try_cast(dtype))
        return F.when(~empty, cast), (~empty & cast.isNull())
    return F.when(~empty, text), None


def parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Classify and parse every line: ``status`` is good, bad or blank; good lines
    carry the 13 typed incident columns (named as in the incident table)."""
    cleaned = lines.withColumn("_text", _clean(F.col("line")))
    headers = cleaned.where(F.col("line_no") == 1).select(
        "file_name", split_fields(F.col("_text")).alias("_header"))
    data = cleaned.where(F.col("line_no") != 1).join(headers, "file_name", "left")
    fields = split_fields(F.col("_text"))
    data = data.withColumn("_f", fields)
    cols, failures = [], []
    for name, dtype, header in INCIDENT_COLUMNS:
        pos = F.array_position(F.col("_header"), F.lit(header))
        text = F.get(F.col("_f"), (pos - 1).cast("int"))
        value, failed = _typed(text, name, dtype)
        cols.append(value.alias(name))
        if failed is not None:
            failures.append(failed)
    dr = F.get(F.col("_f"), (F.array_position(F.col("_header"), F.lit("DR Number")) - 1).cast("int"))
    dr_value, dr_failed = _typed(dr, "incident_id", T.LongType())
    bad = (F.size(F.col("_f")) != len(INCIDENT_COLUMNS)) | dr_value.isNull()
    for f in failures:
        bad = bad | F.coalesce(f, F.lit(False))
    status = (F.when(F.trim(F.col("_text")) == "", F.lit(STATUS_BLANK))
              .when(bad, F.lit(STATUS_BAD)).otherwise(F.lit(STATUS_GOOD)))
    parsed = data.select("file_name", "line_no", "line", status.alias("status"), *cols)
    # A trivial generator keeps filters on status from being pushed down into
    # copies of the split.
    names = ["status"] + [n for n, _, _ in INCIDENT_COLUMNS]
    return parsed.select("file_name", "line_no", "line", F.inline(F.array(F.struct(*names))))


def good_rows(parsed: DataFrame) -> DataFrame:
    """Parsed incident rows with their source position."""
    return parsed.where(F.col("status") == STATUS_GOOD).select(
        "file_name", "line_no", *[n for n, _, _ in INCIDENT_COLUMNS])


def bad_lines(parsed: DataFrame) -> DataFrame:
    """Lines that do not fit the schema, with their position and text."""
    return parsed.where(F.col("status") == STATUS_BAD).select("file_name", "line_no", "line")


def line_counts(parsed: DataFrame) -> DataFrame:
    """Per file: good, bad and blank data lines."""
    return parsed.groupBy("file_name").agg(
        F.count_if(F.col("status") == STATUS_GOOD).alias("good"),
        F.count_if(F.col("status") == STATUS_BAD).alias("bad"),
        F.count_if(F.col("status") == STATUS_BLANK).alias("blank"),
    )

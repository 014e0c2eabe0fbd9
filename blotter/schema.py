"""Explicit schemas of the tables and messages the jobs read.

No job infers a schema: every table is read with the types below, and every
JSON message is decoded field by field against ``MESSAGE_FIELDS``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The incident table: (column name, Spark type, header name in the source CSV).
# The header names are those of the public incident CSV; note the trailing
# blank in "Location ".
INCIDENT_COLUMNS = [
    ("incident_id", T.LongType(), "DR Number"),
    ("date_reported", T.StringType(), "Date Reported"),
    ("date_occurred", T.StringType(), "Date Occurred"),
    ("time_occurred", T.IntegerType(), "Time Occurred"),
    ("area_id", T.IntegerType(), "Area ID"),
    ("area", T.StringType(), "Area Name"),
    ("category_code", T.IntegerType(), "Crime Code"),
    ("category", T.StringType(), "Crime Code Description"),
    ("victim_age", T.IntegerType(), "Victim Age"),
    ("victim_sex", T.StringType(), "Victim Sex"),
    ("premise", T.StringType(), "Premise Description"),
    ("address", T.StringType(), "Address"),
    ("location", T.StringType(), "Location "),
]

INCIDENT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t, _ in INCIDENT_COLUMNS])
INCIDENT_NAMES = [n for n, _, _ in INCIDENT_COLUMNS]
HEADER_OF = {n: h for n, _, h in INCIDENT_COLUMNS}

PLACES_SCHEMA = T.StructType([
    T.StructField("place_id", T.LongType(), False),
    T.StructField("name", T.StringType(), True),
    T.StructField("lat", T.DoubleType(), False),
    T.StructField("lon", T.DoubleType(), False),
])

# The envelope of a message log as a broker delivers it.
MESSAGE_LOG_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("topic_partition", T.IntegerType(), True),
    T.StructField("log_offset", T.LongType(), True),
    T.StructField("arrival_ts", T.TimestampType(), True),
    T.StructField("msg_key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
])

CSV_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType(), True),
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

# Fields of one incident message: (JSON field name, column name, kind).
# kind: "int" an integral JSON number, "text" a JSON string,
# "millis" a JSON number of epoch milliseconds.
MESSAGE_FIELDS = [
    ("DR Number", "incident_id", "long"),
    ("Date Reported", "date_reported", "text"),
    ("Date Occurred", "date_occurred", "text"),
    ("Time Occurred", "time_occurred", "int"),
    ("Area ID", "area_id", "int"),
    ("Area Name", "area", "text"),
    ("Crime Code", "category_code", "int"),
    ("Crime Code Description", "category", "text"),
    ("Victim Age", "victim_age", "int"),
    ("Victim Sex", "victim_sex", "text"),
    ("Premise Description", "premise", "text"),
    ("Location ", "location", "text"),
    ("Stream Time", "report_ts", "millis"),
    ("Officer Id", "shard_id", "int"),
]

# Columns of a decoded incident event, in output order.
EVENT_COLUMNS = [
    "message_id", "arrival_ts", "incident_id", "date_occurred", "time_occurred", "area_id",
    "area", "category_code", "category", "victim_age", "victim_sex", "location",
    "report_ts", "shard_id",
]

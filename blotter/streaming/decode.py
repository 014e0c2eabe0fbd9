"""Decoding a message log into incident events, for batch or streaming input.

Each payload is parsed once, and only the fields asked for are read from it, so
decoding stays a single narrow projection; broken messages are classified,
never raised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.codec import category_key, decode_reason, incident_fields, parse_payload
from blotter.functions.temporal import utc_date
from blotter.schema import EVENT_COLUMNS, MESSAGE_FIELDS

QUARANTINE_COLUMNS = ["message_id", "topic_partition", "log_offset", "arrival_ts", "reason", "value"]
LOG_ORDER = ["arrival_ts", "topic_partition", "log_offset"]
ENVELOPE = ["message_id", "topic_partition", "log_offset", "arrival_ts", "value"]
ALL_FIELDS = [column for _, column, _ in MESSAGE_FIELDS]


def decode_log(log: DataFrame, columns: Sequence[str] = ALL_FIELDS) -> DataFrame:
    """Envelope columns, ``reason`` (NULL when good) and the typed incident fields ``columns``.

    A trivial generator on top keeps later filters on ``reason`` from being
    pushed down into the projection, where they would repeat the parse.
    """
    read = [name for name, column, _ in MESSAGE_FIELDS if column in columns or name in ("DR Number", "Stream Time")]
    parsed = log.select(*ENVELOPE, parse_payload("value", read).alias("_p"))
    fields = parsed.select(*ENVELOPE, decode_reason("value", "_p").alias("reason"), *incident_fields("_p", columns))
    names = fields.columns[len(ENVELOPE):]
    return fields.select(*ENVELOPE, F.inline(F.array(F.struct(*names))))


def category_keys(log: DataFrame) -> DataFrame:
    """``category`` of every message, good or bad; NULL where it can't be read."""
    parsed = log.select("value", parse_payload("value", ["Crime Code Description"]).alias("_p"))
    return parsed.select(category_key("value", "_p").alias("category"))


def good_events(decoded: DataFrame, keep_log_position: bool = False) -> DataFrame:
    """Decoded events of good messages (redeliveries included), with the fields that were decoded."""
    cols = [c for c in EVENT_COLUMNS if c in decoded.columns] + (["topic_partition", "log_offset"] if keep_log_position else [])
    return decoded.where(F.col("reason").isNull()).select(*cols)


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Messages that cannot be decoded, with the reason and the untouched value."""
    return decoded.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def with_report_date(events: DataFrame) -> DataFrame:
    """Add the UTC date of the report time."""
    return events.withColumn("report_date", utc_date(F.col("report_ts")))

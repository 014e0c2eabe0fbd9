"""Message payloads: UTF-8 bytes to JSON to typed fields, and rows back to JSON.

A payload is parsed once, into one VARIANT for each field that is asked for, so
that the JSON type of a field is known: a message is judged by the types it
actually carries ("25" is text, 25.0 is a number), and nothing raises on broken
input.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.schema import HEADER_OF, MESSAGE_FIELDS

# Epoch milliseconds up to the year 9999; a time beyond them reads as NULL.
MOST_MILLIS = 253_402_300_799_999
NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|DECIMAL|FLOAT|DOUBLE)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value) -> Column:
    """Bytes to text; NULL when the bytes are not valid UTF-8."""
    text = _col(value).cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_payload(value, names: Iterable[str]) -> Column:
    """Message bytes to a struct of ``fields``, the top-level fields ``names`` as VARIANTs, and ``end``.

    The text is wrapped in an object whose last field is the text's own hash. The
    parser reaches that hash only if the text is one complete JSON value, which
    :func:`is_json` checks; junk or a second value after the first one fails.
    ``fields`` is NULL when the value is no object. Of a repeated field the last
    one counts. Compute the struct once per row (its own column).
    """
    text = decode_payload(value)
    wrapped = F.concat(F.lit('{"fields":'), text, F.lit(',"end":'), F.xxhash64(text).cast("string"), F.lit("}"))
    fields = ", ".join(f"`{name}`: variant" for name in names)
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    return F.from_json(wrapped, f"fields struct<{fields}>, end long", strict)


def is_json(value, parsed) -> Column:
    """Whether the bytes behind ``parsed`` are the UTF-8 text of exactly one JSON value."""
    return F.coalesce(_col(parsed)["end"] == F.xxhash64(decode_payload(value)), F.lit(False))


def json_type(variant) -> Column:
    """The JSON type of a VARIANT value: OBJECT<...>, ARRAY<...>, BIGINT, STRING, VOID (null)..."""
    return F.schema_of_variant(_col(variant))


def field(parsed, name: str) -> Column:
    """One of the fields of a parsed payload, by exact name (names may hold blanks)."""
    return _col(parsed)["fields"][name]


def is_number(v) -> Column:
    return F.coalesce(json_type(v).rlike(NUMERIC_TYPE), F.lit(False))


def integral_value(v, to_type: str = "int") -> Column:
    """The integer value of a JSON number (25.0 gives 25); NULL for non-integral
    numbers, text, null, or values out of the range of ``to_type``."""
    digits, double = F.try_variant_get(v, "$", "string"), F.try_variant_get(v, "$", "double")
    whole = digits.rlike(r"^-?\d+(\.0*)?$") | (digits.contains("E") & (double == F.floor(double)))
    return F.when(is_number(v) & whole, F.try_variant_get(v, "$", to_type))


def text_value(v) -> Column:
    """The text of a JSON string value; NULL for any other type."""
    return F.when(json_type(v) == F.lit("STRING"), F.try_variant_get(v, "$", "string"))


def decode_reason(value, parsed) -> Column:
    """NULL for a decodable message, else the first failure: ``not_utf8``,
    ``not_json``, ``not_object`` or ``missing_key`` (no integral 'DR Number' or
    no numeric 'Stream Time')."""
    text = _col(value).cast("string")
    number, time = integral_value(field(parsed, "DR Number"), "long"), is_number(field(parsed, "Stream Time"))
    return (
        F.when(text.isNotNull() & ~F.is_valid_utf8(text), F.lit("not_utf8"))
        .when(~is_json(value, parsed), F.lit("not_json"))
        .when(_col(parsed)["fields"].isNull(), F.lit("not_object"))
        .when(number.isNull() | ~time, F.lit("missing_key"))
    )


def incident_fields(parsed, columns: Iterable[str] | None = None) -> list[Column]:
    """Typed incident columns (``columns``, or all) of a parsed message: integral
    numbers as integers (25.0 gives 25, 25.5 gives NULL), texts as they are,
    'Stream Time' as epoch milliseconds. Missing fields give NULL."""
    out = []
    for name, column, kind in MESSAGE_FIELDS:
        if columns is not None and column not in columns:
            continue
        value = field(parsed, name)
        if kind in ("int", "long"):
            c = integral_value(value, kind)
        elif kind == "millis":
            millis = F.try_variant_get(value, "$", "decimal(38,9)").try_cast("long")
            c = F.when(is_number(value) & millis.between(-MOST_MILLIS, MOST_MILLIS), F.timestamp_millis(millis))
        else:
            c = F.try_variant_get(value, "$", "string")
        out.append(c.alias(column))
    return out


def category_key(value, parsed) -> Column:
    """'Crime Code Description' as text when the payload is a UTF-8 JSON object
    holding it as a string; NULL otherwise. Never fails on broken payloads."""
    return F.when(is_json(value, parsed), text_value(field(parsed, "Crime Code Description")))


def encode_incident(report_ts="report_ts", shard_id="shard_id") -> Column:
    """An incident row as a JSON object under the source header names, NULLs
    written as null, plus 'Stream Time' (epoch milliseconds) and 'Officer Id'."""
    parts = [F.col(c).alias(HEADER_OF[c]) for c in HEADER_OF]
    parts.append(F.unix_millis(_col(report_ts)).alias("Stream Time"))
    parts.append(_col(shard_id).alias("Officer Id"))
    return F.to_json(F.struct(*parts), {"ignoreNullFields": "false"})


def format_metric(label, value) -> Column:
    """``label: value`` report line; a NULL label prints as 'null'."""
    return F.format_string("%s: %d", _col(label), _col(value))

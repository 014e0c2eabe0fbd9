"""A brute-force, pure-Python reading of the message log, used as the reference
for the Spark jobs: stdlib json, one message at a time."""

from __future__ import annotations

import datetime as dt
import json
import math
import re

import duckdb

DECIMAL = re.compile(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$")
INT_FIELDS = {"Time Occurred": "time_occurred", "Area ID": "area_id", "Crime Code": "category_code",
              "Victim Age": "victim_age", "Officer Id": "shard_id"}
TEXT_FIELDS = {"Date Occurred": "date_occurred", "Area Name": "area", "Crime Code Description": "category",
               "Victim Sex": "victim_sex", "Location ": "location"}


def _is_num(x):
    return isinstance(x, (int, float)) and not isinstance(x, bool)


def _integral(x, bits=32):
    if not _is_num(x):
        return None
    if isinstance(x, float):
        if not math.isfinite(x) or not x.is_integer():
            return None
        x = int(x)
    lim = 2 ** (bits - 1)
    return x if -lim <= x < lim else None


def decode(value: bytes):
    """(reason, fields): reason None for a good message."""
    if value is None:
        return "not_json", None
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "not_utf8", None
    try:
        obj = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return "not_json", None
    if not isinstance(obj, dict):
        return "not_object", None
    dr = _integral(obj.get("DR Number"), 64)
    st = obj.get("Stream Time")
    if dr is None or not _is_num(st):
        return "missing_key", None
    f = {"incident_id": dr, "report_ts": dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=int(st))}
    for k, c in INT_FIELDS.items():
        f[c] = _integral(obj.get(k))
    for k, c in TEXT_FIELDS.items():
        v = obj.get(k)
        f[c] = v if isinstance(v, str) else (None if v is None else str(v))
    return None, f


def load_log(data_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    rows = con.execute(
        f"SELECT message_id, topic_partition, log_offset, arrival_ts, value "
        f"FROM read_parquet('{data_dir}/incident_messages.parquet')").fetchall()
    out = []
    for mid, part, off, arr, val in rows:
        if arr.tzinfo is not None:
            arr = arr.astimezone(dt.timezone.utc).replace(tzinfo=None)
        reason, f = decode(val)
        out.append({"message_id": mid, "topic_partition": part, "log_offset": off, "arrival_ts": arr,
                    "value": bytes(val) if val is not None else None, "reason": reason, "f": f})
    return out


def places(data_dir: str):
    return duckdb.sql(f"SELECT place_id, lat, lon FROM read_parquet('{data_dir}/places.parquet') "
                      "ORDER BY place_id").fetchall()


def point(loc):
    if loc is None or len(loc) < 2:
        return None
    parts = loc[1:-1].split(",")
    if len(parts) != 2:
        return None
    a, b = parts[0].strip(" "), parts[1].strip(" ")
    if not (DECIMAL.match(a) and DECIMAL.match(b)):
        return None
    return float(a), float(b)


def near(loc, anchor, radius=0.02):
    p = point(loc)
    if p is None:
        return False
    return math.sqrt((p[0] - anchor[0]) * (p[0] - anchor[0]) + (p[1] - anchor[1]) * (p[1] - anchor[1])) < radius


def hour_of(ts):
    return ts.replace(minute=0, second=0, microsecond=0)

"""Dates, clock times and timestamps, as native column expressions.

Timestamps are built from epoch seconds so that their meaning does not depend
on the session time zone: an occurrence at 12:30 on a date is 12:30 UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# month/day/four-digit year, zero padding optional.
DATE_PATTERN = r"^\d{1,2}/\d{1,2}/\d{4}$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_bin(hhmm) -> Column:
    """Hour of a packed HHMM integer, floor(hhmm / 100), unvalidated: 2400 gives 24, -5 gives -1."""
    return F.floor(_col(hhmm) / F.lit(100))


def minute_of(hhmm) -> Column:
    """Minute of a packed HHMM integer (hhmm mod 100)."""
    return _col(hhmm) % F.lit(100)


def parse_date(text) -> Column:
    """Month/day/year text to a date; NULL when it is not a real calendar date."""
    t = _col(text)
    return F.when(t.rlike(DATE_PATTERN), F.try_to_date(t, "M/d/yyyy"))


def year_month(date) -> tuple[Column, Column]:
    """Calendar year and month of a date."""
    d = _col(date)
    return F.year(d), F.month(d)


def period_label(year, month) -> Column:
    """``2015/3``: year and unpadded month; NULL when either is NULL."""
    return F.when(_col(year).isNotNull() & _col(month).isNotNull(),
                  F.concat_ws("/", _col(year).cast("string"), _col(month).cast("string")))


def event_timestamp(date, hhmm) -> Column:
    """The date at the hour and minute of a packed HHMM time, as a UTC timestamp;
    NULL when the date is NULL or the time is not a valid clock time."""
    d, t = _col(date), _col(hhmm)
    h, m = hour_bin(t), minute_of(t)
    valid = d.isNotNull() & t.isNotNull() & (t >= 0) & h.between(0, 23) & m.between(0, 59)
    secs = F.unix_date(d).cast("long") * 86400 + h * 3600 + m * 60
    return F.when(valid, F.timestamp_seconds(secs))


def seeded_unit_hash(seed: int, salt: str, *cols) -> Column:
    """A 64-bit hash of (seed, salt, row values): stable across retries and partitionings."""
    return F.xxhash64(F.lit(int(seed)), F.lit(salt), *[_col(c) for c in cols])


def seeded_uniform(seed: int, salt: str, *cols) -> Column:
    """A pseudo-random double in [0, 1) derived from the row values and a seed."""
    h = seeded_unit_hash(seed, salt, *cols)
    return F.pmod(h, F.lit(1 << 52)).cast("double") / F.lit(float(1 << 52))


def delay_timestamp(ts, seed: int, key_cols, lo: int = 30, hi: int = 90) -> Column:
    """``ts`` plus a seeded pseudo-random whole number of minutes in [lo, hi)."""
    minutes = F.lit(lo) + F.pmod(seeded_unit_hash(seed, "delay", *key_cols), F.lit(hi - lo))
    return F.timestamp_add("MINUTE", minutes.cast("int"), _col(ts))


def utc_date(ts) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))

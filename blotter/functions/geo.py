"""Point parsing and planar distances, as native column expressions.

Distances are planar, in degrees: latitude and longitude are treated as plain
x/y coordinates, so a radius of 0.02 is about 2.2 km north-south at latitude
34. Keeping the planar rule selects the same rows as the original analysis; a
great-circle distance would select others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# "(lat, lon)": an opening parenthesis, a number, a comma, optional blanks, a
# number and a closing parenthesis. Numbers are an optional sign, digits and an
# optional fraction; no exponent. Text after ")" is ignored; leading blanks fail.
POINT_PATTERN = r"^\(([+-]?\d+(?:\.\d+)?), *([+-]?\d+(?:\.\d+)?)\)"

# A decimal number with an optional exponent, for the lenient stream reading.
DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_point(location) -> Column:
    """``"(lat, lon)"`` text to a struct of two doubles; NULLs when it does not match."""
    loc = _col(location)
    lat = F.regexp_extract(loc, POINT_PATTERN, 1).try_cast("double")
    lon = F.regexp_extract(loc, POINT_PATTERN, 2).try_cast("double")
    ok = lat.isNotNull() & lon.isNotNull()
    return F.struct(F.when(ok, lat).alias("lat"), F.when(ok, lon).alias("lon"))


def split_point(location) -> Column:
    """The lenient stream reading of a point: drop the first and last character,
    split at commas; with exactly two parts that each, trimmed, read as a
    decimal number (exponent allowed), the point is (first, second)."""
    loc = _col(location)
    inner = F.substring(loc, F.lit(2), F.length(loc) - 2)
    parts = F.split(inner, ",")
    two = F.size(parts) == 2
    a, b = F.trim(F.get(parts, 0)), F.trim(F.get(parts, 1))
    lat, lon = a.try_cast("double"), b.try_cast("double")
    ok = (F.length(loc) >= 2) & two & a.rlike(DECIMAL_PATTERN) & b.rlike(DECIMAL_PATTERN)
    return F.struct(F.when(ok, lat).alias("lat"), F.when(ok, lon).alias("lon"))


def planar_distance(lat, lon, other_lat, other_lon) -> Column:
    """Planar distance in degrees between two points."""
    dlat, dlon = _col(lat) - other_lat, _col(lon) - other_lon
    return F.sqrt(dlat * dlat + dlon * dlon)


def grid_cell(value, cell: float) -> Column:
    """Index of the grid cell of a coordinate: floor(value / cell) in double precision."""
    return F.floor(_col(value) / F.lit(float(cell)))

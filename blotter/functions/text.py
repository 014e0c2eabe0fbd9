"""Text predicates on category descriptions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# The watched categories: a description matches when it contains one of these
# words, case-sensitive, anywhere in the text.
WATCHED_KEYWORDS = ("ASSAULT", "BURGLARY", "ROBBERY")

# The two categories whose occurrence times default to noon.
NOON_DEFAULT_CATEGORIES = ("DOCUMENT FORGERY / STOLEN FELONY", "THEFT OF IDENTITY")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_any(text, keywords: Sequence[str] = WATCHED_KEYWORDS) -> Column:
    """True when the text contains any keyword as a case-sensitive substring;
    NULL text gives NULL (so filters drop it)."""
    t = _col(text)
    return reduce(lambda a, b: a | b, [t.contains(F.lit(k)) for k in keywords])


def is_watched(category="category") -> Column:
    """Assaults, burglaries and robberies; NULL categories are never watched."""
    return F.coalesce(contains_any(category, WATCHED_KEYWORDS), F.lit(False))

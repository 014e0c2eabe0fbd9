"""Projections, filters and samples."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.functions.temporal import seeded_uniform

#: Copies of one row that are numbered at a time.
COPIES = 100_000


def filter_exclude(df: DataFrame, column: str, values: Sequence) -> DataFrame:
    """``NOT IN``: rows whose value is not among ``values``; NULL rows are dropped too."""
    return df.where(F.col(column).isNotNull() & ~F.col(column).isin(list(values)))


def _numbered_copies(counted: DataFrame, columns: Sequence[str]) -> DataFrame:
    """A row for each of the ``_copies`` of a row, with its ``_number``, made in blocks of bounded size."""
    blocks = counted.select(*columns, "_copies", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_copies") - 1, F.lit(COPIES).cast("long"))).alias("_from"))
    return blocks.select(*columns, F.explode(F.sequence(F.col("_from"), F.least(F.col("_from") + COPIES, F.col("_copies")) - 1)).alias("_number"))


def _draw(df: DataFrame, seed: int, share) -> DataFrame:
    """``df`` with each row kept with the probability that ``share`` gives for the number of all rows."""
    columns = df.columns
    counted = df.groupBy(*columns).agg(F.count("*").alias("_copies"))
    drawn = seeded_uniform(seed, "sample", *columns, "_number") < share(counted.select(F.sum("_copies")))
    return _numbered_copies(counted, columns).where(drawn).select(*columns)


def sample_fraction(df: DataFrame, fraction: float = 0.1, seed: int = 0) -> DataFrame:
    """A sample without replacement: each row is kept with probability ``fraction``, whatever the others do.

    A hash of the seed, the row and the row's number among its copies decides. So a seed gives the same rows on any
    cluster, and of many equal rows a share is kept.
    """
    return _draw(df, seed, lambda _: F.lit(float(fraction)))


def sample_about(df: DataFrame, n: int = 1000, seed: int = 0) -> DataFrame:
    """About ``n`` rows, drawn as in :func:`sample_fraction`; all rows if there are no more than ``n``."""
    return _draw(df, seed, lambda total: F.lit(float(n)) / total.scalar())

"""Orderings, ranks and top-k selections.

Ties always break by key ascending with NULLs last, spelled out, so results do
not depend on an engine's NULL ordering default.

Global ranks (``rank_rows``) run a window without partitioning, so they are
only applied to aggregates whose size is bounded by key cardinality
(categories, areas, months, hours) -- never to raw rows. Top-k selections use
``orderBy().limit()``, which Spark plans as a distributed
TakeOrderedAndProject: each task keeps its own k best, the driver merges them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def desc(c: str) -> Column:
    return F.col(c).desc_nulls_last()


def asc(c: str) -> Column:
    return F.col(c).asc_nulls_last()


def measure_order(measure: str, ties: Sequence[str]) -> list[Column]:
    """Descending by ``measure``, then ascending by each tie key, NULLs last."""
    return [desc(measure)] + [asc(t) for t in ties]


def rank_rows(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """1-based position of every row in ``order`` (for bounded aggregates)."""
    return df.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k(df: DataFrame, order: Sequence[Column], k: int, name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their 1-based rank."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    name: str = "rank") -> DataFrame:
    """The ``k`` first rows of each group in ``order``, with their rank in the group.

    Spark plans the ``rank <= k`` filter as a WindowGroupLimit, so each task
    keeps at most k rows per group before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def trim_last_period(df: DataFrame, key: Sequence[str], order: Sequence[Column], index: str = "idx") -> DataFrame:
    """Number each series from 0 in ``order`` and drop its own last point.

    A one-point series vanishes. The windows are partitioned by series key.
    """
    w = Window.partitionBy(*key).orderBy(*order)
    n = Window.partitionBy(*key)
    return (
        df.withColumn(index, (F.row_number().over(w) - 1).cast("int"))
        .withColumn("_n", F.count(F.lit(1)).over(n))
        .where(F.col(index) < F.col("_n") - 1)
        .drop("_n")
    )


def preview(df: DataFrame, n: int = 5, order: Sequence[Column] | None = None, name: str = "pos") -> DataFrame:
    """A repeatable preview: the first ``n`` rows in ``order`` with their position."""
    order = list(order) if order else [F.col(df.columns[0]).asc_nulls_last()]
    return top_k(df, order, n, name)

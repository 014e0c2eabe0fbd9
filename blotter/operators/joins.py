"""Joins that put derived columns back on a table or combine count tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def attach_columns(df: DataFrame, others: Sequence[DataFrame], key: str) -> DataFrame:
    """Chained full outer equi-joins of ``df`` with each of ``others`` on ``key``.

    This keeps outer-join semantics exactly: an id on n rows of every side
    yields the product of the multiplicities, and NULL ids never match. When
    the key is unique, deriving the columns in place is equivalent and needs
    no shuffle at all; prefer that for parsing.
    """
    out = df
    for other in others:
        out = out.join(other, on=key, how="full")
    return out


def keep_top_keys(counts: DataFrame, key: str, k: int, measure: str = "count") -> DataFrame:
    """The rows of the ``k`` keys with the largest sums of ``measure``, ties by key; a NULL key takes a place but keeps no rows.

    ``counts`` is an aggregate of bounded size. It is read once: each row gets its key's sum, and the sums are ranked.
    """
    total = counts.withColumn("_total", F.sum(measure).over(Window.partitionBy(key)))
    place = F.dense_rank().over(Window.orderBy(F.col("_total").desc(), F.col(key).asc_nulls_last()))
    return total.withColumn("_place", place).where((F.col("_place") <= k) & F.col(key).isNotNull()).select(*counts.columns)

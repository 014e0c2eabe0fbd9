"""Small helpers that several corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.session import checkpoint_root

#: Words are runs of characters other than the blank and the ASCII controls from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as Parquet in ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, so that later stages neither repeat its work
    nor lose it with an executor."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def text_of(name: str) -> Column:
    """The text column ``name``, with null as the empty text."""
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` with a broadcast hint if it has at most ``most_rows`` (narrow) rows, else as it is.

    A join gives the same rows either way; beyond the bound Spark shuffles both sides.
    """
    return F.broadcast(df) if df.limit(most_rows + 1).count() <= most_rows else df


def row_name(id_col: str, text_col: str) -> Column:
    """The id of a document as a string. Documents without an id go by a digest of their text."""
    return F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text "), F.sha2(text_of(text_col), 256)))


def named_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``name`` (see :func:`row_name`) and ``text`` of every row."""
    return docs.select(row_name(id_col, text_col).alias("name"), text_of(text_col).alias("text"))


def without_names(docs: DataFrame, names: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``docs`` without the rows whose :func:`row_name` is among ``names`` (one column)."""
    found = broadcast_if_small(stored(names.toDF("dropped").distinct())).alias("f")
    return docs.alias("d").join(found, row_name(f"d.`{id_col}`", f"d.`{text_col}`") == F.col("f.dropped"), "left_anti")

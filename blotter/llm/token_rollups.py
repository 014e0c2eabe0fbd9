"""Token totals by source, language and tokenizer version, kept up to date by signed deltas.

A batch of changes (documents inserted, deleted, or counted anew) is summed to one signed row for each
group before it is written, so the store holds a few rows a batch, however many documents changed. Totals
are sums over the store. A batch has a name of its own and is written to its own folder; writing it again,
after a failure or a lost reply, replaces it and changes no total.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GROUP = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"


def changes(before: DataFrame | None, after: DataFrame | None) -> DataFrame:
    """The signed rows that turn the counts ``before`` into the counts ``after``.

    Both hold one row a document: the columns of :data:`GROUP` and ``n_tokens``. Inserts have no
    ``before``, deletes no ``after``, revised counts both. Null groups are groups; a null count is 0.
    """
    signed = [df.select(*GROUP, F.lit(sign).cast("long").alias("documents"), (sign * F.coalesce("n_tokens", F.lit(0))).cast("long").alias("tokens"))
              for df, sign in ((before, -1), (after, 1)) if df is not None]
    return signed[0] if len(signed) == 1 else signed[0].unionByName(signed[1])


class TokenRollup:
    """Totals stored below ``folder``, which all executors and the driver share."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def commit(self, batch: str, deltas: DataFrame) -> None:
        """Add the signed rows ``deltas`` under the name ``batch``, or replace that batch as a whole."""
        if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9._-]*", batch):
            raise ValueError(f"a batch is named by letters, digits, dots and dashes, not {batch!r}")
        sums = deltas.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
        sums.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/batch={batch}")

    def totals(self) -> DataFrame:
        """``documents`` and ``tokens`` of every group that has any left."""
        stored = self.spark.read.schema(DELTAS).option("basePath", self.folder).parquet(f"{self.folder}/batch=*")
        return stored.groupBy(*GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).where("documents != 0 or tokens != 0")

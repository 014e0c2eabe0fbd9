"""Distributed prefix scans over a total order.

Spark has no parallel running aggregate over a whole table: a window ordered
without partitioning moves every row into one task. ``running_max_before``
computes an exclusive running maximum in three steps that each stay parallel:

1. range-partition the rows on the order columns (sampled bounds, so every
   partition holds about the same number of rows even when values repeat) and
   sort within partitions; the partitioned rows are checkpointed to the shared
   checkpoint folder, which fixes partition membership and cuts the lineage;
2. take each partition's maximum -- one row per partition, a size bounded by
   the partition count -- and turn those into exclusive prefixes on the driver;
3. inside each partition, run a windowed maximum over the earlier rows and
   combine it with the partition's prefix, joined back as a broadcast table
   of (partition, prefix) rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from blotter.session import checkpoint_root

PART = "_part"


def running_max_before(df: DataFrame, value: str, order: Sequence[str], out: str = "max_before",
                       partitions: int | None = None) -> DataFrame:
    """Add ``out``: the maximum of ``value`` over all rows strictly earlier in
    ``order`` (ties in ``order`` are broken arbitrarily); NULL for the first row."""
    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # The range partitioner samples its input before shuffling it; persisting
    # the input lets both passes share one computation of it.
    source = df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        ranged = (source.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
                  .withColumn(PART, F.spark_partition_id())
                  .checkpoint(eager=True))
    finally:
        source.unpersist()
    maxima = ranged.groupBy(PART).agg(F.max(value).alias("m")).orderBy(PART).collect()
    prefix_rows, running = [], None
    for r in maxima:
        prefix_rows.append((r[PART], running))
        if r["m"] is not None:
            running = r["m"] if running is None else max(running, r["m"])
    vtype = df.schema[value].dataType
    prefix = spark.createDataFrame(prefix_rows, f"{PART} int, _prefix {vtype.simpleString()}")
    w = Window.partitionBy(PART).orderBy(*[F.col(c).asc_nulls_first() for c in order]).rowsBetween(
        Window.unboundedPreceding, -1)
    inside = ranged.withColumn("_inside", F.max(value).over(w))
    return (inside.join(F.broadcast(prefix), PART, "left")
            .withColumn(out, F.greatest(F.col("_inside"), F.col("_prefix")))
            .drop("_inside", "_prefix", PART))

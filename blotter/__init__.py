"""Geo-temporal incident analytics on Apache Spark.

Batch jobs profile incident records near places of interest, by category,
victim, hour and month, and find hotspots with density grids and k-means.
Structured Streaming jobs decode the same records from a message log and keep
tumbling, sliding and running counts and top-k rankings.

Sub-packages:

* ``functions`` -- Column -> Column expressions (points, distances, dates, JSON).
* ``operators`` -- DataFrame -> DataFrame building blocks (filters, joins,
  aggregates, rankings, hotspots, distributed scans).
* ``sources``   -- readers and writers for tables, CSV lines and message logs.
* ``streaming`` -- windowed and running statistics on streaming DataFrames.
* ``plans``     -- the named jobs, each a function ``(spark, data_dir) -> DataFrame``.
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]

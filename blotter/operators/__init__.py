"""DataFrame -> DataFrame operators: filters, joins, aggregates, rankings,
near-place selection, distributed scans and hotspot clustering."""

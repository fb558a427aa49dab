"""DataFrame operators for long-format statistical tables.

The package ingests spreadsheet releases of statistical tables, cleans them into
a long fact table (one observation per row) with a region dimension, and
derives trends, per-capita rates, cross-table ratios, league tables, disparity
figures and map summaries as lazy Spark DataFrames.

Subpackages:

* ``functions`` - column expressions: Unicode trimming, cell decoding, rounding
  and safe division.
* ``sources`` - readers and writers: declared-schema table scans, the workbook
  decoder, boundary files, the partitioned fact store and result files.
* ``operators`` - DataFrame-to-DataFrame building blocks (pivot, joins to the
  dimension, indicators, quality checks, release versioning, geometry).
* ``plans`` - the report specification and the end-to-end jobs built from the
  operators.
* ``streaming`` - Structured Streaming jobs for workbooks and releases that
  arrive over time.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]

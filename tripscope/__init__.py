"""tripscope: Spark-native analytics for taxi trip and fare records.

The package is organised by role:

* ``schemas``      - fixed column layouts of the trip, fare and landing tables.
* ``sources``      - readers for stored tables, landed CSV lines and CSV files; Parquet sinks.
* ``functions``    - column expressions (calendar fields, buckets, grid cells, pace, line parsing).
* ``operators``    - reusable DataFrame operators (filters, quantiles, joins, windows, sampling).
* ``plans``        - the named analyses and jobs, each a lazy DataFrame over the given tables.
* ``streaming``    - Structured Streaming jobs over landed files.

Every analysis is a ``DataFrame -> DataFrame`` function built from Spark's own
expressions; jobs named after a result take ``(spark, data_dir)`` and read the
tables they need from ``data_dir``.
"""

__version__ = "0.1.0"

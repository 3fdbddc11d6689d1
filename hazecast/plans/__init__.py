"""Predefined queries. Each takes a SparkSession and a folder of input tables, and returns a DataFrame.

Queries that write data use a new folder under ``spark.checkpoint.dir`` and never modify their input. ``sql`` provides
DuckDB reference implementations of the queries with exact results, which the tests compare against.
"""

from datetime import datetime, timezone

# Default as-of timestamp for queries, fixed so that results are reproducible.
SNAPSHOT_TIME = datetime(2025, 4, 1, tzinfo=timezone.utc)

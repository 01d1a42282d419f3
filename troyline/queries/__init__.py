"""Entry points for all jobs and reports. Each takes a Spark session and a folder of input tables.

Jobs that persist data also take a storage ``root``. Reuse a root to overwrite, resume or extend earlier output;
all jobs can share one root. If it is omitted, they start from scratch under ``spark.checkpoint.dir``.
Each ``*_sql`` module holds the DuckDB reference queries that the tests compare the matching module against.
"""

"""Preconfigured plans that run the jobs on recorded tables.

Each plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Streaming plans
run in a new directory under ``spark.checkpoint.dir`` and return the output written there. If a
plan's result can be expressed in SQL, an adjacent ``*_SQL`` constant holds the DuckDB reference
query that the tests compare it against.
"""

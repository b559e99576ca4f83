"""Predefined jobs that run the corpus operators on stored tables.

Every plan is a function of ``(spark, data_dir)`` that applies one operator to a whole table and
returns an audit report: one row per document, with digests instead of text, so that two runs can
be compared cheaply. Where a report, or its model-independent part, can be expressed in SQL, a
``*_SQL`` constant next to the plan holds the equivalent DuckDB query.
"""

"""Predefined jobs over a shipping line's tables: passengers, boardings, claims, engine readings, uploads and runs.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write files take an
optional ``out_dir``, which defaults to a new folder under ``spark.checkpoint.dir``. Each module
has a companion ``<module>_sql`` with equivalent DuckDB queries where possible.
"""

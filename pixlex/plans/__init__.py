"""Predefined analyses of a data folder. Each is a function that takes ``(spark, data_dir)`` and returns a DataFrame.

The folder holds the Parquet tables listed in ``sources.tables``. Analyses write their output to a scratch
folder; use ``pixlex.jobs`` to persist results. The ``*_sql`` modules reimplement the exact (non-approximate)
analyses in DuckDB SQL as an independent check.
"""

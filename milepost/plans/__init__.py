"""Named queries that run the jobs and operators with their standard settings.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. ``data_dir`` contains the input
tables as ``NAME.parquet``. Intermediate job output is written to the application's temporary
directory. Each module has a matching ``*_sql.py`` with equivalent DuckDB queries for the tests.
"""

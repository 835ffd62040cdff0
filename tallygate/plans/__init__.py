"""Built-in jobs that run on a directory of raw tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame with monetary columns cast to double,
as reporting tools expect. Jobs that write output also take an ``output_dir``, which defaults to a
temporary directory that exists for the lifetime of the application.

Each job module has a companion ``*_sql`` module with equivalent DuckDB queries. The tests compare
job output against these reference queries.
"""

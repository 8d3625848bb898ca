"""Built-in jobs that run on a directory of drug-release tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that write output also take
``output``, which defaults to a directory under ``spark.checkpoint.dir``. The ``*_sql`` modules
contain equivalent DuckDB queries that the tests use as reference implementations.
"""

"""Predefined jobs and reports over a directory of replication tables.

Each takes ``(spark, data_dir)`` and returns a DataFrame; ``warehouse`` describes the tables. A job
writes its output to a new directory under ``spark.checkpoint.dir`` and returns that output.
The ``*_sql`` modules provide equivalent DuckDB SQL queries as an independent check.
"""

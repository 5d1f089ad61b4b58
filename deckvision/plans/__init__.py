"""Spark jobs. Each applies operators to the tables in a data directory and returns its main result.

Jobs are called as ``job(spark, data_dir)``. Jobs that also write tables accept an ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``. Each ``*_sql`` module holds
DuckDB SQL reference queries that the tests compare with the corresponding job module's results.
"""

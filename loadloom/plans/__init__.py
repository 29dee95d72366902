"""Predefined jobs that run on a data directory.

Each job takes a SparkSession and the directory of input tables, and returns a DataFrame. Jobs that
also write tables, models or reports accept an `output_dir`, which defaults to a new directory
under `spark.checkpoint.dir`.

The `*_sql` modules contain DuckDB SQL reference implementations that the tests compare against.
"""

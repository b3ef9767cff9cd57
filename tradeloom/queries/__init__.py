"""Built-in queries over a directory of Parquet tables. Each takes `(spark, data_dir)` and returns a DataFrame.

Queries that run a job write its output to a new directory under `spark.checkpoint.dir` and read the result
back. Where a query can be expressed in SQL, a constant named after it holds the equivalent DuckDB SQL, and
the tests compare the two results.
"""

"""Predefined queries over a directory of Parquet tables.

Every query is a function of `(spark, data_dir)` that returns a DataFrame. Queries that run a job
write its output to a new directory under `spark.checkpoint.dir`; call the job directly to choose
the location. Each module has a companion `*_sql` module with equivalent queries in DuckDB SQL.
"""

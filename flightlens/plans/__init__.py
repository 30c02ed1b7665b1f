"""Ready-made queries over a folder of tables, and the batch jobs.

Each query is a function ``(spark, base_dir) -> DataFrame`` that reads the
tables it needs from ``base_dir`` (one ``<name>.parquet`` per table) and
returns a lazy DataFrame.  Many carry a reference SQL text (DuckDB dialect,
tables as views under their names) that states the same result declaratively
and serves as an independent check.
"""

"""Ready-to-run jobs and reports over a table folder: each takes ``(spark, folder)`` and
returns a DataFrame. Where a result can be stated in plain SQL, the SQL is kept beside the
job as a constant, for DuckDB or any SQL engine over the same tables."""

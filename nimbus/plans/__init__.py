"""Named jobs over a tables folder: each takes ``(spark, tables_dir)`` and
returns the job's result as a DataFrame."""

"""End-to-end jobs. Functions taking ``(spark, tables_dir)`` read the stored tables from
``tables_dir`` and return the job's result as a DataFrame."""

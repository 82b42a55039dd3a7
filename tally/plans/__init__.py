"""Named jobs. Each is a function of ``(spark, tables_dir)`` that reads the
stored tables in ``tables_dir`` and returns its result as a DataFrame."""

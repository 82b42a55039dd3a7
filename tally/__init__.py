"""tally: counting and querying lines, words, messages and records with Spark.

The library is a set of functions from DataFrame to DataFrame built on Spark's
own operators (DataFrame API, Spark SQL and Structured Streaming), so the same
code serves a batch table, a replayed folder and a live micro-batch.

Sub-packages:

* ``functions`` - column expressions: line and word splitting, interval starts,
  strict JSON checks.
* ``operators`` - keyed counts, interval and sliding counts, previews, top-k,
  running totals, approximate distinct counts and frequent items.
* ``sources`` - line tables and folders, message-bus records, JSON user
  records, catalog tables and JDBC databases.
* ``streaming`` - long-running jobs: per-batch counts, stateful totals,
  message decoding, landing and database upserts.
* ``plans`` - the named jobs, each a function of ``(spark, tables_dir)``.
* ``config`` - the session settings the jobs are designed for at scale.

Command lines: ``python -m tally <module>.<job> TABLES_DIR`` runs one job;
``python -m tally.watch FOLDER`` runs the continuous line-count job on
landed line files until stopped.
"""

__version__ = "0.1.0"

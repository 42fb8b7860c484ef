"""Predefined queries. Each takes ``(spark, tables_dir)`` and returns a DataFrame.

A plan runs operators and jobs on the warehouse tables, using the dates in ``schedule``. The
warehouse is read-only: job output goes to a new folder under the session's
``spark.checkpoint.dir``. To use custom dates and folders, call the job directly.

Where a plan can be expressed in SQL, the adjacent ``<plan>.sql`` holds a DuckDB reference query,
and the tests compare the plan's output against it.
"""

"""Named queries that run each job against the tables in a data directory.

Every public function in this package's query modules takes ``(spark, data_dir)`` and returns a DataFrame.
Additional parameters are keyword-only and have defaults. Jobs that write output use a new directory under
``spark.checkpoint.dir``. If a query's result with those defaults can be expressed in plain SQL,
``sql/<name>.sql`` provides a DuckDB reference query that the tests compare it against.
"""

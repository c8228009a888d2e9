"""Every job and operator, exposed as a function of ``(spark, data_dir)`` over a recorded capture.

``data_dir`` contains the tables defined in ``tickloom.sources.tables``. Queries write only to
scratch space under ``spark.checkpoint.dir``. If a query ``name`` can be expressed in SQL, the
constant ``NAME_SQL`` holds the DuckDB reference query that the tests compare it against.
"""

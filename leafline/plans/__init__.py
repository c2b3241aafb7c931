"""Predefined queries over a data directory.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write output also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``. For a module ``x``,
``x_sql`` holds DuckDB reference SQL for its exact queries, and the tests compare the two.
"""

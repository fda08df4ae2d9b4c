"""Predefined queries over a folder of Parquet tables, each a function of ``(spark, data_dir)``.

Queries that write results use a new folder under ``spark.checkpoint.dir``; call the jobs in
``ledgerlens.plans`` to choose the output location. Queries expressible in plain SQL have a DuckDB
reference query in a constant next to the function, and the tests compare the two results.
"""

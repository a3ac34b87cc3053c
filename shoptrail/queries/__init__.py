"""Predefined queries over a folder of the shop's input tables.

Every query is a function of ``(spark, data_dir)``. Queries that write data use a new folder under
``spark.checkpoint.dir`` and return the data read back from it. Queries expressible in SQL have a
DuckDB reference statement named ``<QUERY>_SQL`` in the same module, and the tests compare the two.
"""

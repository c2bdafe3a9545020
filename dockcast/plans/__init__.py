"""Predefined queries over a folder of feed tables, each a function of ``(spark, data_dir)``.

Queries that run a job use a scratch warehouse and do not modify the folder. Where a query can be
expressed in plain SQL, a constant named ``<QUERY>_SQL`` holds the DuckDB reference statement that
the tests compare it against.
"""

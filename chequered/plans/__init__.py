"""Predefined queries over a directory of standard tables, each called as ``query(spark, data_dir)``.

Queries that write output also take ``output_dir``, which defaults to a scratch directory that exists
for the lifetime of the application. Each ``*_sql`` module holds the DuckDB reference SQL for the
queries in its sibling module, and the tests compare the results of the two.
"""

"""Predefined queries: each takes a SparkSession and a folder of tables, and returns a DataFrame.

They run the library with the default settings in ``config``. Any output files go to the
application's scratch folder. Each ``*_sql`` module implements the corresponding queries in plain
DuckDB SQL, which the tests use as a reference.
"""

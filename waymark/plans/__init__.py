"""Named queries: each takes a SparkSession and a directory of raw tables and returns a DataFrame.

Queries that write data also accept an output directory, which defaults to a scratch directory.
Each query module has a companion ``*_sql`` module with equivalent queries in plain DuckDB SQL.
"""

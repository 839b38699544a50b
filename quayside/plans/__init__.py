"""Queries over the Parquet tables in a folder. Each takes ``(spark, folder)`` and returns a DataFrame.

Each ``*_sql`` module holds the equivalent DuckDB SQL for its sibling module; the tests compare their results.
"""

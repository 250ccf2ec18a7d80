"""Predefined queries. Each takes a SparkSession and a dataset folder, and returns a DataFrame.

Queries that wrap a job run it with a scratch output folder and return one of its output tables.
The ``*_sql`` modules provide equivalent DuckDB SQL as a reference for the tests.
"""

"""Predefined reports: each function takes a SparkSession and a data folder and returns a DataFrame.

Queries apply the packaged settings to the tables in ``riskframe.sources.tables``. Any output is
written to a new folder in the session's shared scratch space. To use custom settings or output
folders, call the underlying operators and plans directly.

The ``sql`` folder holds DuckDB SQL reference implementations of most queries, used by the tests.
"""

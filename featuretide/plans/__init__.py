"""Named queries: each takes ``(spark, data_dir)`` and runs on the standard tables in that directory.

The ``*_sql`` modules provide independent DuckDB SQL reference implementations for the tests.
"""

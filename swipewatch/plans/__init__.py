"""The batch jobs. Each takes a session and a data folder, wires operators to tables, and returns its result.

Every module has a ``_sql`` twin with the same results stated in plain SQL for DuckDB, which the tests compare
the jobs with.
"""

"""Structured Streaming jobs. On restart, each resumes from its output directory without writing duplicates.

Each job module has a companion ``_sql`` module with DuckDB reference queries, which the tests compare against
the jobs' final output.
"""

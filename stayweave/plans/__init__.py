"""Runnable jobs and reports.

Every public function takes a session and a source, which is either a `Config` or a directory of
Parquet tables, and returns a DataFrame. Each plan module has a matching `*_sql` module with
equivalent DuckDB queries, which the tests use as an independent reference implementation.
"""

"""Predefined queries over an export of the shop's tables or a live warehouse (see ``ordermill.sources.dataset``).

Each query takes a SparkSession and the export directory and returns a DataFrame. Queries that run a job use a fresh
warehouse under the shared working directory and return the job's output; the export is never modified. Each module has
a companion ``*_sql`` module with independent DuckDB SQL reference queries used by the tests.
"""

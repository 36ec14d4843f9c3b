"""Helpers for comparing a DataFrame's column names, types and rows with a DuckDB query result."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

from ordermill.sources.dataset import TABLES

_SPARK_TYPES = {"varchar": "string", "timestamp": "timestamp_ntz", "integer": "int"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with the tables in ``data_dir`` registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
    return connection


def fetch(data_dir: str, sql: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    with connect(data_dir) as connection:
        relation = connection.sql(sql)
        types = [str(data_type).lower() for data_type in relation.types]
        expected_dtypes = [
            (name, _SPARK_TYPES.get(dtype, dtype))
            for name, dtype in zip(relation.columns, types)
        ]
        expected = relation.fetchall()
    assert actual.dtypes == expected_dtypes, f"{actual.dtypes} != {expected_dtypes}"

    rows = [tuple(row) for row in actual.collect()]
    actual_counts, expected_counts = (
        Counter(map(_mask_floats, side)) for side in (rows, expected)
    )
    unexpected = list(actual_counts - expected_counts)
    missing = list(expected_counts - actual_counts)
    assert (
        not unexpected and not missing
    ), f"surplus rows: {unexpected[:3]}, missing rows: {missing[:3]}"
    if "double" in types:
        for row, expected_row in zip(
            *(
                sorted(side, key=lambda row: repr(_mask_floats(row)))
                for side in (rows, expected)
            )
        ):
            float_pairs = [
                (a, b) for a, b in zip(row, expected_row) if isinstance(a, float)
            ]
            assert all(
                math.isclose(a, b, rel_tol=1e-12) for a, b in float_pairs
            ), f"{row} != {expected_row}"


def _mask_floats(row: tuple) -> tuple:
    return tuple("a double" if isinstance(value, float) else value for value in row)

from __future__ import annotations

import duckdb
import pytest

from ordermill.llm import queries, queries_sql


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.substring_dedup, queries_sql.SUBSTRING_DEDUP),
        (queries.jaccard_join, queries_sql.JACCARD_JOIN),
    ],
    ids=["substring_dedup", "jaccard_join"],
)
def test_query_matches_reference_sql(spark, data_root, query, sql):
    data_dir = data_root / "sf0.1"
    with duckdb.connect() as connection:
        connection.read_parquet(str(data_dir / "documents.parquet")).create_view(
            "documents"
        )
        sql_result = connection.sql(sql)
        columns = sql_result.columns
        expected = sorted(sql_result.fetchall())
    result = query(spark, str(data_dir))
    assert (result.columns, sorted(result.collect())) == (columns, expected)

"""Compare every built-in query expressible in SQL against its reference SQL on a variety of datasets."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from ordermill.cli import get_builtin_queries
from ordermill.plans import (
    ingestion_sql,
    live_sql,
    loads_sql,
    monitoring_sql,
    quality_sql,
    sales_sql,
    upkeep_sql,
)
from tests.awkward_tables import write_edge_case_tables, write_empty_tables
from tests.compare import assert_matches_sql, get_physical_plan

QUERIES = get_builtin_queries()
SQL = {
    name: getattr(module, name.upper())
    for module in (
        ingestion_sql,
        live_sql,
        loads_sql,
        monitoring_sql,
        quality_sql,
        sales_sql,
        upkeep_sql,
    )
    for name in QUERIES
    if hasattr(module, name.upper())
} | {
    "sql_query": sales_sql.ONLINE_SALES_BY_CITY,
    "stream_replay": ingestion_sql.REPLAYED_MESSAGES,
    "price_lookup": loads_sql.LIST_PRICES,
    "table_sizes": quality_sql.TABLE_ROW_COUNTS,
    "layout_warehouse": upkeep_sql.LAID_OUT_ORDERS,
    "stream_bounded_catchup": upkeep_sql.MESSAGE_OUTCOMES,
}
# Columns that cannot be expressed in SQL are covered by other tests.
COLUMNS_NOT_IN_SQL = {
    "stream_replay": ["topic_partition"],
    "price_lookup": ["unit_price"],
    "table_sizes": ["file_count", "size_bytes"],
    "layout_warehouse": ["data_file"],
    "stream_bounded_catchup": ["batch_no"],
}


def check(spark, folder: str, name: str) -> None:
    result_df = QUERIES[name](spark, folder)
    assert not re.search(
        "NestedLoop|Cartesian|EvalPython", get_physical_plan(result_df)
    )
    if name in SQL:
        assert_matches_sql(
            result_df.drop(*COLUMNS_NOT_IN_SQL.get(name, [])), folder, SQL[name]
        )
    else:
        result_df.collect()


@pytest.fixture(scope="module")
def outcomes(request, spark, data_root, tmp_path_factory):
    """Yield futures for the selected query checks, run concurrently because each leaves most cores idle."""
    edge_case_dir = tmp_path_factory.mktemp("awkward")
    empty_dir = tmp_path_factory.mktemp("empty")
    write_edge_case_tables(edge_case_dir)
    write_empty_tables(empty_dir)
    folders = {
        "sample": data_root / "sf0.001",
        "odd": data_root / "odd",
        "awkward": edge_case_dir,
        "empty": empty_dir,
    }
    sessions = {export: spark.newSession() for export in folders}
    # Use the edge-case dataset to also exercise the code paths for tables too large to broadcast.
    sessions["awkward"].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["export"], case["name"]): pool.submit(
                check,
                sessions[case["export"]],
                str(folders[case["export"]]),
                case["name"],
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("export", ["sample", "odd", "awkward", "empty"])
@pytest.mark.parametrize("name", SQL)
def test_query_matches_reference_sql(outcomes, data_root, name, export):
    if export == "odd" and not (data_root / export).exists():
        pytest.skip("there is no copy of the sample tables with nulls and repeats")
    outcomes[export, name].result()


@pytest.mark.parametrize("export", ["awkward", "empty"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL])
def test_query_without_reference_sql_runs_successfully(outcomes, name, export):
    outcomes[export, name].result()

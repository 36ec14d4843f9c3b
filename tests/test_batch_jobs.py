"""Tests for batch job outputs, idempotency and failure recovery."""

from __future__ import annotations

import json
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from ordermill import Dataset
from ordermill.functions.times import utc_now
from ordermill.jobs import catalog, loads, maintenance
from ordermill.jobs.chain import validate_warehouse
from ordermill.jobs.daily_revenue import DailyRevenue
from ordermill.jobs.dashboard import publish_snapshot
from ordermill.jobs.validation import read_report, validate
from ordermill.operators.checks import MERGE_TASK
from ordermill.plans import loads_sql
from ordermill.schemas import ANALYTICS, EVENTS, INVENTORY, LINES, ORDERS, TASK_RUNS
from tests.awkward_tables import write_edge_case_tables
from tests.builders import (
    NOW,
    SOLD,
    time_at,
    to_multiset,
    crash_before_commit,
    make_event,
    make_df,
    order,
    make_payload,
    rows_read,
)
from tests.compare import assert_matches_sql


@pytest.fixture
def data(spark, tmp_path) -> Dataset:
    write_edge_case_tables(tmp_path)
    return Dataset(spark, str(tmp_path))


def test_batch_load_is_retryable_and_idempotent(warehouse, data):
    extract = data["orders_extract"]
    warehouse.analytics.replace(data["orders_analytics"])
    with crash_before_commit("orders_analytics"):
        loads.load_extract(warehouse, extract)
    assert to_multiset(warehouse.analytics.read()) == to_multiset(
        data["orders_analytics"]
    )
    for _ in range(2):
        loads.load_extract(warehouse, extract)
    assert_matches_sql(warehouse.analytics.read(), data.folder, loads_sql.BATCH_LOAD)
    assert to_multiset(
        warehouse.rejected_extract_rows.read().drop("reason")
    ) == to_multiset(extract.filter("id IS NULL"))


def test_batch_load_creates_target_table(warehouse, data):
    loads.load_extract(warehouse, data["orders_extract"].filter("batch_no = 2"))
    assert (
        to_multiset(warehouse.analytics.read())
        == to_multiset(warehouse.staged_orders.read())
        != to_multiset([])
    )


def test_append_sales_skips_already_loaded_batches(warehouse, data):
    loads.append_sales(warehouse, data["orders_extract"].filter("batch_no < 10"))
    loads.append_sales(warehouse, data["orders_extract"])
    assert_matches_sql(warehouse.sales.read(), data.folder, loads_sql.APPEND_SALES_FACT)


def test_inventory_csv_load_is_idempotent(warehouse, data):
    warehouse.inventory.replace(data["inventory"])
    for _ in range(2):
        loads.load_inventory(warehouse, data.delivered_lines("inventory").read())
    assert_matches_sql(
        warehouse.inventory.read(), data.folder, loads_sql.LOAD_INVENTORY_CSV
    )
    rejects = warehouse.rejected_lines.read()
    assert set(to_multiset(rejects, "file_name", "line_no").values()) == {1}
    assert {row.reason.split(":")[0] for row in rejects.collect()} == {
        "field_count",
        "unreadable",
        "constraint",
    }


def test_stock_is_preserved_if_omitted_nulled_if_empty_and_rejected_if_whitespace(
    spark, warehouse
):
    existing_rows = [(key, "Mug", None, Decimal(5), 7, SOLD, SOLD) for key in (1, 2, 3)]
    warehouse.inventory.replace(make_df(spark, INVENTORY, existing_rows))
    lines = ["header", "1,Mug,,5", "2,Mug,,5,", "3,Mug,,5,  ", "4,Mug,,5"]
    loads.load_inventory(
        warehouse,
        make_df(spark, LINES, [("file", n, line) for n, line in enumerate(lines, 1)]),
    )
    expected = [
        (1, 7, SOLD, NOW),
        (2, None, SOLD, NOW),
        (3, 7, SOLD, SOLD),
        (4, 0, NOW, NOW),
    ]
    assert to_multiset(
        warehouse.inventory.read(),
        "product_id",
        "stock_quantity",
        "created_at",
        "updated_at",
    ) == to_multiset(expected)


def test_union_of_valid_and_invalid_orders_equals_input(warehouse, data):
    loads.split_valid_orders(warehouse, data["orders_analytics"])
    outputs = [
        to_multiset(table.read(), *ANALYTICS.names)
        for table in (warehouse.fit_orders, warehouse.unfit_orders)
    ]
    assert all(outputs) and outputs[0] + outputs[1] == to_multiset(
        data["orders_analytics"]
    )


def test_in_place_deduplication_accounts_for_each_row_exactly_once(warehouse, data):
    def deduplicate():
        maintenance.deduplicate_orders(
            warehouse.orders.read(), warehouse.orders, warehouse.removed_orders
        )

    warehouse.orders.replace(data["prod_orders"])
    with crash_before_commit("orders"):
        deduplicate()
    assert to_multiset(warehouse.orders.read()) == to_multiset(data["prod_orders"])
    deduplicate()
    deduplicate()
    removed_rows = [
        row[:-1]
        for row in warehouse.removed_orders.read().collect()
        for _ in range(row.copies)
    ]
    assert to_multiset(warehouse.orders.read()) + to_multiset(
        removed_rows
    ) == to_multiset(data["prod_orders"])
    assert set(to_multiset(warehouse.orders.read(), "order_id").values()) == {1}


def test_rebuild_overwrites_previous_output(warehouse, data):
    for _ in range(2):
        maintenance.rebuild_orders(warehouse, data["orders_events"])
    assert_matches_sql(
        warehouse.rebuilt_orders.read(), data.folder, loads_sql.REBUILD_ORDERS_FROM_RAW
    )


def test_compaction_derives_file_count_from_data_size(warehouse, data):
    raw = warehouse.table("raw/events", EVENTS)
    raw.append(data["orders_events"].repartition(20))
    maintenance.compact_events(raw.read(), raw, file_bytes=30_000)
    assert 1 < len(raw.read().inputFiles()) < 10
    maintenance.compact_events(raw.read(), raw)
    assert len(raw.read().inputFiles()) == 1
    assert_matches_sql(
        raw.read(),
        data.folder,
        f"SELECT * EXCLUDE copies FROM ({loads_sql.COMPACT_RAW_EVENTS})",
    )


def test_refresh_is_incremental_and_updates_only_affected_dates(spark, warehouse):
    days = [SOLD + timedelta(days=offset) for offset in range(3)]
    daily_revenue = DailyRevenue(warehouse)
    daily_revenue.refresh(
        make_df(
            spark,
            ORDERS,
            [
                order(1, sold_at=days[0]),
                order(2, sold_at=days[1], ingested_at=time_at(0)),
            ],
        )
    )
    late_orders = [
        order(key, sold_at=day, ingested_at=time_at(1))
        for key, day in ((3, days[1]), (4, days[2]))
    ]
    for _ in range(2):
        daily_revenue.refresh(
            make_df(
                spark,
                ORDERS,
                [order(2, sold_at=days[1], ingested_at=time_at(0)), *late_orders],
            )
        )
    expected_metrics = [(1, 10, 0, 0), (2, 20, 1, 10), (1, 10, 1, 10)]
    assert to_multiset(daily_revenue.read()) == to_multiset(
        (day.date(), *row) for day, row in zip(days, expected_metrics)
    )


def test_future_dated_order_does_not_cause_refresh_to_skip_new_orders(spark, warehouse):
    orders = [
        order(1, ingested_at=time_at(0)),
        order(2, ingested_at=NOW + timedelta(days=9)),
    ]
    daily_revenue = DailyRevenue(warehouse)
    daily_revenue.refresh(make_df(spark, ORDERS, orders))
    all_orders = make_df(spark, ORDERS, [*orders, order(3, ingested_at=time_at(1))])
    for cutoff, expected_count in ((NOW, 2), (NOW + timedelta(days=10), 3)):
        daily_revenue.refresh(all_orders, cutoff)
        assert to_multiset(daily_revenue.read(), "order_count") == to_multiset(
            [(expected_count,)]
        )


def test_snapshot_overwrites_previous_output_and_respects_time_range(warehouse, data):
    for time_range, days in (("30d", 30), ("24h", 1)):
        snapshot = publish_snapshot(warehouse, *data.star(), NOW, time_range)
        assert snapshot.filter("panel = 'kpis'").count() == 1
        assert snapshot.agg({"order_date": "min"}).first()[0] == NOW.date() - timedelta(
            days=days
        )
    with pytest.raises(ValueError, match="24h, 7d, 30d"):
        publish_snapshot(warehouse, *data.star(), NOW, "1y")


def test_warning_does_not_fail_validation(spark, warehouse):
    warehouse.events.append(
        make_df(spark, EVENTS, [make_event(1, make_payload(1), time_at(-1))])
    )
    warehouse.orders.append(
        make_df(spark, ORDERS, [order(1, quantity=10**18 + 1, price="0.01")])
    )
    warehouse.task_runs.append(
        make_df(
            spark, TASK_RUNS, [(MERGE_TASK, "SUCCEEDED", time_at(0), time_at(2), None)]
        )
    )
    report = validate_warehouse(warehouse)

    assert (
        report.passed
        and Path(report.path).name == "validate_report_20250901_120000.json"
    )
    saved_report = json.loads(Path(report.path).read_text(), parse_float=Decimal)
    assert list(saved_report) == ["timestamp", "checks", "summary", "status"]
    assert [check["status"] for check in saved_report["checks"].values()] == [
        "PASS",
        "PASS",
        "PASS",
        "WARN",
        "PASS",
    ]
    assert [
        issue["issue_count"]
        for issue in saved_report["checks"]["data_quality"]["issues"]
    ] == [0, 0, 0]
    assert (
        saved_report["checks"]["task_status"]["last_completed"]
        == "2025-09-01T11:00:02.000000"
    )
    assert saved_report["summary"]["total_revenue"] == Decimal("10000000000000000.01")
    assert validate_warehouse(warehouse).path != report.path


@pytest.mark.parametrize(
    "damage",
    [Path.unlink, lambda path: path.write_text("corrupted on purpose for the test")],
)
def test_unreadable_table_fails_only_dependent_checks(spark, data, tmp_path, damage):
    damage(tmp_path / "prod_orders.parquet")
    readers = [
        data.source(name).read for name in ("orders_events", "prod_orders", "task_runs")
    ]
    report = validate(spark, *readers, NOW, str(tmp_path / "reports"))
    row = read_report(spark, report.path).first()
    assert (row.counts_status, row.duplicates_status, row.prod_count) == (
        "ERROR",
        "ERROR",
        None,
    )
    assert (row.quality_status, row.activity_status, row.status) == (
        "FAIL",
        "PASS",
        "FAIL",
    )
    assert "prod_orders" in report.content["checks"]["duplicates"]["message"]


def test_row_count_check_includes_null_and_duplicate_ids_without_extra_scan(
    spark, warehouse
):
    warehouse.events.append(
        make_df(
            spark,
            EVENTS,
            [make_event(1, make_payload(1)), make_event(1, None), (None,) * 6],
        )
    )
    warehouse.orders.append(
        make_df(spark, ORDERS, [order(1), order(1), order(None), (None,) * 7])
    )
    with rows_read(warehouse.events) as events_read, rows_read(
        warehouse.orders
    ) as orders_read:
        checks = validate_warehouse(warehouse).content["checks"]
    assert list(checks) == [
        "raw_vs_prod_counts",
        "duplicates",
        "data_quality",
        "recent_activity",
        "task_status",
    ]
    assert checks["raw_vs_prod_counts"] == {
        "raw_count": 3,
        "prod_count": 4,
        "difference": -1,
        "status": "FAIL",
    }
    # The summary and the duplicates check scan both tables; the quality and activity checks scan only the events.
    assert (events_read.value, orders_read.value) == (4 * 3, 2 * 4)


def test_row_count_check_passes_on_empty_tables_and_runs_when_summary_fails(
    spark, warehouse, tmp_path
):
    def run_count_check(read_orders) -> tuple:
        report = validate(
            spark,
            warehouse.events.read,
            read_orders,
            warehouse.task_runs.read,
            NOW,
            str(tmp_path),
        ).content
        return (
            report["summary"].get("status"),
            *report["checks"]["raw_vs_prod_counts"].values(),
        )

    assert run_count_check(warehouse.orders.read) == (None, 0, 0, 0, "PASS")
    assert run_count_check(
        lambda: make_df(spark, ORDERS, [order(1)]).drop("quantity")
    ) == ("ERROR", 0, 1, -1, "FAIL")


def test_missing_table_is_reported_as_error_not_empty(warehouse):
    warehouse.events.create()
    checks = validate_warehouse(warehouse).content["checks"]
    assert (
        checks["raw_vs_prod_counts"]["status"],
        checks["data_quality"]["status"],
    ) == ("ERROR", "PASS")


def test_catalog_tables_apply_defaults_and_reflect_overwrites(spark, warehouse):
    catalog.set_up_catalog(warehouse, "shop_")
    spark.sql(
        "INSERT INTO shop_prod.inventory (product_id, product_name, unit_price) VALUES (1, 'Mug', 5)"
    )
    catalog.set_up_catalog(warehouse, "shop_")
    product = warehouse.inventory.read().first()
    assert product.stock_quantity == 0 and abs(
        product.created_at - utc_now()
    ) < timedelta(minutes=5)
    with pytest.raises(Exception, match="EXCEED_LIMIT_LENGTH"):
        spark.sql(
            "INSERT INTO shop_prod.customers (customer_id, name, email) VALUES (1, repeat('x', 256), '')"
        )

    warehouse.inventory.replace(warehouse.inventory.read().replace("Mug", "Cup"))
    assert to_multiset(
        spark.table("shop_prod.inventory"), "product_name"
    ) == to_multiset([("Cup",)])


@pytest.mark.parametrize(
    "value",
    ["x' OR '1' = '1", "\\' OR true --", ":other", "${spark.app.name}", "{orders}"],
)
def test_sql_parameters_are_bound_as_literals(spark, value):
    # The parameter values are synthetic SQL injection attempts.
    words = make_df(spark, "word string", [(value,), ("another",)])
    result = catalog.run_sql(
        spark,
        "SELECT * FROM words WHERE word = :word",
        {"words": words},
        {"word": value},
    )
    assert to_multiset(result) == to_multiset([(value,)])


def test_run_sql_propagates_query_errors(spark):
    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        catalog.run_sql(spark, "SELECT * FROM nowhere", {})

"""Tests for the main queries against hand-calculated results on a small dataset."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from ordermill.plans import monitoring, quality, sales
from ordermill.sources.dataset import TABLES
from tests.builders import (
    SOLD,
    arrow_table,
    time_at,
    to_multiset,
    make_event,
    message,
    order,
    make_payload,
)

JUST_TOO_OLD = datetime(2025, 8, 24, 23, 59, 59, 999_999)
WEEK_START = datetime(2025, 8, 25)
MONTH_START = datetime(2025, 8, 2, 12)
TOMORROW = datetime(2025, 9, 2)
MERGE_TASK_NAME = "INGEST_ORDERS_TASK"
TASK_STATES = ["FAILED", "SKIPPED", "FAILED", "SUCCEEDED", "FAILED"]

SAMPLE_TABLES = {
    "inventory": [
        (product_id, name, "Home", Decimal(99), stock, None, None)
        for product_id, name, stock in [
            (1000, "Mug", 12),
            (1001, "Mug", 0),
            (1002, "Lamp", None),
            (1003, "Rug", 5),
        ]
    ],
    "prod_orders": [
        order(1, quantity=2),
        order(1, quantity=2),
        order(2, quantity=4, price="2.50", sold_at=MONTH_START),
        order(3, product=1001, customer=2, price="50.00", sold_at=JUST_TOO_OLD),
        order(
            4, product=1002, customer=2, quantity=3, price="400.50", sold_at=WEEK_START
        ),
        order(5, product=1002, quantity=-1, price="400.50", sold_at=WEEK_START),
        order(6, product=7, customer=3, quantity=3, price="1000.01", sold_at=TOMORROW),
    ],
    "orders_analytics": [
        (1, 1, 1000, 2, Decimal(10), None, SOLD),
        (2, 1, 1000, 5, Decimal("2.50"), None, datetime(2025, 7, 31)),
        (8, None, None, 1, None, None, None),
    ],
    "topic_messages": [message(offset) for offset in (2, 3, 4, 5, 6)],
    "orders_events": [
        make_event(1, make_payload(1, quantity=2), time_at(0)),
        make_event(2, make_payload(2), time_at(179)),
        make_event(2, make_payload(2), time_at(180)),
        make_event(4, make_payload(1, quantity=9), time_at(240)),
        make_event(5, make_payload(9, unit_price=-1), None),
    ],
    "task_runs": [
        (MERGE_TASK_NAME, state, time_at(60 * minute), time_at(60 * minute + 1), None)
        for minute, state in enumerate(TASK_STATES)
    ],
}

EXPECTED_RESULTS = {
    # Revenue is 20 + 20 + 10 + 50 + 1201.50 - 400.50 + 3000.03; average quantity is 14 units / 7 rows.
    sales.kpis: [(7, Decimal("3901.03"), 3, 4, 2.0, "7", "$3,901.03")],
    # Products 1000 and 1001 tie on revenue. Products 7 (not in inventory) and 1003 (no sales) are excluded.
    sales.top_products: [
        (1, 1002, "Lamp", "Home", 2, 801, 2),
        (2, 1000, "Mug", "Home", 8, 50, 3),
        (3, 1001, "Mug", "Home", 1, 50, 1),
    ],
    sales.daily_orders: [
        (date(2025, 8, 25), 2, 801),
        (date(2025, 9, 2), 1, Decimal("3000.03")),
    ],
    # For product 1000, only order 2 is in the lookback window, so days of cover = 30 * 12 / 4.
    sales.stock_cover: [
        (1000, 12, 4, "selling", 90),
        (1001, 0, 1, "out", 0),
        (1002, None, 2, "unknown", None),
        (1003, 5, 0, "idle", None),
    ],
    monitoring.task_outages: [
        (MERGE_TASK_NAME, 1, time_at(0), time_at(180), 2, 2),
        (MERGE_TASK_NAME, 2, time_at(240), None, 1, 1),
    ],
    monitoring.reconcile_topic_to_raw: [
        (0, 1, 1, "expired"),
        (0, 2, 2, "repeated"),
        (0, 3, 0, "missing"),
        (0, 6, 0, "pending"),
    ],
    monitoring.reconcile_raw_to_prod: [
        (1, 2, 2, "matches"),
        (2, 2, 1, "differs"),
        (9, 1, 0, "missing"),
    ],
    monitoring.reconcile_batch_to_stream: [
        ("2025-08", "same", 1, 20, 40),
        ("2025-07", "different", 1, Decimal("12.50"), 10),
        ("2025-08", "stream_only", 3, 0, 851),
        ("2025-09", "stream_only", 1, 0, Decimal("3000.03")),
        ("unknown", "batch_only", 1, 0, 0),
    ],
    quality.check_counts: [(5, 7, -2, "FAIL")],
    quality.check_duplicates: [(1, 1, "FAIL")],
    quality.quality_issues: [
        ("NULL order_id", 0),
        ("NULL product_id", 0),
        ("Negative unit_price", 1),
    ],
    quality.check_activity: [(4, "PASS")],
}


@pytest.fixture(scope="module")
def export(tmp_path_factory) -> str:
    export_dir = tmp_path_factory.mktemp("shop")
    for name, rows in SAMPLE_TABLES.items():
        pq.write_table(arrow_table(TABLES[name], rows), export_dir / f"{name}.parquet")
    return str(export_dir)


@pytest.mark.parametrize("query", EXPECTED_RESULTS)
def test_query_matches_hand_calculated_results(spark, export, query):
    assert to_multiset(query(spark, export)) == to_multiset(EXPECTED_RESULTS[query])

"""Tests for partition pruning, SQL catalog visibility, archival and recovery in a live warehouse."""

from __future__ import annotations

from datetime import timedelta
from decimal import Decimal
from math import ceil
from pathlib import Path

import numpy as np
import pytest

from ordermill import Warehouse
from ordermill.jobs import catalog, loads, maintenance, recovery
from ordermill.jobs.archive import (
    archive_events,
    archive_messages,
    compact_consumed_batches,
)
from ordermill.jobs.recovery import recover
from ordermill.operators.events import screen_events
from ordermill.operators.history import build_order_versions
from ordermill.plans import quality, sales, upkeep
from ordermill.schemas import (
    ANALYTICS,
    CUSTOMERS,
    EVENTS,
    INVENTORY,
    LINES,
    MESSAGES,
    ORDERS,
)
from ordermill.streaming.consumer import Consumer
from ordermill.streaming.merge_task import MergeTask, UpsertTask
from tests.builders import (
    NOW,
    to_multiset,
    crash_before_commit,
    make_event,
    make_df,
    message,
    order,
    make_payload,
    rows_read,
)

# IDs this far apart fall into different range partitions.
ID_RANGE = 2**22


def days_ago(days: int):
    return NOW - timedelta(days=days)


def append_events(warehouse, *events) -> None:
    warehouse.events.append(make_df(warehouse.spark, EVENTS, events))


def list_parquet_files(table) -> set[Path]:
    return set(Path(table.path).glob("v*/**/*.parquet"))


def corrupt_files(files) -> None:
    """Corrupt the given files so that any job reading them fails."""
    assert files
    for file in files:
        file.write_text("corrupted on purpose for the test")


@pytest.fixture
def shop(spark, warehouse, monkeypatch) -> Warehouse:
    """Return a warehouse with 12 orders, each in a separate ID range and month partition."""
    monkeypatch.setattr("ordermill.sources.partitions._ROWS_PER_RANGE", 0.5)
    timestamps = [days_ago(40 * i) for i in range(12)]
    orders = [
        order(i * ID_RANGE, sold_at=timestamp, ingested_at=timestamp)
        for i, timestamp in enumerate(timestamps)
    ]
    warehouse.orders.replace(make_df(spark, ORDERS, orders))
    warehouse.customers.replace(
        make_df(spark, CUSTOMERS, [(1, "Ada", "", None, None, None, None)])
    )
    warehouse.inventory.replace(
        make_df(spark, INVENTORY, [(1000, "Mug", None, Decimal(10), 1, None, None)])
    )
    return warehouse


def test_recent_data_queries_prune_older_partitions(spark, shop):
    append_events(
        shop,
        *(make_event(age, "{}", days_ago(age)) for age in range(5)),
        make_event(9, "{}", None),
    )
    corrupt_files(
        [
            file
            for file in list_parquet_files(shop.orders)
            if "order_id_range=0/" not in str(file)
        ]
    )
    corrupt_files(
        [
            file
            for file in list_parquet_files(shop.events)
            if "=20250901/" not in str(file)
        ]
    )
    assert to_multiset(
        sales.recent_orders(spark, shop.root), "order_id"
    ) == to_multiset([(0,)])
    assert to_multiset(sales.daily_orders(spark, shop.root)) == to_multiset(
        [(NOW.date(), 1, 10)]
    )
    assert to_multiset(
        shop.orders.read_since("ingested_at", days_ago(1)), "order_id"
    ) == to_multiset([(0,)])
    assert quality.check_activity(spark, shop.root).first().events_last_hour == 1


@pytest.mark.parametrize(("task", "quantity"), [(MergeTask, 1), (UpsertTask, 7)])
def test_small_merge_reads_only_matching_id_partitions(spark, shop, task, quantity):
    unrelated_files = {
        file
        for file in list_parquet_files(shop.orders)
        if "order_id_range=5/" not in str(file)
    }
    corrupt_files(unrelated_files)
    order_ids = [5 * ID_RANGE, 5 * ID_RANGE + 1]
    append_events(
        shop,
        *(
            make_event(order_id, make_payload(order_id, quantity=7))
            for order_id in order_ids
        ),
    )
    task(shop).drain()
    partition_df = shop.orders.read_near(
        make_df(spark, "order_id long", zip(order_ids)), "order_id"
    )
    assert to_multiset(partition_df, "order_id", "quantity") == to_multiset(
        zip(order_ids, (quantity, 7))
    )
    assert len(unrelated_files) == 11 and unrelated_files < list_parquet_files(
        shop.orders
    )


def test_upsert_scans_orders_once_with_tied_events(spark, warehouse):
    older_orders = [
        order(order_id, sold_at=days_ago(400)) for order_id in range(2, 102)
    ]
    warehouse.orders.replace(make_df(spark, ORDERS, [order(1), *older_orders]))
    append_events(
        warehouse,
        make_event(1, make_payload(1, quantity=2)),
        make_event(1, make_payload(1, quantity=3)),
    )
    with rows_read(warehouse.orders) as rows_scanned:
        UpsertTask(warehouse).drain()
    assert len(older_orders) < rows_scanned.value < 2 * len(older_orders)
    assert to_multiset(warehouse.orders.read()) == to_multiset(
        [order(1, quantity=3, ingested_at=NOW), *older_orders]
    )


def test_upsert_updates_duplicates_across_partitions_and_preserves_null_ids_and_newer_orders(
    without_broadcasts, tmp_path
):
    warehouse = Warehouse(
        without_broadcasts, str(tmp_path / "warehouse"), clock=lambda: NOW
    )
    duplicates = [
        order(1),
        order(1, sold_at=None),
        order(1, sold_at=days_ago(400), ingested_at=days_ago(300)),
    ]
    warehouse.orders.replace(
        make_df(warehouse.spark, ORDERS, [*duplicates, order(None)])
    )
    append_events(warehouse, make_event(5, make_payload(2), days_ago(100)))
    UpsertTask(warehouse).drain()
    unchanged_files = {
        file
        for file in list_parquet_files(warehouse.orders)
        if "ingested_at_month=202505/" in str(file)
    }

    tied_events = [
        make_event(None, make_payload(1, quantity=quantity), None)
        for quantity in (4, 4, 3)
    ]
    append_events(
        warehouse,
        *tied_events,
        make_event(4, make_payload(2, quantity=9), days_ago(101)),
        make_event(6, None),
    )
    UpsertTask(warehouse).drain()
    expected = [
        *[order(1, quantity=4)] * 3,
        order(2, ingested_at=days_ago(100)),
        order(None),
    ]
    assert to_multiset(warehouse.orders.read()) == to_multiset(expected)
    assert unchanged_files and unchanged_files < list_parquet_files(warehouse.orders)
    assert to_multiset(warehouse.rejected_events.read(), "reason") == to_multiset(
        [("no_order",)]
    )


def test_sample_layout_limits_rows_scanned_per_lookup(spark, data_root):
    orders_pdf = (
        upkeep.layout_warehouse(spark, str(data_root / "sf0.1")).toArrow().to_pandas()
    )
    assert len(orders_pdf) >= 500 * orders_pdf.data_file.nunique()
    for column, max_scan_fraction in (
        ("sold_at", 0.1),
        ("ingested_at", 0.25),
        ("order_id", 0.25),
    ):
        file_stats = (
            orders_pdf.groupby("data_file")[column].agg(["min", "max", "size"]).dropna()
        )
        values = np.sort(orders_pdf[column].dropna())
        lookups_per_file = np.searchsorted(
            values, file_stats["max"], "right"
        ) - np.searchsorted(values, file_stats["min"])
        assert (lookups_per_file * file_stats["size"]).sum() / len(
            values
        ) <= max_scan_fraction * len(orders_pdf)


@pytest.mark.parametrize(
    ("ids", "folders"), [("id * 1000", range(5, 6)), ("xxhash64(id)", range(2, 21))]
)
def test_range_partitioning_adapts_to_sequential_and_random_ids(
    spark, warehouse, ids, folders
):
    orders_df = spark.range(20_000).selectExpr(f"{ids} AS order_id").to(ANALYTICS)
    warehouse.analytics.create()
    warehouse.analytics.append(orders_df.limit(0))
    warehouse.analytics.append(orders_df.coalesce(1))
    updates_df = make_df(
        spark, ANALYTICS, [(orders_df.tail(1)[0].order_id, 7, *[None] * 5)]
    )
    Warehouse(spark, warehouse.root).analytics.upsert(updates_df, ["order_id"])
    assert len(list_parquet_files(warehouse.analytics)) in folders
    assert to_multiset(
        warehouse.analytics.read().groupBy("customer_id").count()
    ) == to_multiset([(7, 1), (None, 19_999)])


def test_catalog_reflects_committed_writes_and_sql_inserts_are_merged(spark, shop):
    catalog.set_up_catalog(shop, "seen_")
    reopened_warehouse = Warehouse(spark, shop.root, shop.clock)
    assert (
        spark.table("seen_prod.orders").count() == 12
        and spark.table("seen_prod.customers").count() == 1
    )
    for quantity in (4, 5):
        insert_sql = "INSERT INTO seen_raw.orders_events (event_id, event_type, payload) VALUES ('by hand', 'edit', :text)"
        spark.sql(insert_sql, {"text": make_payload(0, quantity=quantity)})
        assert to_multiset(
            UpsertTask(reopened_warehouse).waiting(), "event_id", "change_action"
        ) == to_multiset([("by hand", "INSERT")])
        assert not UpsertTask(reopened_warehouse).drain().has_waiting()
        assert to_multiset(
            spark.table("seen_prod.orders").where("order_id = 0"), "quantity"
        ) == to_multiset([(quantity,)])
    loads.load_customers(
        reopened_warehouse,
        make_df(spark, LINES, [("file", 2, "2,Bo,bo@shop.example,,")]),
    )
    for name, table in catalog.get_declared_tables(shop).items():
        assert to_multiset(spark.table(f"seen_{name}")) == to_multiset(table.read())
    assert shop.customers.read().count() == 2


def test_compaction_leaves_one_file_per_partition_and_preserves_rows(spark, shop):
    unchanged_files = list_parquet_files(shop.orders)
    for order_id in (1, 2, 3):
        shop.orders.append(make_df(spark, ORDERS, [order(order_id)]))
    rows_before = to_multiset(shop.orders.read())
    maintenance.compact_partitions(shop.orders)
    assert to_multiset(shop.orders.read()) == rows_before
    assert (
        unchanged_files < list_parquet_files(shop.orders)
        and len(list_parquet_files(shop.orders)) == 13
    )


def test_archive_moves_only_consumed_events_and_is_safe_to_retry(warehouse):
    append_events(
        warehouse,
        make_event(1, make_payload(1), days_ago(9)),
        make_event(2, "{}", days_ago(8)),
        make_event(3, make_payload(3), days_ago(7)),
    )
    archive_events(warehouse, NOW)
    assert warehouse.archived_events.read().isEmpty()
    MergeTask(warehouse).drain()
    append_events(
        warehouse,
        make_event(4, make_payload(4), days_ago(9)),
        make_event(5, make_payload(5), None),
    )
    with crash_before_commit("orders_events"):
        archive_events(warehouse, NOW)

    for archived_offsets in ([1, 2], [1, 2, 4]):
        archive_events(warehouse, NOW)
        assert to_multiset(
            warehouse.archived_events.read(), "source_offset"
        ) == to_multiset(zip(archived_offsets))
        assert to_multiset(warehouse.events.read(), "source_offset") == to_multiset(
            zip({1, 2, 3, 4, 5} - {*archived_offsets})
        )
        MergeTask(warehouse).drain()
    assert to_multiset(warehouse.orders.read(), "order_id") == to_multiset(
        zip([1, 3, 4, 5])
    )
    assert (
        warehouse.rejected_events.read().count(),
        len(list_parquet_files(warehouse.events)),
    ) == (1, 2)


def test_superseded_version_is_listed_only_until_consumed(warehouse):
    append_events(warehouse, make_event(1, make_payload(1)))
    MergeTask(warehouse).drain()
    append_events(warehouse, make_event(2, make_payload(2)))
    maintenance.compact_events(warehouse.events.read(), warehouse.events)
    for expected_version_count in (2, 1):
        archive_events(warehouse, NOW)
        assert len(warehouse.events.folder.versions()) == expected_version_count
        MergeTask(warehouse).drain()
    assert to_multiset(warehouse.orders.read(), "order_id") == to_multiset(zip([1, 2]))


def test_compacts_consumed_batches_and_skips_pending_batches(warehouse):
    for offset in range(6):
        append_events(warehouse, make_event(offset, "{}"))
    MergeTask(warehouse).drain()
    append_events(warehouse, make_event(9, make_payload(9)))
    compact_consumed_batches(warehouse)
    assert (
        len(list_parquet_files(warehouse.events)),
        warehouse.events.read().count(),
    ) == (2, 7)
    MergeTask(warehouse).drain()
    assert (
        warehouse.orders.read().count(),
        warehouse.rejected_events.read().count(),
    ) == (1, 6)


def test_topic_offsets_stay_monotonic_after_archiving(spark, warehouse):
    offsets = [0, 2**40, 2**41]
    warehouse.topic.log.append(
        make_df(
            spark,
            MESSAGES,
            [message(offset, published_at=days_ago(9)) for offset in offsets],
        )
    )
    Consumer(warehouse, warehouse.topic).drain()
    archive_messages(warehouse, NOW)
    warehouse.topic.publish(make_df(spark, MESSAGES, [message(0)]))
    assert to_multiset(
        warehouse.archived_messages.read(), "topic_offset"
    ) == to_multiset(zip(offsets[:2]))
    assert min(to_multiset(warehouse.topic.read(), "topic_offset")) == (2**41,)
    assert Consumer(warehouse, warehouse.topic).drain().raw.read().count() == 4


def test_recovery_is_idempotent_after_failure_or_success(spark, shop):
    messages = [
        message(1, make_payload(1)),
        message(2, make_payload(2, customer_id=9, quantity=3)),
        message(3, "not json"),
    ]
    shop.topic.log.append(make_df(spark, MESSAGES, messages))
    append_events(
        shop, make_event(1, make_payload(1)), make_event(7, "{}"), make_event(7, "{}")
    )
    with crash_before_commit("orders"):
        recover(shop, shop.topic)
    landed_audit = (4, 12, 120, 1, 2, 0)
    merged_audit = (4, 14, 160, 1, 0, 1)
    assert to_multiset(recover(shop, shop.topic)) == to_multiset(
        [
            ("before", *landed_audit),
            ("landed", *landed_audit),
            ("merged", *merged_audit),
        ]
    )
    assert to_multiset(recover(shop, shop.topic).drop("stage")) == to_multiset(
        [merged_audit] * 3
    )
    assert to_multiset(shop.rejected_events.read(), "reason") == to_multiset(
        [("no_envelope",)] * 2
    )
    assert to_multiset(
        Consumer(shop, shop.topic).rejects.read(), "reason"
    ) == to_multiset([("not_json",)])


def test_recovery_parses_raw_events_once_and_merges_without_scanning_orders(
    spark, shop, monkeypatch
):
    shop.topic.log.append(
        make_df(
            spark, MESSAGES, [message(1, make_payload(1)), message(2, make_payload(2))]
        )
    )
    append_events(shop, make_event(1, make_payload(1)), make_event(7, "{}"))
    parsed_offsets = []

    def spy_screen_events(df):
        parsed_offsets.extend(df.select("source_offset").collect())
        return screen_events(df)

    monkeypatch.setattr("ordermill.operators.events.screen_events", spy_screen_events)
    with rows_read(shop.orders) as rows_scanned:
        recover(shop, shop.topic)
    assert to_multiset(parsed_offsets) == to_multiset(zip([1, 2, 7]))
    # Each audit scans the orders twice: once for the IDs and once for the other columns.
    assert rows_scanned.value == 2 * (12 + 12 + 14)


def test_standalone_and_recovery_audits_count_null_keys_and_duplicates(
    without_broadcasts, tmp_path
):
    spark = without_broadcasts
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), clock=lambda: NOW)
    customers = [
        (customer_id, "Ada", "", None, None, None, None) for customer_id in (1, 1, None)
    ]
    warehouse.customers.replace(make_df(spark, CUSTOMERS, customers))
    warehouse.inventory.replace(
        make_df(spark, INVENTORY, [(1000, "Mug", None, Decimal(10), 1, None, None)] * 2)
    )
    orphan_orders = [
        order(2, customer=None),
        order(2, product=None),
        order(3, product=7),
        order(4, product=7, customer=9),
    ]
    warehouse.orders.replace(
        make_df(
            spark,
            ORDERS,
            [order(1), order(1, quantity=None), order(None), *orphan_orders],
        )
    )
    messages = [
        message(1, make_payload(1)),
        message(2, make_payload(6)),
        message(2, make_payload(6)),
        message(3, None),
    ]
    warehouse.topic.log.append(make_df(spark, MESSAGES, messages))
    append_events(
        warehouse,
        make_event(1, make_payload(1)),
        make_event(None, make_payload(5), None),
        make_event(8, None),
    )

    initial_audit = (3, 7, 60, 3, 1, 4)
    landed_audit = (5, 7, 60, 1, 2, 4)
    merged_audit = (5, 9, 80, 1, 0, 4)
    assert to_multiset(recovery.audit(warehouse, warehouse.topic)) == to_multiset(
        [initial_audit]
    )
    assert to_multiset(recover(warehouse, warehouse.topic)) == to_multiset(
        [
            ("before", *initial_audit),
            ("landed", *landed_audit),
            ("merged", *merged_audit),
        ]
    )


def test_empty_warehouse_audit_returns_zeros_and_recovery_stages_run_standalone(
    spark, warehouse
):
    assert to_multiset(
        recover(warehouse, warehouse.topic).drop("stage")
    ) == to_multiset([(0,) * 6] * 3)
    warehouse.topic.log.append(make_df(spark, MESSAGES, [message(1, make_payload(1))]))
    recovery.recover_missing_messages(warehouse, warehouse.topic)
    recovery.merge_skipped_orders(warehouse)
    assert to_multiset(warehouse.orders.read()) == to_multiset(
        [order(1, ingested_at=NOW)]
    )


def test_audit_reports_actual_table_state_after_each_stage(
    spark, warehouse, monkeypatch
):
    append_events(warehouse, make_event(1, make_payload(1)))
    replacement_df = make_df(
        spark,
        EVENTS,
        [make_event(order_id, make_payload(order_id)) for order_id in (2, 3)],
    )
    monkeypatch.setattr(
        recovery,
        "merge_skipped_orders",
        lambda *_: warehouse.events.replace(replacement_df),
    )
    audits = to_multiset(
        recover(warehouse, warehouse.topic),
        "stage",
        "raw_rows",
        "order_rows",
        "missing_orders",
    )
    assert audits == to_multiset(
        [("before", 1, 0, 1), ("landed", 1, 0, 1), ("merged", 2, 0, 2)]
    )


def test_full_scans_of_raw_table_do_not_cache_payloads(spark, shop, monkeypatch):
    shop.topic.log.append(
        make_df(
            spark, MESSAGES, [message(1, make_payload(1)), message(2, make_payload(2))]
        )
    )
    append_events(shop, make_event(1, make_payload(1)), make_event(7, "{}"))
    dataframe_cls = type(spark.range(0))
    cached_columns = set()
    monkeypatch.setattr(
        dataframe_cls, "persist", lambda df: cached_columns.update(df.columns) or df
    )
    audits_df = recover(shop, shop.topic)
    assert to_multiset(audits_df, "stage", "order_rows") == to_multiset(
        [("before", 12), ("landed", 12), ("merged", 14)]
    )
    maintenance.rebuild_orders(shop, shop.events.read())
    for orders_df in (
        shop.rebuilt_orders.read(),
        build_order_versions(shop.events.read()),
    ):
        assert to_multiset(orders_df, "order_id") == to_multiset([(1,), (2,)])
    assert not cached_columns & {"payload", "msg_value"}


def test_sample_topic_is_ingested_in_five_ordered_batches(spark, data_root):
    result_df = upkeep.stream_bounded_catchup(
        spark, str(data_root / "sf0.001")
    ).orderBy("topic_offset", "topic_partition")
    batch_numbers = [row.batch_no for row in result_df.collect()]
    assert batch_numbers == [
        1 + i // ceil(len(batch_numbers) / 5) for i in range(len(batch_numbers))
    ]

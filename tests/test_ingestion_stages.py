"""Tests for shutdown, crash recovery and reruns of the three ingestion stages. All malformed input is synthetic."""

from __future__ import annotations

import os
from decimal import Decimal
from itertools import groupby
from threading import Event

import pytest

from ordermill import Dataset
from ordermill.jobs.chain import ingest_and_report, ingest_files
from ordermill.operators.monitoring import consumer_lag
from ordermill.plans import ingestion_sql
from ordermill.schemas import COMMITS, EVENTS, MESSAGES, ORDER_RECORD, ORDERS
from ordermill.sources.csv_files import CsvFolder
from ordermill.streaming.consumer import Consumer, get_group_offsets
from ordermill.streaming.merge_task import MergeTask, UpsertTask
from ordermill.streaming.replay import Replay
from tests.awkward_tables import write_edge_case_tables
from tests.builders import (
    NOW,
    SOLD,
    time_at,
    to_multiset,
    crash_before_commit,
    make_event,
    make_df,
    message,
    order,
    make_payload,
)
from tests.compare import assert_matches_sql


def write_csv_file(folder, file_number: int, *lines: str) -> None:
    folder.mkdir(exist_ok=True)
    path = folder / f"orders {file_number} [é].csv"
    path.write_text("\n".join([",".join(ORDER_RECORD.names), *lines]))
    # Set modification times months apart and in reverse file name order.
    mtime = (9 - file_number) * 30 * 86400
    os.utime(path, (mtime, mtime))


def make_order_line(order_id, quantity) -> str:
    return f"{order_id},1000,1,{quantity},10.00,{SOLD}"


def publish(warehouse, *messages) -> None:
    warehouse.topic.log.append(make_df(warehouse.spark, MESSAGES, messages))


def append_raw_events(warehouse, *events) -> None:
    warehouse.events.append(make_df(warehouse.spark, EVENTS, events))


def test_keeps_first_valid_line_per_order_across_batches_crashes_and_replays(
    spark, warehouse, tmp_path
):
    folder = tmp_path / "delivered"
    files = CsvFolder(spark, str(folder))
    write_csv_file(
        folder,
        2,
        make_order_line(1, ""),
        make_order_line(1, "two"),
        make_order_line(1, 3),
        make_order_line(1, 4),
    )
    write_csv_file(folder, 3, make_order_line(1, 5), make_order_line(2, 1))
    with crash_before_commit("replay_batches"):
        ingest_files(warehouse, files, warehouse.topic, max_files=1)
    ingest_files(warehouse, files, warehouse.topic, max_files=1)
    write_csv_file(
        folder, 4, make_order_line(2, 9), make_order_line(3, 1), make_order_line(1, 3)
    )
    ingest_files(warehouse, files, warehouse.topic)

    assert to_multiset(warehouse.orders.read(), "order_id", "quantity") == to_multiset(
        [(1, 3), (2, 1), (3, 1)]
    )
    assert to_multiset(
        warehouse.rejected_lines.read(), "line_no", "reason"
    ) == to_multiset([(3, "unreadable:quantity")])
    assert to_multiset(warehouse.rejected_events.read(), "reason") == to_multiset(
        [("bad_fields:quantity",)]
    )
    replay = Replay(warehouse, files, warehouse.topic)
    assert to_multiset(replay.batches.read(), "sent", "failed") == to_multiset(
        [(3, 1), (2, 0), (3, 0)]
    )
    assert replay.status().items() >= {"sent": 8, "failed": 1, "running": False}.items()


@pytest.mark.parametrize(
    "failing_table", ["orders_events", "landing_messages", "consumer_batches"]
)
def test_consumer_is_exactly_once_after_crash_at_any_write(warehouse, failing_table):
    publish(warehouse, message(3), message(5, "not json"), message(9))
    with crash_before_commit(failing_table):
        Consumer(warehouse, warehouse.topic).drain()
    assert Consumer(warehouse, warehouse.topic).batches.read().isEmpty()
    publish(warehouse, message(12))
    consumer = Consumer(warehouse, warehouse.topic).drain()

    assert to_multiset(
        warehouse.events.read(), "source_offset", "created_at"
    ) == to_multiset([(3, NOW), (9, NOW), (12, NOW)])
    assert to_multiset(
        consumer.rejects.read(), "topic_offset", "msg_value", "reason"
    ) == to_multiset([(5, b"not json", "not_json")])
    assert to_multiset(consumer.totals()) == to_multiset([(0, 4, 3, 1, 14, 3, 12)])
    assert to_multiset(
        consumer_lag(warehouse.topic.read(), consumer.batches.read())
    ) == to_multiset([("landing", 0, 13, 13, 0, None)])


def test_consumer_group_starts_from_latest_commit_or_initial_end_offset(
    spark, warehouse
):
    commits = make_df(
        spark,
        COMMITS,
        [
            ("archive", 0, 9, time_at(0)),
            ("archive", 0, 2, time_at(1)),
            ("other", 1, 0, time_at(2)),
        ],
    )
    starting_offsets = get_group_offsets(commits, "archive")
    publish(warehouse, message(1), message(2), message(7, partition=1))
    Consumer(warehouse, warehouse.topic, "archive", starting_offsets).drain()
    publish(warehouse, message(8, partition=1), message(0, partition=2))
    archive = (
        Consumer(warehouse, warehouse.topic, "archive", starting_offsets).drain().raw
    )
    assert to_multiset(
        archive.read(), "source_partition", "source_offset"
    ) == to_multiset([(0, 2), (1, 8), (2, 0)])
    assert warehouse.events.read().isEmpty()


def test_stages_run_concurrently_until_stopped(warehouse):
    jobs = [Consumer(warehouse, warehouse.topic), MergeTask(warehouse)]
    queries = [job.start("100 milliseconds") for job in jobs]
    try:
        for offset in (1, 2):
            publish(warehouse, message(offset, make_payload(offset)))
            for query in queries:
                query.processAllAvailable()
                query.processAllAvailable()
        assert (
            jobs[0].status().items()
            >= {"running": True, "processed": 2, "error": None}.items()
        )
    finally:
        for job in jobs:
            job.stop()
    assert not any(job.status()["running"] for job in jobs)
    assert to_multiset(warehouse.orders.read(), "order_id") == to_multiset([(1,), (2,)])


def test_stop_waits_for_in_flight_batch(warehouse):
    batch_started = Event()

    class SignallingConsumer(Consumer):
        def process(self, batch, token):
            batch_started.set()
            super().process(batch, token)

    publish(warehouse, message(1), message(2))
    consumer = SignallingConsumer(warehouse, warehouse.topic)
    consumer.start()
    assert batch_started.wait(timeout=60)
    consumer.stop()
    assert consumer.status().items() >= {"running": False, "processed": 2}.items()
    assert Consumer(warehouse, warehouse.topic).drain().raw.read().count() == 2


def test_merge_task_records_runs_and_recovers_from_failure(spark, warehouse):
    warehouse.orders.replace(make_df(spark, ORDERS, [order(1), order(1)]))
    append_raw_events(
        warehouse,
        make_event(1, make_payload(1, quantity=7)),
        make_event(2, make_payload(2)),
        make_event(3, "{}"),
    )
    with crash_before_commit("orders"):
        MergeTask(warehouse).drain()
    with crash_before_commit("task_runs"):
        MergeTask(warehouse).drain()
    MergeTask(warehouse).drain()
    MergeTask(warehouse).drain()
    warehouse.events.replace(warehouse.events.read())
    MergeTask(warehouse).drain()

    assert to_multiset(warehouse.orders.read()) == to_multiset(
        [order(1), order(1), order(2, ingested_at=NOW)]
    )
    assert warehouse.rejected_events.read().count() == 1
    expected_runs = [
        ("FAILED", "crash made up for the test"),
        ("SUCCEEDED", None),
        ("SKIPPED", None),
    ]
    assert to_multiset(
        warehouse.task_runs.read(), "state", "error_message"
    ) == to_multiset(expected_runs)


def test_raw_table_rewrite_does_not_skip_or_reprocess_events(warehouse):
    append_raw_events(warehouse, make_event(1, "{}"))
    MergeTask(warehouse).drain()
    append_raw_events(warehouse, make_event(2, make_payload(2)))
    warehouse.events.replace(warehouse.events.read())
    append_raw_events(warehouse, make_event(3, make_payload(3)))
    MergeTask(warehouse).drain()
    assert to_multiset(warehouse.orders.read(), "order_id") == to_multiset([(2,), (3,)])
    assert warehouse.rejected_events.read().count() == 1


def test_upsert_applies_latest_event_and_is_atomic(spark, warehouse):
    warehouse.orders.replace(
        make_df(spark, ORDERS, [order(1), order(1, quantity=2), order(5)])
    )
    append_raw_events(
        warehouse,
        make_event(1, make_payload(1, quantity=3), time_at(0)),
        make_event(2, make_payload(2), time_at(0)),
    )
    UpsertTask(warehouse).drain()
    orders_before_crash = to_multiset(warehouse.orders.read())
    append_raw_events(
        warehouse,
        make_event(3, make_payload(1, quantity=4), time_at(1)),
        make_event(4, make_payload(2, quantity=8), None),
    )
    with crash_before_commit("orders"):
        UpsertTask(warehouse).drain()
    assert to_multiset(warehouse.orders.read()) == orders_before_crash

    UpsertTask(warehouse).drain()
    updated_order = order(1, quantity=4, ingested_at=time_at(1))
    assert to_multiset(warehouse.orders.read()) == to_multiset(
        [updated_order, updated_order, order(2, quantity=8), order(5)]
    )


def test_ingestion_pipeline_is_idempotent(warehouse):
    publish(
        warehouse,
        message(1, make_payload(1, quantity=2)),
        message(2, make_payload(1)),
        message(3),
        message(4, None),
    )
    expected_metrics = (4, 3, 2, 1, 1, Decimal(20), 1, 1, 0)
    assert to_multiset(ingest_and_report(warehouse, warehouse.topic)) == to_multiset(
        [expected_metrics]
    )
    assert to_multiset(ingest_and_report(warehouse, warehouse.topic)) == to_multiset(
        [expected_metrics]
    )


@pytest.mark.parametrize(
    ("task", "sql"),
    [
        (MergeTask, ingestion_sql.STREAM_MERGE),
        (UpsertTask, ingestion_sql.STREAM_UPSERT),
    ],
    ids=["insert", "upsert"],
)
def test_out_of_order_micro_batches_match_single_batch_merge(
    spark, warehouse, tmp_path, task, sql
):
    write_edge_case_tables(tmp_path)
    data = Dataset(spark, str(tmp_path))
    warehouse.orders.replace(data["prod_orders"])
    for batch in (2, 0, 1):
        warehouse.events.append(
            make_df(spark, EVENTS, data["orders_events"].collect()[batch::3]).coalesce(
                1
            )
        )
    max_batch_bytes = (
        sum(file.stat().st_size for file in tmp_path.glob("warehouse/raw/**/*.parquet"))
        // 3
    )
    task(warehouse, max_bytes=max_batch_bytes).drain()
    assert warehouse.task_runs.read().count() >= 3
    assert_matches_sql(warehouse.orders.read(), str(tmp_path), sql)


@pytest.mark.parametrize(
    ("task", "quantities"), [(MergeTask, (3, 4, 4)), (UpsertTask, (9, 5, 5))]
)
def test_arrival_order_takes_precedence_over_batch_order(warehouse, task, quantities):
    append_raw_events(
        warehouse,
        make_event(1, make_payload(1, quantity=9), None),
        *(make_event(2, make_payload(k, quantity=k + 2)) for k in (2, 3)),
    )
    task(warehouse).drain()
    append_raw_events(
        warehouse,
        make_event(3, make_payload(1, quantity=3)),
        *(make_event(2, make_payload(k, quantity=7 - k)) for k in (2, 3)),
    )
    task(warehouse).drain()
    assert to_multiset(warehouse.orders.read(), "order_id", "quantity") == to_multiset(
        enumerate(quantities, 1)
    )


@pytest.mark.parametrize(
    ("first_limit", "second_limit", "sizes"),
    [(3, 4, [3, 4, 3]), (3, None, [3, 7]), (None, 3, [10])],
)
def test_consumer_resumes_with_different_batch_size_limit(
    warehouse, first_limit, second_limit, sizes
):
    publish(
        warehouse,
        *(
            message(n // 2, "{}" if n % 3 else "not json", partition=n % 2)
            for n in range(10)
        ),
    )
    with crash_before_commit("landing_messages"):
        Consumer(warehouse, warehouse.topic, max_messages=first_limit).drain()
    consumer = Consumer(warehouse, warehouse.topic, max_messages=second_limit).drain()

    outcomes = consumer.outcomes().orderBy("topic_offset", "topic_partition").collect()
    assert [row.outcome for row in outcomes] == [
        "landed" if n % 3 else "rejected" for n in range(10)
    ]
    assert [
        len(list(rows)) for _, rows in groupby(outcomes, lambda row: row.batch)
    ] == sizes


def test_stop_interrupts_backlog_at_batch_boundary(warehouse):
    batch_started = Event()

    class SignallingConsumer(Consumer):
        def process(self, batch, token):
            batch_started.set()
            super().process(batch, token)

    publish(warehouse, *map(message, range(6)))
    consumer = SignallingConsumer(warehouse, warehouse.topic, max_messages=2)
    consumer.start()
    assert batch_started.wait(timeout=60)
    consumer.stop()
    assert (
        consumer.wait()
        and consumer.status().items() >= {"processed": 2, "error": None}.items()
    )
    assert to_multiset(
        Consumer(warehouse, warehouse.topic).drain().raw.read(), "source_offset"
    ) == to_multiset(zip(range(6)))

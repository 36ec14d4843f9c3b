"""Test that streaming metrics and alerts are independent of batch boundaries, batch order and crashes."""

from __future__ import annotations

from datetime import timedelta
from threading import Event

import pytest

from ordermill import Dataset
from ordermill.plans import live_sql
from ordermill.schemas import EVENTS, MESSAGES, ORDERS
from ordermill.streaming.alerts import BurstWatch, LandingWatch, QualityMonitor
from ordermill.streaming.figures import LiveDailyRevenue, LiveKpis, LiveTopProducts
from ordermill.streaming.merge_task import UpsertTask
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

# Job name -> (job factory, source tables, last table written in each batch, SQL for the expected result).
JOBS = {
    "kpis": (
        lambda w, dataset: LiveKpis(w, w.orders),
        ["prod_orders"],
        "live_kpis",
        live_sql.STREAM_KPIS,
    ),
    "daily revenue": (
        lambda w, dataset: LiveDailyRevenue(w, w.events),
        ["orders_events"],
        "order_contributions",
        live_sql.STREAM_DAILY_REVENUE,
    ),
    "top products": (
        lambda w, dataset: LiveTopProducts(w, w.orders, dataset["inventory"]),
        ["prod_orders"],
        "live_top_products",
        live_sql.STREAM_TOP_PRODUCTS,
    ),
    "quality": (
        lambda w, dataset: QualityMonitor(w, w.events),
        ["orders_events"],
        "quality_windows",
        live_sql.STREAM_QUALITY_ALERTS,
    ),
    "bursts": (
        lambda w, dataset: BurstWatch(w, w.topic),
        ["topic_messages"],
        "resend_bursts",
        live_sql.STREAM_RESEND_BURSTS,
    ),
    "landings": (
        lambda w, dataset: LandingWatch(w, w.topic, w.events),
        ["topic_messages", "orders_events"],
        "open_landings",
        live_sql.STREAM_LANDING_ALERTS,
    ),
}


@pytest.mark.parametrize("name", JOBS)
def test_out_of_order_batches_with_crash_match_batch_result(
    spark, warehouse, tmp_path, name
):
    make_job, source_tables, last_written_table, sql = JOBS[name]
    write_edge_case_tables(tmp_path)
    dataset = Dataset(spark, str(tmp_path))
    targets = dict(
        prod_orders=warehouse.orders,
        orders_events=warehouse.events,
        topic_messages=warehouse.topic.log,
    )
    for batch_id in range(3):
        for source in source_tables:
            targets[source].append(
                make_df(
                    spark,
                    dataset[source].schema,
                    dataset[source].collect()[batch_id::3],
                )
            )
        if batch_id == 1:
            with crash_before_commit(last_written_table):
                make_job(warehouse, dataset).drain()
        job = make_job(warehouse, dataset).drain()
    if isinstance(job, LandingWatch):
        job.close().close()
    assert_matches_sql(job.read(), str(tmp_path), sql)


def test_batch_replay_after_final_write_is_idempotent(spark, warehouse):
    class CrashAfterWriteKpis(LiveKpis):
        def process(self, batch_df, token):
            super().process(batch_df, token)
            raise OSError("crash made up for the test")

    warehouse.orders.append(make_df(spark, ORDERS, [order(1)]))
    with pytest.raises(Exception, match="crash made up"):
        CrashAfterWriteKpis(warehouse, warehouse.orders).drain()
    warehouse.orders.append(make_df(spark, ORDERS, [order(2, customer=2, quantity=-3)]))
    assert to_multiset(
        LiveKpis(warehouse, warehouse.orders).drain().read()
    ) == to_multiset([(2, -20, 2, 1, SOLD)])


def test_order_update_moves_revenue_and_removes_empty_date(spark, warehouse):
    next_day = SOLD + timedelta(days=1)
    for offset, payload in enumerate(
        [make_payload(1), make_payload(1, quantity=3, sold_at=str(next_day))]
    ):
        warehouse.events.append(make_df(spark, EVENTS, [make_event(offset, payload)]))
        job = LiveDailyRevenue(warehouse, warehouse.events).drain()
    assert to_multiset(job.read()) == to_multiset([(next_day.date(), 1, 30)])


def test_late_message_merges_two_bursts(spark, warehouse):
    for seconds, expected_bursts in (
        ([0, 1, 121, 122], [(0, 1, 2), (121, 122, 2)]),
        ([61], [(0, 122, 5)]),
    ):
        warehouse.topic.log.append(
            make_df(
                spark, MESSAGES, [message(s, published_at=time_at(s)) for s in seconds]
            )
        )
        bursts_df = BurstWatch(warehouse, warehouse.topic).drain().read()
        assert to_multiset(bursts_df) == to_multiset(
            ("1", time_at(start), time_at(end), size)
            for start, end, size in expected_bursts
        )


def test_landing_alert_fires_only_after_deadline(spark, warehouse):
    warehouse.topic.log.append(make_df(spark, MESSAGES, [message(1), message(2)]))
    assert (
        LandingWatch(warehouse, warehouse.topic, warehouse.events)
        .drain()
        .read()
        .isEmpty()
    )

    warehouse.clock = lambda: NOW + timedelta(minutes=6)
    warehouse.events.append(
        make_df(spark, EVENTS, [make_event(1, "{}", NOW + timedelta(minutes=5))])
    )
    alerts_df = (
        LandingWatch(warehouse, warehouse.topic, warehouse.events).drain().read()
    )
    assert to_multiset(alerts_df, "topic_offset", "deadline") == to_multiset(
        [(2, NOW + timedelta(minutes=5))]
    )


def test_landing_alert_fires_when_deadline_expires_between_crash_and_retry(
    spark, warehouse
):
    warehouse.topic.log.append(make_df(spark, MESSAGES, [message(1)]))
    with crash_before_commit("open_landings"):
        LandingWatch(warehouse, warehouse.topic, warehouse.events).drain()
    warehouse.clock = lambda: NOW + timedelta(minutes=6)
    alerts_df = (
        LandingWatch(warehouse, warehouse.topic, warehouse.events)
        .drain()
        .close()
        .read()
    )
    assert to_multiset(alerts_df, "topic_offset") == to_multiset([(1,)])


def test_landing_alert_fires_on_idle_stream(spark, warehouse):
    warehouse.topic.log.append(
        make_df(
            spark,
            MESSAGES,
            [message(1), message(2, published_at=NOW + timedelta(hours=6))],
        )
    )
    assert (
        LandingWatch(warehouse, warehouse.topic, warehouse.events)
        .drain()
        .read()
        .isEmpty()
    )
    warehouse.clock = lambda: NOW + timedelta(hours=5)
    monitor = LandingWatch(warehouse, warehouse.topic, warehouse.events).drain()
    assert to_multiset(monitor.read(), "topic_offset") == to_multiset([(1,)])

    clock_called = Event()
    warehouse.clock = lambda: clock_called.set() or NOW + timedelta(hours=7)
    monitor.start("100 milliseconds")
    assert clock_called.wait(timeout=60)
    monitor.stop()
    assert to_multiset(monitor.read(), "topic_offset") == to_multiset([(1,), (2,)])


def test_live_kpis_reflect_current_table_after_loads_and_rewrites(spark, warehouse):
    def compute_kpis():
        return to_multiset(
            LiveKpis(warehouse, warehouse.orders).drain().read(),
            "total_orders",
            "total_revenue",
        )

    warehouse.orders.append(make_df(spark, ORDERS, [order(9)]))
    warehouse.orders.replace(make_df(spark, ORDERS, [order(1), order(2)]))
    warehouse.orders.append(make_df(spark, ORDERS, [order(3)]))
    assert compute_kpis() == to_multiset([(3, 30)])

    stale_job = LiveKpis(warehouse, warehouse.orders)
    warehouse.events.append(
        make_df(spark, EVENTS, [make_event(1, make_payload(1, quantity=5))])
    )
    UpsertTask(warehouse).drain()
    with pytest.raises(Exception, match="rewritten"):
        stale_job.drain()
    assert compute_kpis() == to_multiset([(3, 70)])

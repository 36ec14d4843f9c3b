"""End-to-end tests of the pipeline through the CLI."""

from __future__ import annotations

import pytest

from ordermill.cli import main
from ordermill.schemas import MESSAGES
from tests.builders import to_multiset, make_df, message, make_payload


@pytest.fixture
def run(spark, warehouse):
    return lambda *args: main(["--warehouse", warehouse.root, *map(str, args)], spark)


def test_pipeline_runs_from_seed_files_to_validated_dashboard(
    spark, run, warehouse, tmp_path, capsys
):
    assert run("validate") == 1
    seed_dir = tmp_path / "seed"
    for args in (
        ("setup", "--prefix", "cli_"),
        ("seed", seed_dir, "--customers", 20, "--products", 10, "--orders", 300),
        ("load-customers", seed_dir / "customers"),
        ("load-inventory", seed_dir / "inventory"),
        ("replay", seed_dir / "orders"),
        ("consume",),
        ("merge",),
        ("catch-up",),
        ("export", tmp_path / "export"),
        ("backfill",),
        ("consume",),
        ("compact",),
        ("merge", "--upsert"),
        ("repair",),
        ("rebuild",),
        ("recover",),
        ("archive",),
        ("refresh-revenue",),
        ("watch", "kpis"),
        ("validate",),
        ("--save", tmp_path / "snapshot", "snapshot"),
    ):
        assert run(*args) == 0, args

    kpis = (
        spark.read.parquet(str(tmp_path / "snapshot")).filter("panel = 'kpis'").first()
    )
    assert (kpis.order_count, kpis.unique_customers, kpis.unique_products) == (
        300,
        20,
        10,
    )
    assert (
        warehouse.events.read().count(),
        warehouse.rebuilt_orders.read().count(),
    ) == (600, 300)

    capsys.readouterr()
    statement = "SELECT count(*) FROM orders JOIN customers USING (customer_id) WHERE order_id <= :last"
    run("sql", statement, "--param", "last=123")
    assert "|123 " in capsys.readouterr().out


def test_pending_row_count_and_builtin_checks_on_live_warehouse(
    spark, run, warehouse, tmp_path, capsys
):
    def capture_stdout(*args) -> str:
        capsys.readouterr()
        assert run(*args) == 0
        return capsys.readouterr().out

    def run_check(name: str, *columns: str):
        assert run("--save", tmp_path / name, "query", warehouse.root, name) == 0
        return to_multiset(spark.read.parquet(str(tmp_path / name)), *columns)

    warehouse.topic.log.append(
        make_df(spark, MESSAGES, [message(key, make_payload(key)) for key in range(3)])
    )
    capture_stdout("--max-messages", 2, "consume")
    assert '"waiting": 3' in capture_stdout(
        "waiting"
    ) and '"waiting": 3' in capture_stdout("waiting")
    capture_stdout("merge")
    assert '"waiting": 0' in capture_stdout("waiting")

    warehouse.topic.log.append(make_df(spark, MESSAGES, [message(3)]))
    assert run_check("layer_counts", "record_count") == to_multiset([(3,), (3,)])
    assert run_check("orphan_orders", "missing") == to_multiset(
        [("customer",), ("product",)] * 3
    )
    assert run_check("consumer_lag", "group_id", "committed_offset") == to_multiset(
        [("landing", 3)]
    )
    assert run_check("reconcile_topic_to_raw", "topic_offset", "status") == to_multiset(
        [(3, "pending")]
    )


def test_extract_is_loaded_and_split_into_valid_and_invalid_orders(
    run, warehouse, data_root
):
    assert (
        run("load-extract", data_root / "sf0.001" / "orders_extract.parquet")
        == run("screen")
        == 0
    )
    tables = (
        warehouse.fit_orders,
        warehouse.unfit_orders,
        warehouse.analytics,
        warehouse.sales,
    )
    valid_count, invalid_count, analytics_count, sales_count = (
        table.read().count() for table in tables
    )
    assert (
        0 < valid_count < valid_count + invalid_count == analytics_count < sales_count
    )


def test_builtin_query_uses_as_of_timestamp(run, data_root, capsys):
    run(
        "--as-of",
        "2030-01-01T00:00:00+02:00",
        "query",
        data_root / "sf0.001",
        "check_activity",
    )
    assert "WARN" in capsys.readouterr().out

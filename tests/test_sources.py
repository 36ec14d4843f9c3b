"""Tests for tables, CSV sources, topics and the shared working directory."""

from __future__ import annotations

import json
from collections import defaultdict
from pathlib import Path
from types import SimpleNamespace

import pytest

from ordermill import Dataset
from ordermill.plans.ingestion import stream_metrics
from ordermill.schemas import LONG, MESSAGES, TEXT, field, make_schema
from ordermill.session import work_folder
from ordermill.sources import csv_files
from ordermill.sources.csv_files import CsvFolder, read_csv, write_csv
from ordermill.sources.files import FileSystem
from ordermill.sources.partitions import by_range
from ordermill.sources.topics import KafkaTopic
from tests.builders import NOW, to_multiset, crash_before_commit, make_df

NOTES_SCHEMA = make_schema(field("key", LONG), field("note", TEXT))


@pytest.fixture
def notes(spark):
    return lambda *rows: make_df(spark, NOTES_SCHEMA, rows)


def versions(table) -> list[str]:
    return sorted(path.name for path in Path(table.path).glob("v*"))


def test_append_is_idempotent_per_token_after_rewrite(warehouse, notes):
    table = warehouse.table("notes", NOTES_SCHEMA)
    assert table.read().isEmpty()
    table.append(notes((1, "a")), token="batch_1")
    table.append(notes((2, "b")), token="batch_11")
    table.replace(table.read())
    table.append(notes((1, "again")), token="batch_1")
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "b")])
    with pytest.raises(ValueError, match="token"):
        table.append(notes(), token="../*")


def test_failed_write_leaves_table_unchanged(warehouse, notes):
    table = warehouse.table("notes", NOTES_SCHEMA)
    table.replace(notes((1, "a"), (2, "b")))
    with pytest.raises(Exception, match="bad row"):
        table.replace(
            table.read().selectExpr(
                "key", "IF(key = 2, raise_error('bad row'), 'x') AS note"
            )
        )
    with crash_before_commit("notes"):
        table.append(notes((3, "c")))
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "b")])
    assert not list(Path(table.path).glob("_staging/**/*.parquet"))


def test_rewrite_fails_on_concurrent_append_without_data_loss(warehouse, notes):
    table = warehouse.table("notes", NOTES_SCHEMA)
    table.append(notes((1, "a")))
    with table.rewriting() as snapshot_df, pytest.raises(
        RuntimeError, match="during its rewrite"
    ):
        warehouse.table("notes", NOTES_SCHEMA).append(notes((2, "b")))
        table.replace(snapshot_df)
    assert to_multiset(table.read()) == to_multiset([(1, "a"), (2, "b")])


def test_table_instance_deletes_only_its_own_stale_versions(warehouse, notes):
    warehouse.table("notes", NOTES_SCHEMA).replace(notes((1, "from an earlier run")))
    table = warehouse.table("notes", NOTES_SCHEMA)
    table.replace(notes())
    table.append(notes((2, "not yet streamed")))
    for _ in range(3):
        table.replace(notes())
    assert versions(table) == ["v000002", "v000004", "v000005"]
    [superseded_dir] = Path(table.path).glob("_superseded/*/v*")
    assert to_multiset(table.scan([str(superseded_dir)])) == to_multiset(
        [(1, "from an earlier run")]
    )


def test_upsert_rewrites_only_affected_partitions_and_is_visible_to_parquet_readers(
    spark, warehouse, notes
):
    table = warehouse.table("notes", NOTES_SCHEMA, by_range("key", bits=10))
    table.replace(
        spark.range(20_000).selectExpr("id AS key", "md5(string(id)) AS note")
    )
    files_before = set(table.read().inputFiles())
    table.upsert(notes((1, "first"), (2, None), (-1, "new")), ["key"], token="batch_1")
    table.upsert(notes((1, "second")), ["key"])
    table.upsert(notes((1, "repeated")), ["key"], token="batch_1")

    for df in (table.read(), spark.read.parquet(table.location())):
        assert to_multiset(
            df.filter("key < 3 AND key <> 0"), "key", "note"
        ) == to_multiset([(-1, "new"), (1, "second"), (2, None)])
        assert df.count() == 20_001
    assert (len(files_before), len(files_before - set(table.read().inputFiles()))) == (
        20,
        1,
    )


@pytest.mark.parametrize("renames", range(7))
def test_upsert_is_atomic_on_crash_between_renames(warehouse, notes, renames):
    def open_table():
        return warehouse.table("notes", NOTES_SCHEMA, by_range("key", bits=0))

    old_rows = [(1, "old"), (2, "old")]
    new_rows = [(1, "new"), (2, "new")]
    open_table().replace(notes(*old_rows))
    with crash_before_commit("notes", renames):
        open_table().upsert(notes(*new_rows), ["key"], token="batch")
    assert (open_table().holds("batch"), to_multiset(open_table().read())) == (
        renames > 1,
        to_multiset(new_rows if renames > 1 else old_rows),
    )


def test_append_listing_cost_does_not_grow_with_write_history(
    warehouse, notes, monkeypatch
):
    listed_paths, original_glob = [], FileSystem.glob
    monkeypatch.setattr(
        FileSystem,
        "glob",
        lambda *args: listed_paths.extend(matches := original_glob(*args)) or matches,
    )
    table = warehouse.table("notes", NOTES_SCHEMA)
    table.append(notes((1, "a")), token="first")
    listing_counts = []
    for prior_writes in (10, 20_000):
        for i in range(prior_writes):
            Path(table.path, "v000001", f"write=load-{i}").mkdir(exist_ok=True)
        listed_paths.clear()
        table.append(notes((2, "b")), token=f"after_{prior_writes}")
        listing_counts.append(len(listed_paths))
    assert listing_counts[0] == listing_counts[1] < 10


def test_quarantine_writes_small_multi_partition_batch_to_one_file(spark, warehouse):
    quarantine = warehouse.quarantine("notes", NOTES_SCHEMA)
    quarantine.append(
        spark.range(40, numPartitions=40).selectExpr(
            "id AS key", "'' AS note", "'late' AS reason"
        )
    )
    assert (quarantine.read().count(), len(quarantine.read().inputFiles())) == (40, 1)


def test_dataset_reads_table_from_parquet_directory(spark, data_root, tmp_path):
    sample_dir = str(data_root / "sf0.001")
    Dataset(spark, sample_dir)["topic_messages"].repartition(3).write.parquet(
        str(tmp_path / "topic_messages.parquet")
    )
    assert to_multiset(stream_metrics(spark, str(tmp_path))) == to_multiset(
        stream_metrics(spark, sample_dir)
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    contents = {
        "a.csv": [f"a{'x' * (n % 9)}{n}" if n % 7 else "" for n in range(600)],
        "b.csv": ["header", "b"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_text("\n".join(lines) + "\n")
    rows = CsvFolder(session, str(tmp_path)).read().collect()
    actual = [(Path(path).name, line_number, text) for path, line_number, text in rows]
    assert to_multiset(actual) == to_multiset(
        (name, n, text)
        for name, lines in contents.items()
        for n, text in enumerate(lines, 1)
    )


def test_write_csv_replaces_exports_and_deletes_only_those_from_current_run(
    spark, tmp_path, notes, monkeypatch
):
    export_dir = str(tmp_path / "notes")
    rows = [(1, ' say "hi", twice '), (2, None)]
    write_csv(notes((8, "from an earlier run")), export_dir)
    monkeypatch.setattr(csv_files, "_own_exports", set())
    write_csv(notes((9, "old")), export_dir)
    write_csv(notes(*rows), export_dir)
    with crash_before_commit("_superseded"):
        write_csv(notes((7, "unfinished")), export_dir)

    assert to_multiset(read_csv(spark, export_dir, NOTES_SCHEMA)) == to_multiset(rows)
    assert spark.read.csv(export_dir, header=True).count() == 2
    [superseded_dir] = tmp_path.glob("_superseded/*")
    assert to_multiset(
        read_csv(spark, str(superseded_dir), NOTES_SCHEMA)
    ) == to_multiset([(8, "from an earlier run")])


@pytest.mark.parametrize("beside_export", [False, True])
def test_write_csv_rejects_directory_with_external_files(
    tmp_path, notes, beside_export
):
    external_file = tmp_path / "notes" / "budget.csv"
    external_file.parent.mkdir()
    if beside_export:
        write_csv(notes((1, "a")), str(external_file.parent))
    external_file.write_text("key,note\n8,delivered\n")
    with pytest.raises(FileExistsError, match="budget.csv"):
        write_csv(notes((2, "b")), str(external_file.parent))
    assert external_file.exists()


def test_topic_partitions_messages_by_key_and_preserves_order(spark, warehouse):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    for start, end in ((0, 300), (0, 0), (300, 600)):
        messages_df = (
            session.range(start, end)
            .repartition(5)
            .selectExpr(
                "id",
                "string(nullif(id % 10, 0)) AS msg_key",
                "binary(string(id)) AS msg_value",
                "localtimestamp() AS published_at",
            )
        )
        warehouse.topic.publish(warehouse.topic.arrange(messages_df, "msg_key", ["id"]))

    published = warehouse.topic.read().orderBy("topic_offset").collect()
    assert [int(row.msg_value) for row in published] == list(range(600))
    assert len({row.topic_offset for row in published}) == 600
    partitions_by_key = defaultdict(set)
    for row in published:
        partitions_by_key[row.msg_key].add(row.topic_partition)
    assert partitions_by_key.pop(None) == {0, 1, 2}
    assert all(len(partitions) == 1 for partitions in partitions_by_key.values())


def test_kafka_options(spark):
    topic = KafkaTopic(spark, "broker.example:9092", "orders", max_per_batch=10)
    read_options = topic.read_options(topic.resolve({1: 40}))
    assert json.loads(read_options["startingOffsets"]) == {
        "orders": {"0": -1, "1": 40, "2": -1}
    }
    assert (read_options["subscribe"], read_options["maxOffsetsPerTrigger"]) == (
        "orders",
        "10",
    )
    assert topic.read_options(topic.resolve("latest"))["startingOffsets"] == "latest"
    range_options = topic.range_options({1: 40}, {1: 49})
    assert (range_options["assign"], range_options["endingOffsets"]) == (
        '{"orders": [1]}',
        '{"orders": {"1": 50}}',
    )
    write_options = topic.write_options()
    assert (write_options["kafka.acks"], write_options["kafka.bootstrap.servers"]) == (
        "all",
        "broker.example:9092",
    )


def test_kafka_record_conversion_round_trips(spark):
    records_df = spark.sql(
        "SELECT binary('7') AS key, binary('{}') AS value, 2 AS partition, 5L AS offset,"
        " TIMESTAMP '2025-09-01 12:00:00.000123Z' AS timestamp"
    )
    messages_df = KafkaTopic.from_records(records_df)
    assert messages_df.dtypes == [
        (column.name, column.dataType.simpleString()) for column in MESSAGES
    ]
    assert to_multiset(messages_df) == to_multiset(
        [(2, 5, "7", b"{}", NOW.replace(microsecond=123))]
    )
    assert to_multiset(
        KafkaTopic.to_records(
            KafkaTopic.arrange(messages_df, "msg_key", ["topic_offset"])
        )
    ) == to_multiset([("7", b"{}")])


def make_fake_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_work_folder_requires_shared_checkpoint_dir_on_cluster():
    assert work_folder(
        make_fake_cluster_session({"spark.checkpoint.dir": "hdfs://shared/"}), "x"
    ).startswith("hdfs://shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        work_folder(make_fake_cluster_session({}), "x")

"""Tests that warehouse publishing is atomic, preserves unmodified data, and never deletes files."""

import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from riskloom.session import (
    freeing_staged_tables,
    map_concurrently,
    get_shared_dir,
    create_small_dataframe,
    stage,
)
from riskloom.sources.keyed import KeyedTable
from riskloom.sources.warehouse import PartitionedWrite, Warehouse
from tests.helpers import write_tables, collect_sorted_rows

EVENTS_TABLE = KeyedTable("events", key="id", partition_by="day")
MONDAY = date(2026, 6, 8)
TUESDAY = date(2026, 6, 9)


def _make_events_df(spark, *rows):
    return create_small_dataframe(
        spark,
        [dict(zip(("id", "day", "text"), row)) for row in rows],
        "id int, day date, text string",
    )


def test_failed_write_publishes_nothing(spark, tmp_path):
    Warehouse(spark, tmp_path).publish({"good": spark.range(1)}, notes={"run": 1})
    failing_df = spark.range(1).selectExpr("IF(id = 0, raise_error('stop'), id) AS id")
    with pytest.raises(PySparkException):
        Warehouse(spark, tmp_path).publish(
            {"good": spark.range(5), "bad": failing_df}, notes={"run": 2}
        )

    reopened = Warehouse(spark, tmp_path)
    assert (
        reopened.published,
        reopened.note("run"),
        reopened.read("good").count(),
    ) == (["good"], 1, 1)


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Warehouse(spark, tmp_path)
    second_writer = Warehouse(spark, tmp_path)
    first_writer.publish({"numbers": spark.range(1)})
    with pytest.raises(FileExistsError):
        second_writer.publish({"numbers": spark.range(2)})
    assert Warehouse(spark, tmp_path).read("numbers").count() == 1


def test_reader_has_snapshot_isolation(spark, tmp_path):
    writer = Warehouse(spark, tmp_path)
    writer.publish({"numbers": spark.range(1)})
    reader = Warehouse(spark, tmp_path)
    writer.publish({"numbers": spark.range(2)})
    assert (reader.read("numbers").count(), writer.read("numbers").count()) == (1, 2)


def test_reader_tolerates_missing_old_commits_and_non_commit_files(spark, tmp_path):
    writer = Warehouse(spark, tmp_path / "original")
    for row_count in (1, 2, 3):
        writer.publish({"numbers": spark.range(row_count)})
    copy_dir = shutil.copytree(
        tmp_path / "original",
        tmp_path / "copy",
        ignore=shutil.ignore_patterns("*0[12].json*"),
    )
    Path(copy_dir, "_commits", "99999999.json.bak").touch()
    reader = Warehouse(spark, copy_dir)
    assert (reader.version, reader.read("numbers").count()) == (3, 3)


def test_cleanup_removes_only_tables_staged_within_scope(spark):
    existing_df = stage(spark.range(3))
    paths_before = set(Path(get_shared_dir(spark)).glob("staged-*"))
    with freeing_staged_tables(spark):
        map_concurrently(spark, stage, [existing_df, stage(existing_df)])
        assert (
            len(set(Path(get_shared_dir(spark)).glob("staged-*")) - paths_before) == 3
        )
    assert (
        set(Path(get_shared_dir(spark)).glob("staged-*")) == paths_before
        and existing_df.count() == 3
    )


def test_copied_warehouse_reads_from_new_location(spark, tmp_path):
    Warehouse(spark, tmp_path / "prêt original").publish({"numbers": spark.range(3)})
    copy_dir = shutil.copytree(tmp_path / "prêt original", tmp_path / "backup")
    numbers_df = Warehouse(spark, copy_dir).read("numbers")
    assert numbers_df.count() == 3 and all(
        "/backup/" in path for path in numbers_df.inputFiles()
    )


def test_upsert_rewrites_only_affected_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    warehouse.publish(
        {
            "events": EVENTS_TABLE.upsert(
                warehouse, _make_events_df(spark, (1, MONDAY, "a"), (2, TUESDAY, "b"))
            )
        }
    )
    monday_partition = warehouse.partitions("events")[str(MONDAY)]

    warehouse.publish(
        {
            "events": EVENTS_TABLE.upsert(
                warehouse, _make_events_df(spark, (2, TUESDAY, "c"), (3, TUESDAY, "d"))
            )
        }
    )
    warehouse.publish(
        {
            "events": EVENTS_TABLE.insert_new(
                warehouse, _make_events_df(spark, (3, TUESDAY, "x"), (4, TUESDAY, "e"))
            )
        }
    )
    assert collect_sorted_rows(warehouse.read("events"), "id", "text") == [
        (1, "a"),
        (2, "c"),
        (3, "d"),
        (4, "e"),
    ]
    assert warehouse.partitions("events")[str(MONDAY)] == monday_partition


def test_partition_values_support_special_characters(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    partition_value = "a/b: 50% [x]"
    warehouse.publish(
        {
            "events": PartitionedWrite(
                _make_events_df(
                    spark, (1, MONDAY, partition_value), (2, MONDAY, "plain")
                ),
                "text",
            )
        }
    )
    assert collect_sorted_rows(warehouse.read("events", [partition_value]), "id") == [
        (1,)
    ]


def test_target_shadows_input_tables_without_modifying_them(spark, tmp_path):
    input_dir = write_tables(tmp_path / "in", cities=[{}], customers=[{}])
    paths_before = sorted(Path(input_dir).rglob("*"))
    target = Warehouse.for_job(spark, input_dir, str(tmp_path / "out"))
    target.publish({"cities": target.read("cities").limit(0)})
    assert (target.read("cities").count(), target.read("customers").count()) == (0, 1)
    assert sorted(Path(input_dir).rglob("*")) == paths_before
    with pytest.raises(FileNotFoundError, match="loans"):
        target.read("loans")


def test_shared_dir_uses_session_checkpoint_dir(spark):
    assert get_shared_dir(spark) == spark.conf.get("spark.checkpoint.dir")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(cluster_session)

"""Tests for atomic table transactions, upserts and scratch directories."""

from pathlib import Path
from types import SimpleNamespace

import pytest

from jobtide.operators.bounded import broadcast_if_small, collect_bounded
from jobtide.sources.keyed_table import KeyedTable
from jobtide.sources.store import MissingStoreError, Store
from jobtide.sources.table_set import Table, TableSet
from jobtide.workspace import (
    SUPERSEDED,
    JobFolder,
    materialize,
    replacing,
    get_checkpoint_dir,
)
from tests.support import (
    SimulatedCrash,
    create_df,
    get_physical_plan,
    collect_sorted_tuples,
)

TABLES = {"left": Table("id bigint"), "right": Table("id bigint")}


def test_transaction_is_invisible_until_committed(spark, tmp_path):
    with TableSet(spark, tmp_path, TABLES).change() as txn:
        assert txn.append("left", spark.range(2)).count() == 2
        assert TableSet(spark, tmp_path, TABLES).read("left").isEmpty()
        txn.append("right", spark.range(1))
        txn.mark("step", 1)
    reopened = TableSet(spark, tmp_path, TABLES)
    assert (
        reopened.read("left").count(),
        reopened.read("right").count(),
        reopened.marks,
    ) == (2, 1, {"step": 1})


def test_failed_transaction_leaves_tables_unchanged(spark, tmp_path):
    tables = TableSet(spark, tmp_path, TABLES)
    with tables.change() as txn:
        txn.append("left", spark.range(2))
    with pytest.raises(SimulatedCrash), tables.change() as txn:
        txn.replace("left", spark.range(5))
        raise SimulatedCrash
    assert (
        tables.read("left").count()
        == TableSet(spark, tmp_path, TABLES).read("left").count()
        == 2
    )
    assert len(tables.unused_folders()) == 1


def test_rejects_conflicting_commit_from_stale_writer(spark, tmp_path):
    first_writer = TableSet(spark, tmp_path, TABLES)
    stale_writer = TableSet(spark, tmp_path, TABLES)
    with first_writer.change() as txn:
        txn.append("left", spark.range(1))
    with pytest.raises(FileExistsError), stale_writer.change() as txn:
        txn.append("left", spark.range(7))
    assert TableSet(spark, tmp_path, TABLES).read("left").count() == 1


def test_compaction_merges_rows_into_one_directory(spark, tmp_path):
    tables = TableSet(spark, tmp_path, TABLES)
    for i in range(3):
        with tables.change() as txn:
            txn.append("left", spark.range(i, i + 1))
    tables.compact("left")
    assert collect_sorted_tuples(tables.read("left")) == [(0,), (1,), (2,)]
    assert (len(tables.listing.folders["left"]), len(tables.unused_folders())) == (1, 3)


def test_upserts_keep_latest_row_across_compaction(spark, tmp_path):
    schema, expected = "key int, value string", {}
    table = KeyedTable(spark, tmp_path, schema, ["key"], max_layers=2)
    for updates in [{1: "a", 2: "b"}, {2: None}, {1: "c", 3: "d"}, {3: "e"}]:
        with table.change() as txn:
            table.upsert(
                txn,
                create_df(
                    spark,
                    schema,
                    [{"key": key, "value": value} for key, value in updates.items()],
                ),
            )
        expected |= updates
        assert collect_sorted_tuples(table.rows()) == sorted(expected.items())
        assert len(table.listing.folders["rows"]) <= 2


def test_missing_store_raises(spark, tmp_path):
    with pytest.raises(MissingStoreError):
        Store.open(spark, tmp_path)
    with pytest.raises(MissingStoreError):
        Store.create(spark, tmp_path / "store", history=str(tmp_path))


def test_scratch_dir_is_under_checkpoint_dir_and_deletes_only_itself(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    sibling_dir = JobFolder(spark, "kept")
    sibling_dir.stage("rows", spark.range(1))
    with JobFolder(spark, "scratch") as scratch_dir:
        scratch_dir.stage("rows", spark.range(1))
        assert Path(scratch_dir.path()).parent == checkpoint_dir
        assert scratch_dir.remove({"..", f"../{Path(sibling_dir.path()).name}"}) == []
    assert (
        Path(sibling_dir.path("rows")).exists()
        and not Path(scratch_dir.path()).exists()
    )


def test_replacing_retains_previous_output_and_publishes_only_on_success(
    spark, tmp_path
):
    for row_count in (1, 2):
        with replacing(spark, str(tmp_path)) as staging_dir:
            spark.range(row_count).write.parquet(f"{staging_dir}/output")
    with pytest.raises(SimulatedCrash), replacing(spark, str(tmp_path)) as staging_dir:
        spark.range(3).write.parquet(f"{staging_dir}/output")
        raise SimulatedCrash
    (previous_output,) = (tmp_path / SUPERSEDED).iterdir()
    assert [
        spark.read.parquet(str(path)).count()
        for path in (previous_output, tmp_path / "output")
    ] == [1, 2]
    assert {path.name for path in tmp_path.iterdir()} == {SUPERSEDED, "output"}


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    checkpoints_before = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(3))
    assert set(checkpoint_dir.glob("*/rdd-*")) - checkpoints_before and df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "rows")) == 3
    with pytest.raises(ValueError):
        collect_bounded(spark.range(4), 3, "rows")


def test_broadcasts_only_within_row_limit(spark, many_tasks):
    small_join_df, large_join_df = (
        spark.range(9).join(
            broadcast_if_small(spark.range(row_count), max_rows=3), "id"
        )
        for row_count in (3, 4)
    )
    assert "Broadcast" in get_physical_plan(
        small_join_df
    ) and "Broadcast" not in get_physical_plan(large_join_df)
    assert large_join_df.count() == 4

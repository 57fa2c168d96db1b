"""Tests that table commits are atomic and merges read and rewrite only affected partitions."""

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from starmill.operators import key_ranges
from starmill.operators.merge import merge, rebuild
from starmill.reports import Interrupted
from starmill.session import (
    Scratch,
    create_scratch_folder,
    create_small_dataframe,
    create_partition_per_row,
)
from starmill.sources import catalog
from starmill.sources.table import Contents, Table
from tests.compare import assert_same_rows

SCHEMA = "id bigint, label string"
RANGE = 1 << key_ranges.RANGE_BITS


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "a table"))


def create_df(spark, *rows):
    return create_small_dataframe(spark, rows, SCHEMA)


def local(folder: str) -> Path:
    return Path(folder.removeprefix("file:"))


def test_reader_snapshot_is_isolated_from_later_commits(spark, table):
    with pytest.raises(FileNotFoundError):
        table.read()
    snapshot_df = (
        table.append(create_df(spark, (1, "a")))
        .append(create_df(spark, (2, "b")))
        .read()
    )
    for i in range(30):
        table.replace(table.stage_few([(i, None)], SCHEMA))
    assert_same_rows(snapshot_df, [(1, "a"), (2, "b")])
    assert_same_rows(table.read(), [(29, None)])
    assert len(table.unused_folders()) == 31
    assert {path.name for path in local(table.location).iterdir()} == {
        "data",
        "pointer.json",
    }


def test_commit_updates_pointer_on_non_local_filesystem(spark, tmp_path):
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_conf.set("fs.viewfs.mounttable.mounted.link./tables", f"file://{tmp_path}")
    table = Table(spark, "viewfs://mounted/tables/one")
    for label in "ab":
        table.append(table.stage_few([(1, label)], SCHEMA))
    assert_same_rows(table.read(), [(1, "a"), (1, "b")])


def test_failed_write_leaves_table_unchanged(spark, table):
    table.replace(create_df(spark, (1, "a")))
    failing_df = spark.range(100).selectExpr("id", "string(1 / (id - 99)) AS label")
    for write in (table.append, table.replace):
        with pytest.raises(PySparkException):
            write(failing_df)
    assert_same_rows(table.read(), [(1, "a")])


def test_rejects_schema_mismatch_and_conflicting_commit(spark, table):
    stale_snapshot = table.replace(create_df(spark, (1, "a"))).contents()
    with pytest.raises(ValueError, match="holds"):
        table.append(spark.range(1))
    table.append(create_df(spark, (2, "b")))
    with pytest.raises(RuntimeError, match="Another job"):
        table.exchange(stale_snapshot, (), table.stage(create_df(spark, (3, "c"))))


def test_cleanup_removes_only_unused_folders_from_current_run(spark, table):
    table.replace(create_df(spark, (0, "from an earlier run")))
    previous_folders = table.contents().folders
    reopened_table = Table(spark, table.location)
    reopened_table.stage(create_df(spark, (1, "never committed")))
    reopened_table.replace(create_df(spark, (2, "superseded")))
    rebuild(reopened_table, create_df(spark, (3, "current")), "id")
    reopened_table.tidy()
    assert table.unused_folders() == previous_folders
    assert_same_rows(table.read(), [(3, "current")])


def test_append_to_clone_does_not_modify_source(spark, table, tmp_path):
    table.replace(create_df(spark, (1, "a")))
    clone = Table(spark, str(tmp_path / "clone")).replace(table.contents())
    assert clone.append(create_df(spark, (2, "b"))).read().count() == 2
    assert table.read().count() == 1


def test_merge_updates_inserts_and_deletes(spark, table):
    table.replace(create_df(spark, (-1, "a"), (2, "b"), (None, "x")))
    merge(table, create_df(spark, (2, None), (3, "c"), (None, "y")), "id")
    assert_same_rows(
        table.read(), [(-1, "a"), (2, None), (3, "c"), (None, "x"), (None, "y")]
    )
    deletes_df = create_df(spark, (-1, None), (None, None))
    merge(
        table,
        create_df(spark),
        "id",
        also_remove=deletes_df,
        nulls_match=True,
        notes={"batch": 7},
    )
    assert_same_rows(table.read(), [(2, None), (3, "c")])
    assert table.notes() == {"batch": 7}


def test_merge_failure_before_commit_leaves_table_unchanged(spark, table):
    def inject_failure():
        raise Interrupted

    merge(table, create_df(spark, (1, "a")), "id")
    with pytest.raises(Interrupted):
        merge(table, create_df(spark, (1, "b")), "id", before_commit=inject_failure)
    assert_same_rows(table.read(), [(1, "a")])


@pytest.mark.parametrize("broadcast_limit", [key_ranges.MAX_BROADCAST_KEYS, 0])
def test_merge_does_not_read_or_rewrite_unaffected_partitions(
    spark, table, as_if_large, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(key_ranges, "MAX_BROADCAST_KEYS", broadcast_limit)
    initial_rows = [
        (key, "old") for key in (None, -5, 0, RANGE, 7 * RANGE, 7 * RANGE + 1)
    ]
    merge(table, create_df(spark, *initial_rows), "id")
    [affected] = [
        folder for folder in table.contents().folders if folder.endswith("=7")
    ]
    unaffected = set(table.contents().folders) - {affected}
    backups = {
        file: file.read_bytes()
        for folder in unaffected
        for file in local(folder).glob("part-*")
    }
    for file in backups:
        file.write_bytes(b"corrupted for the test, so that any read fails")
    merge(table, create_df(spark, (7 * RANGE + 1, "new"), (9 * RANGE, "new")), "id")
    for file, content in backups.items():
        file.write_bytes(content)

    assert len(unaffected) == 4 and unaffected < set(table.contents().folders)
    assert table.unused_folders() == [affected]
    catalog.publish_growing_table("merged_rows", table)
    expected = [*initial_rows[:-1], (7 * RANGE + 1, "new"), (9 * RANGE, "new")]
    assert_same_rows(spark.table("merged_rows"), expected)


def test_key_ranges_widen_for_sparse_keys(spark, table, monkeypatch):
    monkeypatch.setattr(key_ranges, "MAX_RANGES", 4)
    merge(table, create_df(spark, *((n * RANGE, "old") for n in range(3))), "id")
    sparse_rows = [(n * RANGE, "new") for n in range(2, 30)]
    merge(table, create_df(spark, *sparse_rows), "id")
    assert len(table.contents().folders) == 4
    table.append(create_df(spark, (-1, "appended")))
    merge(table, create_df(spark, (RANGE, "newest")), "id")
    assert_same_rows(
        table.read(), [(-1, "appended"), (0, "old"), (RANGE, "newest"), *sparse_rows]
    )


def test_published_table_reflects_rebuilds_and_schema_changes(spark, table):
    for df in (create_df(spark, (1, "a")), create_df(spark, (2, "b")), spark.range(3)):
        catalog.publish_rebuilt_table("rebuilt_rows", table.replace(df))
        assert_same_rows(spark.table("rebuilt_rows"), df.collect())


@pytest.mark.parametrize(
    "publish", [catalog.publish_rebuilt_table, catalog.publish_growing_table]
)
def test_publish_updates_table_and_column_descriptions(spark, table, publish):
    name = publish.__name__
    for comment in ("It's ${first}", "Second"):
        publish(
            name,
            table.replace(create_df(spark)),
            catalog.Description(comment, {"id": comment}),
        )
        assert spark.catalog.getTable(name).description == comment
        assert [column.description for column in spark.catalog.listColumns(name)] == [
            comment,
            None,
        ]


def test_table_without_data_folders_is_published_empty(spark, table):
    catalog.publish_growing_table("nothing_yet", table.replace(Contents(SCHEMA)))
    assert spark.table("nothing_yet").isEmpty() and table.read().isEmpty()


def test_publish_does_not_overwrite_managed_table(spark, table):
    spark.range(1).write.saveAsTable("someone_elses")
    with pytest.raises(ValueError, match="MANAGED"):
        catalog.publish_rebuilt_table("someone_elses", table.replace(create_df(spark)))


def test_scratch_storage_uses_checkpoint_dir_and_is_cleaned_up(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    assert local(create_scratch_folder(spark, "test")).parent == checkpoint_dir
    before = set(checkpoint_dir.iterdir())
    with Scratch(spark) as scratch:
        first_df = scratch.store(spark.range(3))
        second_df = scratch.store(first_df.filter("id > 0"), first_df)
        assert (
            second_df.count() == 2 and len(set(checkpoint_dir.iterdir()) - before) == 1
        )
    assert set(checkpoint_dir.iterdir()) == before


def test_creates_one_partition_per_row(spark):
    rows = [(2**62 + n, f'"é{n}\\') for n in range(20)] + [(None, None)]
    df = create_partition_per_row(spark, rows, SCHEMA).selectExpr(
        "*", "spark_partition_id()"
    )
    assert_same_rows(
        df, [(*row, partition_id) for partition_id, row in enumerate(rows)]
    )
    assert create_partition_per_row(spark, [], SCHEMA).isEmpty()

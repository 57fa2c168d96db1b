"""Tests for the records and files that the loader appends, skips, rejects and logs."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.errors import AnalysisException

from starmill.datasets import CUSTOMERS, LOG_SCHEMA, ORDER_ITEMS, ORDERS, PRODUCTS
from starmill.history.maintenance import (
    compact_history,
    find_failed_runs,
    compact_raw_files,
    roll_back,
)
from starmill.ingestion import loader
from starmill.ingestion.changes import changed_records
from starmill.ingestion.lineage import utc_now
from starmill.ingestion.loader import bulk_load, ingest_folder
from starmill.reports import Interrupted, JobFailed
from starmill.session import create_small_dataframe
from starmill.sources.records import text_schema
from starmill.sources.table import Contents
from tests.builders import VALID_DROP, history, version, write_drop
from tests.compare import assert_same_rows


def read_ingestion_log(warehouse):
    return warehouse.log.read().select("file_name", "status", "rows_loaded")


def test_change_detection_compares_text_against_current_version(spark):
    price = Decimal("4.50")
    stored_rows = [
        version(1, "Lamp", "", price),
        version(2, "Old", None, price),
        version(2, "New", None, price, hour=1),
        version(None, "Loose", None, None),
    ]
    expected_changes = {
        ("001", "Lamp", None, "4.50"): None,
        ("1", "lamp", None, "4.5"): ("changed", "product_name,price"),
        ("2", "Old", None, "4.50"): ("changed", "product_name"),
        ("3", None, None, None): ("new", None),
        (None, "Loose", None, None): ("new", None),
    }
    records = create_small_dataframe(
        spark, list(expected_changes), text_schema(PRODUCTS.columns)
    )
    changes = changed_records(records, history(spark, PRODUCTS, stored_rows), PRODUCTS)
    expected = [
        record + change for record, change in expected_changes.items() if change
    ]
    assert_same_rows(changes.drop("business_key"), expected)


def test_already_loaded_content_is_skipped_unless_forced(warehouse, tmp_path):
    first = write_drop(tmp_path / "a", orders=["1,5,2025-01-01,pending", "2,5,,"])
    second = write_drop(tmp_path / "b", orders=["1,5,2025-01-01,completed"])
    row_counts = [
        ingest_folder(warehouse, folder).rows_loaded
        for folder in (first, second, first)
    ]
    assert row_counts == [2, 1, 0]
    assert read_ingestion_log(warehouse).count() == 2
    assert ingest_folder(warehouse, first, force=True).rows_loaded == 1


def test_invalid_file_aborts_run_and_is_retried(warehouse, tmp_path):
    delivery = {
        **VALID_DROP,
        "orders": ["100,1,2025-03-02,completed", "101,2,2025,pending"],
    }
    folder = write_drop(tmp_path / "drop", **delivery)
    with pytest.raises(JobFailed, match='order_date "2025" is no date'):
        ingest_folder(warehouse, folder).raise_on_failure()
    retry = ingest_folder(warehouse, folder)
    assert [file.dataset for file in retry.skipped] == [CUSTOMERS, PRODUCTS]
    assert (
        warehouse.history(ORDERS).isEmpty() and warehouse.history(ORDER_ITEMS).isEmpty()
    )
    successes = [("customers.csv", "SUCCESS", 2), ("products.csv", "SUCCESS", 2)]
    assert_same_rows(
        read_ingestion_log(warehouse), successes + [("orders.csv", "FAILED", 0)] * 2
    )


def test_storage_failure_is_logged_and_raised(spark, warehouse, tmp_path, monkeypatch):
    monkeypatch.setattr(
        loader, "changed_records", lambda *_: spark.read.csv(f"{tmp_path}/gone")
    )
    with pytest.raises(AnalysisException):
        ingest_folder(warehouse, write_drop(tmp_path / "drop", orders=["1"]))
    [entry] = warehouse.log.read().collect()
    assert entry.status == "FAILED" and "PATH_NOT_FOUND" in entry.error_message


def test_failed_commit_is_logged_and_leaves_table_unchanged(
    warehouse, tmp_path, monkeypatch
):
    def fail_commit(snapshot):
        raise OSError("disk full")

    folder = write_drop(tmp_path / "drop", **VALID_DROP)
    warehouse.create_raw_tables()
    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(warehouse.raw(ORDERS), "point_at", fail_commit)
        ingest_folder(warehouse, folder)
    entries = warehouse.log.read().orderBy("ingestion_timestamp").collect()
    assert [
        (entry.file_name, entry.rows_loaded, entry.error_message) for entry in entries
    ] == [
        ("customers.csv", 2, None),
        ("products.csv", 2, None),
        ("orders.csv", 0, "OSError: disk full"),
    ]
    assert entries[-1].status == "FAILED"
    assert warehouse.history(ORDERS).isEmpty() and warehouse.unused_folders() == []
    assert [load.rows_loaded for load in ingest_folder(warehouse, folder).loads] == [
        2,
        3,
    ]


def test_each_log_entry_is_timestamped_after_its_commit(warehouse, tmp_path):
    commit_times = []
    folder = write_drop(tmp_path / "drop", **VALID_DROP)
    ingest_folder(
        warehouse, folder, before_logging=lambda _: commit_times.append(utc_now())
    )
    log_times = dict(
        warehouse.log.read().select("file_name", "ingestion_timestamp").collect()
    )
    pairs = zip(
        commit_times, (log_times[f"{name}.csv"] for name in VALID_DROP), strict=True
    )
    timestamps = [timestamp for pair in pairs for timestamp in pair]
    assert timestamps == sorted(timestamps)


def test_load_reads_history_only_for_pending_files(warehouse, tmp_path, monkeypatch):
    def spy_on_read(snapshot, *args):
        schemas.append(snapshot.schema)
        return original_read(snapshot, *args)

    folder = write_drop(tmp_path / "drop", **VALID_DROP)
    ingest_folder(warehouse, folder)
    schemas, original_read = [], Contents.read
    monkeypatch.setattr(Contents, "read", spy_on_read)
    assert len(ingest_folder(warehouse, folder).skipped) == 4
    assert schemas == [LOG_SCHEMA]
    ingest_folder(warehouse, write_drop(tmp_path / "drop", orders=["102"]))
    assert schemas == [LOG_SCHEMA, LOG_SCHEMA, ORDERS.raw_schema]


def test_crash_before_logging_does_not_lose_or_duplicate_rows(warehouse, tmp_path):
    folder = write_drop(tmp_path / "drop", orders=VALID_DROP["orders"])

    def simulate_crash(load):
        raise Interrupted

    with pytest.raises(Interrupted):
        ingest_folder(warehouse, folder, before_logging=simulate_crash)
    assert read_ingestion_log(warehouse).isEmpty()
    ingest_folder(warehouse, folder)
    assert warehouse.history(ORDERS).count() == 2
    assert_same_rows(read_ingestion_log(warehouse), [("orders.csv", "SUCCESS", 0)])


def test_new_rows_are_timestamped_after_all_stored_rows(spark, warehouse, tmp_path):
    future = datetime(2999, 1, 1)
    future_row = (1, None, None, None, "export.csv", future, "run_a")
    warehouse.raw(PRODUCTS).replace(history(spark, PRODUCTS, [future_row]))
    run = ingest_folder(warehouse, write_drop(tmp_path / "drop", orders=["1"]))
    [(*_, source_file, loaded_at, run_id)] = warehouse.history(ORDERS).collect()
    assert (source_file, run_id) == ("orders.csv", run.run_id)
    assert future < loaded_at <= warehouse.log.read().first().ingestion_timestamp


def test_bulk_load_overwrites_tables_and_keeps_duplicates(warehouse, tmp_path):
    folder = write_drop(
        tmp_path / "drop", orders=["1,2,2025-01-01, Done"] * 2, products=["x"]
    )
    for _ in range(2):
        report = bulk_load(warehouse, [folder])
    assert [load.status for load in report.loads] == ["FAILED", "SUCCESS"]
    assert warehouse.raw(PRODUCTS).unused_folders() == []
    assert_same_rows(
        warehouse.history(ORDERS).drop("_ingestion_timestamp"),
        [(1, 2, date(2025, 1, 1), " Done", "orders.csv", "run_001")] * 2,
    )


def test_rolled_back_file_can_be_reloaded(warehouse, tmp_path):
    folder = write_drop(tmp_path / "drop", products=["1,Lamp"], orders=["not a key"])
    ingest_folder(warehouse, folder)
    rollbacks = [
        roll_back(warehouse, find_failed_runs(warehouse.log.read())) for _ in range(2)
    ]
    assert [[row.effect for row in df.collect()] for df in rollbacks] == [
        ["removed"],
        [],
    ]
    assert warehouse.history(PRODUCTS).isEmpty()
    assert_same_rows(read_ingestion_log(warehouse), [("orders.csv", "FAILED", 0)])
    assert ingest_folder(warehouse, folder).rows_loaded == 1


def test_file_compaction_preserves_rows_and_skips_compacted_ranges(
    spark, warehouse, tmp_path
):
    table, large_key = warehouse.raw(ORDERS), 2**40
    for name, lines in {"a": ["1,1", f"{large_key},1", ",1"], "b": ["1,2"]}.items():
        ingest_folder(warehouse, write_drop(tmp_path / name, orders=lines))
    rows = table.read().collect()
    entries = warehouse.log.read().collect()
    compact_raw_files(warehouse)
    assert_same_rows(table.read(), rows)
    assert_same_rows(warehouse.log.read(), entries)
    range_folders = set(table.contents().folders)
    assert len(range_folders) == 3 and len(warehouse.log.contents().folders) == 1

    ingest_folder(
        warehouse, write_drop(tmp_path / "c", orders=["1,2", f"{large_key},2"])
    )
    compact_raw_files(warehouse)
    warehouse.publish_raw()
    assert len(range_folders - set(table.contents().folders)) == 1
    assert spark.table("raw.raw_orders").count() == 5


def test_history_compaction_keeps_reverts_and_case_changes_and_is_idempotent(
    spark, warehouse
):
    statuses = ["new", "new", "New", None, None, "new"]
    rows = [
        version(1, None, None, status, hour=hour)
        for hour, status in enumerate(statuses)
    ]
    table = warehouse.raw(ORDERS).replace(history(spark, ORDERS, rows))
    for _ in range(2):
        compact_history(table, ORDERS)
        assert_same_rows(table.read(), [rows[hour] for hour in (0, 2, 3, 5)])

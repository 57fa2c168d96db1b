"""Predefined queries that inspect an extract's archived drops or run trial loads of them.

Each query first restores the drops to folders. Queries that load data use a trial warehouse.
"""

from __future__ import annotations

import logging
from collections.abc import Iterable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import (
    DATASETS,
    INGESTED_AT,
    ORDER_ITEMS,
    ORDERS,
    RUN_ID,
    Dataset,
    FieldType,
)
from starmill.functions.columns import literal, to_aliased_columns, count_nulls_in_row
from starmill.functions.money import money_or_zero
from starmill.ingestion import loader
from starmill.ingestion.audit import plan_file_loads
from starmill.ingestion.changes import changed_records, read_loadable_records
from starmill.ingestion.inference import inspect_drops
from starmill.ingestion.quarantine import QUARANTINE, quarantine_files
from starmill.operators.sets import union_all
from starmill.reports import Interrupted
from starmill.session import parallel_map, create_scratch_folder, create_small_dataframe
from starmill.sources.archive import (
    parse_drop_number,
    restore_scratch_drops,
    restore_scratch_files,
    with_drop_numbers,
)
from starmill.sources.extract import read_history, read_log
from starmill.sources.fingerprint import compute_fingerprints
from starmill.sources.landing import list_all_files, list_dataset_files
from starmill.sources.records import positional_names, read_by_position
from starmill.sources.table import Contents, Table
from starmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The lineage columns that uniquely identify a file load.
_LOAD_COLUMNS = [INGESTED_AT, RUN_ID]


def discover_files(spark: SparkSession, extract: str) -> DataFrame:
    """List the files that the loader would ingest from each drop, with target tables and sizes."""
    file_rows = [
        (
            parse_drop_number(folder),
            file.name,
            file.dataset.target_table,
            file.dataset.key,
            load_order,
            file.size,
        )
        for folder in restore_scratch_drops(spark, extract)
        for load_order, file in enumerate(list_dataset_files(spark, [folder]), start=1)
    ]
    return create_small_dataframe(
        spark,
        file_rows,
        "drop_no int, file_name string, target_table string, key_column string, "
        "load_order int, size_bytes bigint",
    )


def file_fingerprint(spark: SparkSession, extract: str) -> DataFrame:
    """Return each landed file's content hash, with the copy count and first drop for that hash."""
    fingerprints_df = with_drop_numbers(
        compute_fingerprints(
            spark, list_all_files(spark, restore_scratch_drops(spark, extract))
        )
    )
    return fingerprints_df.selectExpr(
        "drop_no",
        "file_path",
        "file_hash",
        "size_bytes",
        "min(drop_no) OVER (PARTITION BY file_hash) AS first_drop",
        "count(*) OVER (PARTITION BY file_hash) AS copies",
    )


def skip_processed_files(spark: SparkSession, extract: str) -> DataFrame:
    """Classify each dataset file as a skip, a retry or a first load, using the stored audit log."""
    return with_drop_numbers(
        plan_file_loads(restore_scratch_files(spark, extract), read_log(spark, extract))
    )


def csv_positional_scan(spark: SparkSession, extract: str) -> DataFrame:
    """Read all records of the dataset files as raw string fields, by column position."""
    files = restore_scratch_files(spark, extract)
    field_names = positional_names(max(len(dataset.fields) for dataset in DATASETS))

    def scan_dataset(dataset: Dataset) -> DataFrame:
        padding = ["string(NULL)"] * (len(field_names) - len(dataset.fields))
        return (
            read_by_position(spark, files, dataset)
            .selectExpr("drop", literal(dataset.name), *dataset.columns, *padding)
            .toDF("drop", "dataset", *field_names)
        )

    return with_drop_numbers(union_all(map(scan_dataset, DATASETS)))


def csv_inferred_scan(spark: SparkSession, extract: str) -> DataFrame:
    """Return each source column's header, inferred type and null count, to detect schema drift."""
    columns_df, errors = inspect_drops(spark, restore_scratch_drops(spark, extract))
    for error in errors:
        logger.warning("%s: %s", type(error).__name__, error)
    return with_drop_numbers(columns_df)


def detect_changes(spark: SparkSession, extract: str) -> DataFrame:
    """Return each loadable file's new or changed records, relative to the stored history."""
    files = restore_scratch_files(spark, extract)

    def detect_dataset_changes(dataset: Dataset) -> DataFrame:
        incoming_df = read_loadable_records(spark, files, dataset)
        return changed_records(
            incoming_df, read_history(spark, extract, dataset), dataset
        ).selectExpr(
            "drop",
            f"{literal(dataset.name)} AS dataset",
            "business_key",
            "change_type",
            "changed_columns",
        )

    return with_drop_numbers(
        union_all(parallel_map(spark, detect_dataset_changes, DATASETS))
    )


def quarantine_bad_records(spark: SparkSession, extract: str) -> DataFrame:
    """Quarantine every value that would fail a file load, and return the quarantine table."""
    tables = quarantine_files(
        spark,
        restore_scratch_files(spark, extract),
        create_scratch_folder(spark, QUARANTINE),
    )
    return with_drop_numbers(tables[QUARANTINE].read())


def ingest_directory(spark: SparkSession, extract: str) -> DataFrame:
    """Load each drop in a separate run, and return the audit log entries that the runs wrote."""
    warehouse = Warehouse.trial(spark, extract)
    runs = [
        (parse_drop_number(folder), loader.ingest_folder(warehouse, folder).run_id)
        for folder in restore_scratch_drops(spark, extract)
    ]
    log_df = warehouse.log.read().withColumnRenamed("pipeline_run_id", "run_id")
    return log_df.join(
        create_small_dataframe(spark, runs, "drop_no int, run_id string"), "run_id"
    ).select(
        "drop_no",
        "file_name",
        "file_hash",
        "target_table",
        "status",
        "rows_loaded",
        "run_id",
        "error_message",
    )


def ingest_restart(spark: SparkSession, extract: str) -> DataFrame:
    """Simulate a crash between committing and logging the first orders file, then restart.

    Returns every row appended to the order history, with the drop and attempt that appended it.
    """
    warehouse = Warehouse.trial(spark, extract)
    runs, interrupted_run_ids = [], []

    def fail_once(load: loader.FileLoad) -> None:
        if load.file.dataset == ORDERS and not load.error and not interrupted_run_ids:
            interrupted_run_ids.append(load.lineage.run_id)
            raise Interrupted

    for folder in restore_scratch_drops(spark, extract):
        attempt = 1
        try:
            report = loader.ingest_folder(warehouse, folder, before_logging=fail_once)
        except Interrupted:
            runs.append((parse_drop_number(folder), attempt, *interrupted_run_ids))
            attempt = 2
            report = loader.ingest_folder(Warehouse(spark, warehouse.location), folder)
        runs.append((parse_drop_number(folder), attempt, report.run_id))
    attempts_df = create_small_dataframe(
        spark, runs, f"drop_no int, attempt int, {RUN_ID} string"
    )
    appended_df = warehouse.history(ORDERS).join(attempts_df, RUN_ID)
    return appended_df.select("drop_no", "attempt", *ORDERS.columns)


def ingest_write_failure(spark: SparkSession, extract: str) -> DataFrame:
    """Simulate a storage failure on the first append to the orders table, then retry that drop.

    Returns the new audit log entries, each with its table's row count just after that load.
    """
    warehouse = _FlakyWarehouse.trial(spark, extract)
    row_count_dfs = []

    def run_attempt(folder: str, attempt: int) -> None:
        def capture_row_count(load: loader.FileLoad) -> None:
            metadata_columns = to_aliased_columns(
                drop_no=str(parse_drop_number(folder)),
                attempt=str(attempt),
                file_name=literal(load.file.name),
                pipeline_run_id=literal(load.lineage.run_id),
            )
            table_df = Table(spark, load.table.location).read()
            row_count_dfs.append(
                table_df.agg(
                    *metadata_columns, *to_aliased_columns(table_rows="count(*)")
                )
            )

        loader.ingest_folder(warehouse, folder, before_logging=capture_row_count)

    for folder in restore_scratch_drops(spark, extract):
        try:
            run_attempt(folder, attempt=1)
        except _SimulatedStorageError:
            run_attempt(folder, attempt=2)
    schema = "drop_no int, attempt int, file_name string, pipeline_run_id string, table_rows bigint"
    table_counts_df = union_all(
        [create_small_dataframe(spark, [], schema), *row_count_dfs]
    )
    return table_counts_df.join(
        warehouse.log.read(), ["file_name", "pipeline_run_id"]
    ).selectExpr(
        "drop_no",
        "attempt",
        "file_name",
        "file_hash",
        "status",
        "rows_loaded",
        "table_rows",
        "pipeline_run_id AS run_id",
        "ingestion_timestamp AS logged_at",
        "error_message",
    )


def incremental_append(spark: SparkSession, extract: str) -> DataFrame:
    """Reload every order item file regardless of the audit log, and return the appended rows."""
    history_table = Warehouse.trial(spark, extract).raw(ORDER_ITEMS)
    files = [
        file
        for file in restore_scratch_files(spark, extract)
        if file.dataset == ORDER_ITEMS
    ]
    loads_df = _summarize_loads(
        spark, [loader.append_file(history_table, file) for file in files]
    )
    history_df = history_table.read()
    return history_df.join(loads_df, _LOAD_COLUMNS).select(
        "drop_no", *history_df.columns
    )


def bulk_load(spark: SparkSession, extract: str) -> DataFrame:
    """Bulk load all drops into an empty raw layer, and return load metrics for each file."""
    warehouse = Warehouse.trial(spark)
    report = loader.bulk_load(warehouse, restore_scratch_drops(spark, extract))

    def select_metric_inputs(dataset: Dataset) -> DataFrame:
        price_expr = next(
            (field.name for field in dataset.fields if field.kind is FieldType.PRICE),
            "NULL",
        )
        return warehouse.history(dataset).select(
            *_LOAD_COLUMNS,
            *to_aliased_columns(
                key=dataset.key,
                nulls=count_nulls_in_row(dataset.columns),
                price=price_expr,
            ),
        )

    metrics_df = (
        union_all(map(select_metric_inputs, DATASETS))
        .groupBy(_LOAD_COLUMNS)
        .agg(
            *to_aliased_columns(
                n="count(*)",
                keys="count(DISTINCT key)",
                nulls="sum(nulls)",
                sum="sum(price)",
            )
        )
    )
    return (
        _summarize_loads(spark, report.loads)
        .join(metrics_df, _LOAD_COLUMNS, "left")
        .select(
            "drop_no",
            "dataset",
            "status",
            *to_aliased_columns(
                row_count="ifnull(n, 0)",
                key_count="ifnull(keys, 0)",
                null_values="ifnull(nulls, 0)",
                price_total=money_or_zero("sum"),
            ),
        )
    )


class _SimulatedStorageError(OSError):
    """The storage error injected by ``ingest_write_failure``."""


class _FlakyTable(Table):
    """A table that simulates a single storage failure, on the first commit of new rows."""

    _has_failed = False

    def point_at(self, snapshot: Contents) -> Table:
        if not self._has_failed and snapshot.folders != self.contents().folders:
            self._has_failed = True
            raise _SimulatedStorageError(
                f"The storage of {self.location} refused a write."
            )
        return super().point_at(snapshot)


class _FlakyWarehouse(Warehouse):
    @cached_property
    def _orders(self) -> Table:
        return _FlakyTable(self.spark, super().raw(ORDERS).location)

    def raw(self, dataset: Dataset) -> Table:
        return self._orders if dataset == ORDERS else super().raw(dataset)


def _summarize_loads(
    spark: SparkSession, loads: Iterable[loader.FileLoad]
) -> DataFrame:
    rows = [
        (
            parse_drop_number(load.file.drop),
            load.file.dataset.name,
            load.status,
            load.lineage.loaded_at,
            load.lineage.run_id,
        )
        for load in loads
    ]
    return create_small_dataframe(
        spark,
        rows,
        f"drop_no int, dataset string, status string, {INGESTED_AT} timestamp_ntz, {RUN_ID} string",
    )

"""Jobs that rewrite raw history: file compaction, history compaction, rollback and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.datasets import (
    CUSTOMERS,
    DATASETS,
    FAILED,
    INGESTED_AT,
    ORDER_ITEMS,
    ORDER_STATUSES,
    ORDERS,
    PRODUCTS,
    RUN_ID,
    SUCCESS,
    Dataset,
)
from starmill.functions.columns import comma_join, literal, to_aliased_columns
from starmill.history.timeline import load_order, drop_consecutive_duplicates
from starmill.operators.joins import skew_join
from starmill.operators.key_ranges import KeyRanges
from starmill.operators.merge import compact_table
from starmill.operators.sets import union_all
from starmill.operators.versions import get_latest_values, get_latest_versions
from starmill.session import Scratch, parallel_map, materialize
from starmill.sources.table import Table
from starmill.sources.warehouse import Warehouse

QUARANTINE_SCHEMA = "QUARANTINE"

# Conditions that reject a key's current version, keyed by the recorded quarantine reason.
REJECTION_RULES = {
    CUSTOMERS: {"no email": "email IS NULL", "no country": "country IS NULL"},
    PRODUCTS: {f"no {name}": f"{name} IS NULL" for name in PRODUCTS.attribute_names},
    ORDERS: {
        "no order_date": "order_date IS NULL",
        "no accepted status": f"(status IN ({comma_join(map(literal, ORDER_STATUSES))})) IS NOT TRUE",
    },
    ORDER_ITEMS: {
        "quantity not positive": "quantity <= 0",
        "negative price": "unit_price < 0",
    },
}
# Foreign key relationships. Each foreign key column has the same name as the parent's key.
PARENT_DATASETS = {ORDERS: (CUSTOMERS,), ORDER_ITEMS: (ORDERS, PRODUCTS)}


def compact_raw_files(warehouse: Warehouse) -> None:
    """Compact per-load folders into fewer folders to speed up scans. Rows are unchanged."""

    def compact(table: Table) -> None:
        if table is not warehouse.log:
            compact_table(table, key=table.read().columns[0])
        elif len(table.contents().folders) > 1:
            table.replace(table.read().hint("rebalance"), table.notes())

    parallel_map(warehouse.spark, compact, warehouse.raw_layer().values())


def compact_history(table: Table, dataset: Dataset) -> None:
    """Rewrite a history table, dropping versions that were never current or changed nothing.

    Every key's point-in-time state is preserved. Readers see the old table until the new one
    is complete.
    """
    history = table.read()
    latest_per_load = get_latest_versions(history, dataset, per=INGESTED_AT)
    ordering = load_order(history, dataset)
    table.replace(
        drop_consecutive_duplicates(latest_per_load, ordering, dataset.attribute_names)
    )


def find_failed_runs(log: DataFrame) -> DataFrame:
    """Return the IDs of runs that failed on a file and so only partially loaded their file drop."""
    return log.filter(f"status = '{FAILED}'").select("pipeline_run_id")


def roll_back(warehouse: Warehouse, run_ids: DataFrame) -> DataFrame:
    """Delete the given runs' rows and success log entries so that their files can be reloaded.

    ``run_ids`` must have one column. Returns the keys whose current version was deleted, with the
    restored version, if any. The log is updated first so that an interrupted job never leaves a
    file marked as loaded after its rows are deleted; rerunning completes the rollback. A rollback
    moves load timestamps backwards, so incremental fact tables need a full refresh afterwards.
    """
    rollback_ids = materialize(
        run_ids.toDF(RUN_ID).distinct().selectExpr("*", "true AS undone")
    )
    success_entries = rollback_ids.selectExpr(
        f"{RUN_ID} AS pipeline_run_id", f"'{SUCCESS}' AS status"
    )
    warehouse.log.replace(
        skew_join(
            warehouse.log.read(), success_entries, success_entries.columns, "anti"
        )
    )

    def roll_back_dataset(dataset: Dataset) -> DataFrame:
        history = warehouse.history(dataset)
        warehouse.raw(dataset).replace(skew_join(history, rollback_ids, RUN_ID, "anti"))
        return _compute_rollback_effects(
            skew_join(history, rollback_ids, RUN_ID, "left"), dataset
        )

    return union_all(parallel_map(warehouse.spark, roll_back_dataset, DATASETS))


def quarantine_invalid_keys(warehouse: Warehouse) -> int:
    """Move all versions of invalid keys to quarantine and return the number of rows moved.

    A key is invalid if it is null, or if its current version matches one of the
    ``REJECTION_RULES`` or references a missing or quarantined parent. Rows are appended unchanged,
    with a ``quarantine_reason``, to the table of the same name in the quarantine schema.
    Incremental fact tables need a full refresh afterwards.
    """
    with Scratch(warehouse.spark) as scratch:
        reasons_by_dataset: dict[Dataset, DataFrame] = {}
        for dataset in DATASETS:
            reasons_by_dataset[dataset] = scratch.store(
                _get_rejection_reasons(warehouse, dataset, reasons_by_dataset)
            )
        moved_counts = parallel_map(
            warehouse.spark,
            lambda ds: _move_to_quarantine(warehouse, ds, reasons_by_dataset[ds]),
            DATASETS,
        )
    return sum(moved_counts)


def _get_rejection_reasons(
    warehouse: Warehouse, dataset: Dataset, reasons_by_dataset: dict[Dataset, DataFrame]
) -> DataFrame:
    """Return each key with its first matching rejection reason, or null if it is valid."""
    current = get_latest_values(warehouse.history(dataset), dataset)
    rules = {"no key": f"{dataset.key} IS NULL", **REJECTION_RULES[dataset]}
    for parent in PARENT_DATASETS.get(dataset, ()):
        valid_parents = reasons_by_dataset[parent].filter("quarantine_reason IS NULL")
        current = KeyRanges.of(valid_parents.select(parent.key)).mark(
            current, f"_in_{parent.name}"
        )
        rules[f"no remaining {parent.key}"] = f"NOT _in_{parent.name}"
    cases = " ".join(
        f"WHEN {condition} THEN {literal(reason)}"
        for reason, condition in rules.items()
    )
    return current.selectExpr(dataset.key, f"CASE {cases} END AS quarantine_reason")


def _move_to_quarantine(
    warehouse: Warehouse, dataset: Dataset, rejection_reasons: DataFrame
) -> int:
    """Move rejected rows from the raw table to quarantine and return the row count.

    The quarantine table is written first and records its source folders, so retrying after an
    interruption neither loses nor duplicates rows.
    """
    raw = warehouse.raw(dataset)
    quarantine = warehouse.table(QUARANTINE_SCHEMA, dataset.raw_table)
    history = raw.read()
    source_metadata = {"taken_from": raw.contents().folders}
    rejected_keys = rejection_reasons.filter("quarantine_reason IS NOT NULL")
    key_ranges = KeyRanges.of(rejected_keys.select(dataset.key))
    candidate_rows = key_ranges.narrow(history)
    staged = quarantine.stage(
        skew_join(candidate_rows, rejected_keys, dataset.key, nulls_match=True)
    )
    moved_count = staged.read(warehouse.spark).count()
    if quarantine.notes() != source_metadata:
        quarantine.append(staged, source_metadata)
    if moved_count:
        raw.replace(key_ranges.lacking(history, nulls_match=True))
    return moved_count


def _compute_rollback_effects(
    flagged_history: DataFrame, dataset: Dataset
) -> DataFrame:
    load_struct = f"struct({INGESTED_AT}, {RUN_ID}, undone)"
    return (
        flagged_history.filter(f"{dataset.key} IS NOT NULL")
        .groupBy(dataset.key)
        .agg(
            *to_aliased_columns(
                was=f"max({load_struct})",
                now=f"max({load_struct}) FILTER (WHERE undone IS NULL)",
            )
        )
        .filter("was.undone")
        .selectExpr(
            f"{literal(dataset.name)} AS dataset",
            f"{dataset.key} AS business_key",
            f"was.{RUN_ID} AS undone_run_id",
            "IF(now IS NULL, 'removed', 'reverted') AS effect",
            f"now.{RUN_ID} AS restored_run_id",
            f"now.{INGESTED_AT} AS restored_loaded_at",
        )
    )

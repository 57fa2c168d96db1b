"""Load landed files into the raw tables, committing each file atomically.

The expensive steps (parse, compare, write) are not visible to readers, so a run stages its files
in parallel. The commits are cheap and are then applied strictly in order.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession

from starmill.datasets import DATASETS, FAILED, LOG_SCHEMA, LOG_TABLE, SUCCESS, Dataset
from starmill.functions.columns import to_aliased_columns
from starmill.functions.parsing import is_bad_value, typed_column
from starmill.ingestion.audit import SKIP, LogEntry, plan_file_loads
from starmill.ingestion.changes import changed_records
from starmill.ingestion.lineage import Lineage, make_monotonic_clock, new_run_id
from starmill.reports import Report
from starmill.session import Scratch, parallel_map
from starmill.sources.landing import LandedFile, list_dataset_files
from starmill.sources.records import read_by_position
from starmill.sources.table import Contents, Table
from starmill.sources.warehouse import Warehouse
from starmill.sources.watermarks import (
    read_watermark,
    build_watermark_metadata,
    watermark_of,
)

logger = logging.getLogger(__name__)

BULK_RUN_ID = "run_001"


@dataclass(frozen=True)
class FileLoad:
    """The state of a file load: parsed ``records``, then ``staged`` rows, or an ``error``.

    For failures other than invalid data, ``crash`` holds the exception.
    """

    file: LandedFile
    table: Table
    lineage: Lineage
    records: DataFrame | None = None
    staged: Contents | None = None
    staged_rows: int = 0
    error: str | None = None
    crash: Exception | None = None

    @property
    def status(self) -> str:
        return FAILED if self.error else SUCCESS

    @property
    def rows_loaded(self) -> int:
        return 0 if self.error else self.staged_rows

    def log_entry(self, file_hash: str, logged_at: datetime) -> LogEntry:
        return LogEntry(
            file_name=self.file.name,
            file_hash=file_hash,
            target_table=self.file.dataset.target_table,
            pipeline_run_id=self.lineage.run_id,
            status=self.status,
            rows_loaded=self.rows_loaded,
            ingestion_timestamp=logged_at,
            error_message=self.error,
        )


@dataclass(frozen=True)
class LoadReport(Report):
    """Summary of the files that a run attempted, and those it skipped as already loaded."""

    run_id: str
    loads: Sequence[FileLoad]
    skipped: Sequence[LandedFile] = ()

    @property
    def rows_loaded(self) -> int:
        return sum(load.rows_loaded for load in self.loads)

    @property
    def error(self) -> str | None:
        return next(
            (f"{load.file.path}: {load.error}" for load in self.loads if load.error),
            None,
        )

    def details(self) -> list[str]:
        return [
            f"run {self.run_id}",
            *(f"{file.name}: already loaded" for file in self.skipped),
            *(
                f"{load.file.name}: {load.status}, {load.rows_loaded} rows"
                for load in self.loads
            ),
        ]


def ingest_folder(
    warehouse: Warehouse,
    folder: str,
    *,
    datasets: Sequence[Dataset] = DATASETS,
    force: bool = False,
    before_logging: Callable[[FileLoad], None] | None = None,
) -> LoadReport:
    """Load the ``datasets`` of one drop under a new run ID, appending only new and changed rows.

    Files whose content has already been loaded are skipped without an audit log entry, unless
    ``force`` is set. Skipping only needs a file hash and a log lookup, not a history table scan.

    The first file that fails, for any reason, is logged and ends the run; earlier files stay
    committed. Invalid values produce a failed report. Any other failure is logged and then
    re-raised, since a retry may succeed.

    Rows are committed before their log entry is timestamped and written, and ``before_logging`` is
    called in between. A run interrupted at that point loses no data: the next run repeats change
    detection and finds the rows already stored.
    """
    spark = warehouse.spark
    audit_log = warehouse.log
    run_id = new_run_id()
    files = list_dataset_files(spark, [folder], datasets)
    warehouse.create_raw_tables(datasets)
    load_plan = {
        row.file_name: row for row in plan_file_loads(files, audit_log.read()).collect()
    }
    pending_files = [
        file for file in files if force or load_plan[file.name].decision != SKIP
    ]
    if not pending_files:
        return LoadReport(run_id, [], files)

    history_tables = [
        table for name, table in warehouse.raw_layer().items() if name != LOG_TABLE
    ]
    clock = make_monotonic_clock(
        [read_watermark(audit_log), *parallel_map(spark, watermark_of, history_tables)]
    )
    planned = [
        FileLoad(
            file, warehouse.raw(file.dataset), Lineage(file.name, next(clock), run_id)
        )
        for file in pending_files
    ]
    prepared = _stage_changes(spark, planned)
    attempted = []
    for load in _take_through_first_failure(map(partial(_try_step, _commit), prepared)):
        if before_logging:
            before_logging(load)
        entry = load.log_entry(load_plan[load.file.name].file_hash, next(clock))
        audit_log.append(
            audit_log.stage_few([entry], LOG_SCHEMA),
            build_watermark_metadata(entry.ingestion_timestamp),
        )
        attempted.append(load)
    _finalize_loads(attempted, abandoned=prepared[len(attempted) :])
    return LoadReport(
        run_id, attempted, [file for file in files if file not in pending_files]
    )


def append_file(table: Table, file: LandedFile) -> FileLoad:
    """Append a file's new and changed rows to a history table, bypassing the audit log."""
    lineage = Lineage(
        file.name, next(make_monotonic_clock([watermark_of(table)])), new_run_id()
    )
    (prepared,) = _stage_changes(table.spark, [FileLoad(file, table, lineage)])
    load = _try_step(_commit, prepared)
    _finalize_loads([load])
    return load


def bulk_load(
    warehouse: Warehouse,
    folders: Sequence[str],
    run_id: str = BULK_RUN_ID,
    datasets: Sequence[Dataset] = DATASETS,
) -> LoadReport:
    """Reset the raw layer and load every record from the drops, for an initial load or backfill.

    There is no file skipping, change detection or audit logging. A failed file does not block
    the others.
    """
    files = list_dataset_files(warehouse.spark, folders, datasets)
    clock = make_monotonic_clock([])
    warehouse.create_raw_tables(datasets, reset=True)
    planned = [
        FileLoad(
            file, warehouse.raw(file.dataset), Lineage(file.name, next(clock), run_id)
        )
        for file in files
    ]

    def stage_all_records(load: FileLoad) -> FileLoad:
        records, get_validation_error = _read(load)
        return replace(_stage(load, records), error=get_validation_error())

    prepared = parallel_map(
        warehouse.spark, partial(_try_step, stage_all_records), planned
    )
    loads = [_try_step(_commit, load) for load in prepared]
    _finalize_loads(loads)
    return LoadReport(run_id, loads)


def _stage_changes(spark: SparkSession, planned: Sequence[FileLoad]) -> list[FileLoad]:
    """Parse each file once, and stage changes only for the files before the first failure."""

    def parse_file(load: FileLoad) -> FileLoad:
        records, get_validation_error = _read(load)
        return replace(
            load, records=scratch.store(records), error=get_validation_error()
        )

    def stage_changed_records(load: FileLoad) -> FileLoad:
        return _stage(
            load, changed_records(load.records, load.table.read(), load.file.dataset)
        )

    with Scratch(spark) as scratch:
        parsed = parallel_map(spark, partial(_try_step, parse_file), planned)
        return parallel_map(
            spark,
            partial(_try_step, stage_changed_records),
            _take_through_first_failure(parsed),
        )


def _read(load: FileLoad) -> tuple[DataFrame, Callable[[], str | None]]:
    """Return a file's records and a function that returns their validation error, if any.

    The function reads observed metrics, so call it only after the records have been written.
    """
    dataset = load.file.dataset
    observation = Observation()
    error_cases = " ".join(
        f"WHEN {is_bad_value(field)} "
        f"THEN concat('{field.name} \"', {field.name}, '\" is no {field.kind.name.lower()}')"
        for field in dataset.typed_fields
    )
    records = (
        read_by_position(load.table.spark, [load.file], dataset)
        .selectExpr(*dataset.columns, f"CASE {error_cases} END AS _bad")
        .observe(
            observation, *to_aliased_columns(bad="count(_bad)", example="min(_bad)")
        )
        .drop("_bad")
    )

    def get_validation_error() -> str | None:
        metrics = observation.get
        message = f"Bad values in {metrics['bad']} record(s); for example, {metrics['example']}."
        return message if metrics["bad"] else None

    return records, get_validation_error


def _stage(load: FileLoad, records: DataFrame) -> FileLoad:
    """Stage typed rows, sorted by key within partitions to enable data skipping on key lookups."""
    dataset = load.file.dataset
    observation = Observation()
    typed_df = records.selectExpr(
        *map(typed_column, dataset.fields)
    ).sortWithinPartitions(dataset.key)
    staged = load.table.stage(
        load.lineage.stamp(typed_df).observe(
            observation, *to_aliased_columns(rows="count(*)")
        )
    )
    return replace(load, staged=staged, staged_rows=observation.get["rows"])


def _commit(load: FileLoad) -> FileLoad:
    if load.staged_rows:
        load.table.append(load.staged, build_watermark_metadata(load.lineage.loaded_at))
    logger.info("Appended %d rows from %s", load.rows_loaded, load.file.path)
    return load


def _try_step(step: Callable[[FileLoad], FileLoad], load: FileLoad) -> FileLoad:
    """Apply ``step`` unless the load has already failed, capturing any exception as its error."""
    if load.error:
        return load
    try:
        return step(load)
    except Exception as exc:
        return replace(load, error=f"{type(exc).__name__}: {exc}", crash=exc)


def _take_through_first_failure(loads: Iterable[FileLoad]) -> Iterator[FileLoad]:
    for load in loads:
        yield load
        if load.error:
            return


def _finalize_loads(
    attempted: Sequence[FileLoad], abandoned: Sequence[FileLoad] = ()
) -> None:
    """Discard uncommitted staged data and re-raise the first captured exception, if any."""
    for load in (*(load for load in attempted if not load.rows_loaded), *abandoned):
        if load.staged:
            load.table.discard(load.staged)
    for load in attempted:
        if load.crash:
            raise load.crash
        if load.error:
            logger.warning("Rejected %s: %s", load.file.path, load.error)

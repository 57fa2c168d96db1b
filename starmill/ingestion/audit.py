"""The audit log: one row per attempted file load."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from starmill.datasets import FAILED, SUCCESS
from starmill.functions.columns import comma_join, literal, to_aliased_columns
from starmill.sources.fingerprint import compute_fingerprints
from starmill.sources.landing import LandedFile

SKIP, RETRY, LOAD = "skip", "retry", "load"


class LogEntry(NamedTuple):
    """An audit log row, with fields in schema order."""

    file_name: str
    file_hash: str
    target_table: str
    pipeline_run_id: str
    status: str
    rows_loaded: int
    ingestion_timestamp: datetime
    error_message: str | None


def plan_file_loads(files: Sequence[LandedFile], log: DataFrame) -> DataFrame:
    """Hash each dataset file and decide from the log whether to ``skip``, ``retry`` or ``load``.

    Files are identified by content hash and target table, not by name. A file with any successful
    load is always skipped, regardless of earlier or later failures.
    """
    target_tables = {file.name: file.dataset.target_table for file in files}
    map_entries = comma_join(
        literal(text) for pair in target_tables.items() for text in pair
    )
    target_table_expr = (
        f"CAST(map({map_entries}) AS map<string, string>)[file_path] AS target_table"
    )
    file_hashes = compute_fingerprints(log.sparkSession, files).selectExpr(
        "drop", "file_path AS file_name", target_table_expr, "file_hash"
    )
    attempts = log.groupBy("file_hash", "target_table").agg(
        *to_aliased_columns(
            successes=f"count_if(status = '{SUCCESS}')",
            failures=f"count_if(status = '{FAILED}')",
        )
    )
    return file_hashes.join(attempts, ["file_hash", "target_table"], "left").selectExpr(
        *file_hashes.columns,
        "ifnull(successes, 0) AS successes",
        "ifnull(failures, 0) AS failures",
        f"IF(successes > 0, '{SKIP}', IF(failures > 0, '{RETRY}', '{LOAD}')) AS decision",
    )

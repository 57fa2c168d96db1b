"""Spark session setup, shared scratch storage and parallel job execution."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, from_json, inline, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from starmill.sources.filesystem import FileSystem, write_and_read_back

Item = TypeVar("Item")
Result = TypeVar("Result")
# Materialization strategy for a DataFrame that is read repeatedly, e.g. ``Scratch.store``.
Store = Callable[[DataFrame], DataFrame]

MAX_PARALLEL_JOBS = 8
RELEASE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Thresholds for splitting skewed join partitions. Spark defaults to 5x the median and 256 MB.
SKEW_SETTINGS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "3",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
}

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    **SKEW_SETTINGS,
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
}


def create_session(
    app_name: str = "starmill", settings: dict | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings; ``settings`` take precedence."""
    merged_settings = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def apply_default_settings(spark: SparkSession, settings: dict) -> None:
    """Apply any ``settings`` that are not already set on the session.

    They are not reverted, because they must still apply when lazy results are evaluated.
    """
    for key, value in settings.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def configured(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Set a config value for the duration of a ``with`` block, unless it is already set."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


class Scratch:
    """Temporary storage for intermediate results, accessible to all executors.

    Data is written under ``spark.checkpoint.dir``, which is optional only in local mode. It is
    deleted when freed, when the ``with`` block exits, or at the latest when the application ends.
    """

    def __init__(self, spark: SparkSession):
        context = spark.sparkContext
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not shared_dir:
            if context.master.partition("[")[0] != "local":
                raise ValueError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            shared_dir = f"file:{tempfile.gettempdir()}"
        self._spark, self._shared = spark, shared_dir
        self._files = FileSystem(spark, shared_dir)
        self._folders: dict[DataFrame, str] = {}

    def __enter__(self) -> Scratch:
        return self

    def __exit__(self, *_) -> None:
        self._files.remove_own_folders()

    def folder(self, purpose: str) -> str:
        path = f"{self._shared}/starmill-{purpose}-{uuid.uuid4().hex[:12]}"
        return self._files.make_folder(path, temporary=True)

    def store(self, rows: DataFrame, *superseded: DataFrame) -> DataFrame:
        """Materialize ``rows``, free the ``superseded`` DataFrames and return a scan of the result.

        This truncates lineage and survives executor loss, so upstream shuffle files are released
        immediately. It also gives the optimizer accurate size statistics, so later joins
        broadcast the result only if it is actually small.
        """
        folder = self.folder("rows")
        with configured(rows.sparkSession, RELEASE_SHUFFLE_FILES, "true"):
            stored_df = write_and_read_back(self._spark, folder, rows)
        self._folders[stored_df] = folder
        self.free(*superseded)
        return stored_df

    def free(self, *dfs: DataFrame) -> None:
        """Delete the files backing ``dfs``, ignoring DataFrames that were not stored here."""
        for df in dfs:
            if df in self._folders:
                self._files.remove_own_folder(self._folders.pop(df))


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that is deleted when the application ends."""
    return Scratch(spark).folder(purpose)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` with ``Scratch.store`` for the lifetime of the application."""
    return Scratch(rows.sparkSession).store(rows)


def unstored(rows: DataFrame) -> DataFrame:
    """Return ``rows`` unchanged. With this no-op ``Store``, every consumer recomputes them."""
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def parallel_map(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run an independent Spark job per item concurrently, so small jobs can use idle executors."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(job), item) for item in items
        ]
        return [future.result() for future in futures]


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], Result]) -> list[Result]:
    """Run unrelated zero-argument jobs concurrently using ``parallel_map``."""
    return parallel_map(spark, lambda job: job(), jobs)


def rows_to_arrow(rows: Sequence[Sequence], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(_parse_schema(schema))
    return pa.table(
        [[row[i] for row in rows] for i in range(len(arrow_schema))],
        schema=arrow_schema,
    )


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few rows (e.g. a job report) without starting a Python worker."""
    return spark.createDataFrame(rows_to_arrow(rows, schema), _parse_schema(schema))


def create_partition_per_row(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame with one row per partition, for costly tasks like file hashing."""
    rows_json = json.dumps(
        [dict(zip(_parse_schema(schema).names, row)) for row in rows]
    )
    rows_array = from_json(lit(rows_json), ArrayType(_parse_schema(schema)))
    index_df = spark.range(0, len(rows), numPartitions=max(len(rows), 1))
    return index_df.select(inline(F.slice(rows_array, expr("int(id) + 1"), 1)))


@cache
def _parse_schema(schema: str) -> StructType:
    return StructType.fromDDL(schema)

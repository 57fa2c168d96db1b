"""Readers for an extract: a folder with one ``<table>.parquet`` file or folder per source table.

An extract contains the raw history, the audit log and the archived landing area. The built-in
queries take an extract path and treat it as read-only. Queries that don't need the landing area
also accept the location of a live warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import DATASETS, LOG_SCHEMA, LOG_TABLE, Dataset
from starmill.sources.table import Contents, Table

LANDING_FILES = "landing_files"
LANDING_LINES = "landing_lines"

SCHEMAS = {
    **{dataset.raw_table: dataset.raw_schema for dataset in DATASETS},
    LOG_TABLE: LOG_SCHEMA,
    LANDING_FILES: (
        "file_id bigint, drop_no int, file_path string, header_line string, landed_at timestamp_ntz"
    ),
    LANDING_LINES: "line_id bigint, file_id bigint, line_text string",
}


def table_path(extract: str, name: str) -> str:
    return f"{extract}/{name}.parquet"


def get_source_snapshot(spark: SparkSession, extract: str, name: str) -> Contents:
    """Return a source table's snapshot, using its declared schema to avoid an inference job."""
    live_table = Table(spark, f"{extract}/raw/{name}")
    export_path = live_table.files.qualify(table_path(extract, name))
    return live_table.contents() or Contents(SCHEMAS[name], [export_path])


def read_table(spark: SparkSession, extract: str, name: str) -> DataFrame:
    return get_source_snapshot(spark, extract, name).read(spark)


def read_history(spark: SparkSession, extract: str, dataset: Dataset) -> DataFrame:
    return read_table(spark, extract, dataset.raw_table)


def read_histories(spark: SparkSession, extract: str) -> dict[Dataset, DataFrame]:
    return {dataset: read_history(spark, extract, dataset) for dataset in DATASETS}


def read_log(spark: SparkSession, extract: str) -> DataFrame:
    return read_table(spark, extract, LOG_TABLE)

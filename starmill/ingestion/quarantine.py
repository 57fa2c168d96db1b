"""Quarantine the invalid records that cause a file load to fail, so they can be repaired."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import DATASETS, Dataset
from starmill.functions.columns import literal, record, explode_matching_cases
from starmill.functions.parsing import is_bad_value, typed_column
from starmill.operators.sets import union_all
from starmill.session import parallel_map
from starmill.sources.landing import LandedFile
from starmill.sources.records import NOT_BLANK, read_numbered_lines, with_fields
from starmill.sources.table import Table

QUARANTINE = "quarantine"

_POSITION_COLUMNS = ("drop", "file_name", "line_no")


def quarantine_files(
    spark: SparkSession, files: Sequence[LandedFile], location: str
) -> dict[str, Table]:
    """Route every record of the dataset files to exactly one table under ``location``.

    ``quarantine`` has one row per invalid value, with the reason, line number and raw line. Valid
    records are cast to their types and written to the table named after their dataset.
    """
    lines_df = read_numbered_lines(spark, files).filter(f"line_no > 1 AND {NOT_BLANK}")
    outputs, invalid_dfs = {}, []
    for dataset in DATASETS:
        outputs[dataset.name], invalid_df = _split_valid_and_invalid(lines_df, dataset)
        invalid_dfs.append(invalid_df)
    outputs[QUARANTINE] = union_all(invalid_dfs)

    def write_table(name: str) -> tuple[str, Table]:
        return name, Table(spark, f"{location}/{name}").replace(outputs[name])

    return dict(parallel_map(spark, write_table, outputs))


def _split_valid_and_invalid(
    lines_df: DataFrame, dataset: Dataset
) -> tuple[DataFrame, DataFrame]:
    """Split a dataset's lines into typed valid records and one row per invalid value."""
    dataset_lines_df = lines_df.filter(f"file_name = {literal(dataset.file_name)}")
    parsed_df = with_fields(dataset_lines_df, dataset.columns)
    error_cases = {
        is_bad_value(field): record(
            column_name=literal(field.name),
            expected_type=literal(field.kind.name.lower()),
            bad_value=field.name,
        )
        for field in dataset.typed_fields
    }
    checked_df = parsed_df.selectExpr(
        "*", explode_matching_cases(error_cases.items(), keep_unmatched=True)
    )
    valid_df = checked_df.filter("bad_value IS NULL")
    invalid_df = checked_df.filter("bad_value IS NOT NULL")
    return (
        valid_df.selectExpr(*_POSITION_COLUMNS, *map(typed_column, dataset.fields)),
        invalid_df.select(
            *_POSITION_COLUMNS, "column_name", "expected_type", "bad_value", "line_text"
        ),
    )

"""Read files using their header names, inferring column types from all values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import DATASETS, FieldType
from starmill.functions.columns import comma_join, literal, to_aliased_columns, record
from starmill.functions.parsing import is_number, parse
from starmill.operators.sets import union_all
from starmill.session import create_small_dataframe
from starmill.sources.landing import LandedFile, list_dataset_files, get_drop_name
from starmill.sources.records import FileLayout, group_by_layout

COLUMNS_SCHEMA = (
    "drop string, file_name string, column_no int, column_name string, inferred_type string, "
    "row_count bigint, null_count bigint, expected_name string, name_matches boolean"
)

# Maps each inferred type to its Spark SQL type.
SPARK_TYPES = {
    "integer": "bigint",
    "number": "double",
    "date": "date",
    "text": "string",
}

# Bit flags for the types a value can be parsed as. A column's type comes from their bitwise AND.
_INTEGER, _NUMBER, _DATE = 1, 2, 4


class EmptyFileError(ValueError):
    """Raised when a file exists but contains no records."""


def infer_columns(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Return one ``COLUMNS_SCHEMA`` row per header field of each file that has records.

    ``inferred_type`` is the first of integer, number and date that matches every non-null value,
    falling back to text. ``expected_name`` is the column that the loader maps that position to.
    """
    unpivoted_dfs = [
        _read_unpivoted(spark, layout) for layout in group_by_layout(spark, files)
    ]
    if not unpivoted_dfs:
        return create_small_dataframe(spark, [], COLUMNS_SCHEMA)
    type_mask = f"""CASE WHEN value IS NULL THEN NULL
                    WHEN {parse("value", FieldType.INTEGER)} IS NOT NULL THEN {_INTEGER | _NUMBER}
                    WHEN {is_number("value")} THEN {_NUMBER}
                    WHEN {parse("value", FieldType.DATE)} IS NOT NULL THEN {_DATE}
                    ELSE 0 END"""
    group_columns = ("drop", "file_name", "column_no", "column_name")
    return (
        union_all(unpivoted_dfs)
        .groupBy(*group_columns, "expected_name")
        .agg(
            *to_aliased_columns(
                fits=f"bit_and({type_mask})",
                row_count="count(*)",
                filled="count(value)",
            )
        )
        .selectExpr(
            *group_columns,
            f"""CASE WHEN fits & {_INTEGER} > 0 THEN 'integer'
                     WHEN fits & {_NUMBER} > 0 THEN 'number'
                     WHEN fits & {_DATE} > 0 THEN 'date'
                     ELSE 'text' END AS inferred_type""",
            "row_count",
            "row_count - filled AS null_count",
            "expected_name",
            "ifnull(column_name = expected_name, false) AS name_matches",
        )
    )


def inspect_drops(
    spark: SparkSession, folders: Sequence[str]
) -> tuple[DataFrame, list[FileNotFoundError | EmptyFileError]]:
    """Return the dataset files' inferred columns, and an error for each missing or empty file."""
    files = list_dataset_files(spark, folders)
    columns = infer_columns(spark, files).collect()
    existing_files = {(file.drop, file.name) for file in files}
    non_empty_files = {(column["drop"], column["file_name"]) for column in columns}
    errors = []
    for folder in folders:
        drop = get_drop_name(spark, folder)
        for name in (dataset.file_name for dataset in DATASETS):
            if (drop, name) not in existing_files:
                errors.append(FileNotFoundError(f"{folder} has no {name}"))
            elif (drop, name) not in non_empty_files:
                errors.append(EmptyFileError(f"{folder}/{name} has no records"))
    return create_small_dataframe(spark, columns, COLUMNS_SCHEMA), errors


def read_inferred(spark: SparkSession, folder: str, file_name: str) -> DataFrame:
    """Read a dataset file with its header names and inferred types, for ad hoc exploration.

    Raises ``FileNotFoundError`` if it is missing and ``EmptyFileError`` if it has no records.
    """
    files = [
        file for file in list_dataset_files(spark, [folder]) if file.name == file_name
    ]
    if not files:
        raise FileNotFoundError(f"{folder} has no {file_name}")
    columns = sorted(
        infer_columns(spark, files).collect(), key=lambda column: column.column_no
    )
    if not columns:
        raise EmptyFileError(f"{folder}/{file_name} has no records")
    (layout,) = group_by_layout(spark, files)
    cast_exprs = [
        f"CAST({field} AS {SPARK_TYPES[column.inferred_type]})"
        for field, column in zip(layout.columns, columns)
    ]
    column_names = [
        column.column_name or field for field, column in zip(layout.columns, columns)
    ]
    return layout.read(spark).selectExpr(*cast_exprs).toDF(*column_names)


def _read_unpivoted(spark: SparkSession, layout: FileLayout) -> DataFrame:
    def get_name_literal(names: Sequence[str | None], index: int) -> str:
        return (
            literal(names[index])
            if index < len(names) and names[index]
            else "string(NULL)"
        )

    column_structs = comma_join(
        record(
            column_no=str(index + 1),
            column_name=get_name_literal(layout.header, index),
            expected_name=get_name_literal(layout.dataset.columns, index),
            value=column,
        )
        for index, column in enumerate(layout.columns)
    )
    return layout.read(spark).selectExpr(
        "drop",
        f"{literal(layout.dataset.file_name)} AS file_name",
        f"inline(array({column_structs}))",
    )

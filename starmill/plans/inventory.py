"""Profiling of published models: row counts, column metadata and deployment diffs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from starmill.functions.columns import (
    comma_join,
    literal,
    to_aliased_columns,
    count_nulls_in_row,
    record,
)
from starmill.models.definitions import Model
from starmill.operators.key_blocks import apply_per_key
from starmill.operators.sets import count_copies_per_side, union_all
from starmill.plans.environment import Environment
from starmill.session import parallel_map, create_small_dataframe


def describe_models(
    environment: Environment, names: Iterable[str] | None = None
) -> DataFrame:
    """Return one row of statistics per model in ``names`` (default: all), read via the catalog.

    ``row_count``, ``key_count`` and ``null_values`` are each computed only if selected.
    """

    def describe_model(model: Model) -> DataFrame:
        df = environment.spark.table(environment.name_of(model))
        return df.agg(
            *to_aliased_columns(
                model=literal(model.name),
                schema_name=literal(environment.schema_of(model)),
                materialization=literal(model.materialization),
                row_count="count(*)",
                key_count=f"count(DISTINCT {model.key})",
                null_values=f"ifnull(sum({count_nulls_in_row(df.columns)}), 0)",
            )
        )

    models = environment.project.by_name
    selected_models = map(models.get, models if names is None else names)
    return union_all(parallel_map(environment.spark, describe_model, selected_models))


def build_data_dictionary(environment: Environment) -> DataFrame:
    """Return the catalog metadata and data quality checks for every published column."""
    spark = environment.spark
    project = environment.project

    def format_check_names(model: Model, column: str) -> str | None:
        column_checks = (
            check
            for check in project.checks
            if (check.model, check.column) == (model.name, column)
        )
        return ",".join(sorted(check.name for check in column_checks)) or None

    def describe_columns(model: Model) -> list[tuple]:
        name = environment.name_of(model)
        model_description = spark.catalog.getTable(name).description
        return [
            (
                model.name,
                column.name,
                environment.schema_of(model),
                column_no,
                column.dataType,
                format_check_names(model, column.name),
                model_description,
                column.description,
            )
            for column_no, column in enumerate(spark.catalog.listColumns(name), start=1)
        ]

    return create_small_dataframe(
        spark,
        [
            entry
            for entries in parallel_map(spark, describe_columns, project.models)
            for entry in entries
        ],
        "model string, column_name string, schema_name string, column_no int, data_type string, "
        "checks string, model_description string, column_description string",
    )


def summarize_change(
    before_df: DataFrame, after_df: DataFrame, key: str | None = None
) -> DataFrame:
    """Count the rows in two snapshots of a table, and the rows added and removed between them.

    An updated row counts as one removed and one added. Passing the ``key`` of a stored table
    makes the comparison cheaper without affecting the counts.
    """
    metric_exprs = {
        "rows_before": "left_copies",
        "rows_after": "right_copies",
        "rows_added": "greatest(right_copies - left_copies, 0)",
        "rows_removed": "greatest(left_copies - right_copies, 0)",
    }
    return count_copies_per_side(before_df, after_df, key).agg(
        *to_aliased_columns(
            **{name: f"ifnull(sum({expr}), 0)" for name, expr in metric_exprs.items()}
        )
    )


def count_column_changes(
    before_df: DataFrame, after_df: DataFrame, key: str
) -> DataFrame:
    """Count each column's changed, null-to-value and value-to-null rows, for keys in both inputs.

    ``key`` must be unique on both sides. The inputs can be two snapshots of a table, or the same
    model in two environments. Their keys are scanned up front, so pass materialized DataFrames.
    """

    def pair_versions(versions_df: DataFrame, keys: list[str]) -> DataFrame:
        paired_df = versions_df.groupBy(*keys).agg(
            *to_aliased_columns(old="first(old, true)", new="first(new, true)")
        )
        return paired_df.filter("old IS NOT NULL AND new IS NOT NULL")

    columns = [column for column in after_df.columns if column != key]
    old_df, new_df = (
        df.selectExpr(key, f"struct({comma_join(columns)}) AS {alias}")
        for df, alias in ((before_df, "old"), (after_df, "new"))
    )
    count_structs = comma_join(
        record(
            column_name=literal(column),
            compared_rows="count(*)",
            changed_rows=f"count_if(old.{column} IS DISTINCT FROM new.{column})",
            filled_rows=f"count_if(old.{column} IS NULL AND new.{column} IS NOT NULL)",
            emptied_rows=f"count_if(old.{column} IS NOT NULL AND new.{column} IS NULL)",
        )
        for column in columns
    )
    combined_df = old_df.unionByName(new_df, allowMissingColumns=True).filter(
        f"{key} IS NOT NULL"
    )
    return apply_per_key(combined_df, key, pair_versions).selectExpr(
        f"inline(array({count_structs}))"
    )

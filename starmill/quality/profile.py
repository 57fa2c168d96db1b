"""Exact column statistics for raw tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.datasets import Dataset, Field, FieldType
from starmill.functions.bits import count_distinct_in_word, bitmap_word_index
from starmill.functions.columns import comma_join, literal, to_aliased_columns, record
from starmill.functions.text import text_form
from starmill.operators.sets import union_all
from starmill.session import create_small_dataframe

_VALUE_COLUMNS = {
    field_type: f"{field_type.name.lower()}_value" for field_type in FieldType
}
_TEXT_COLUMN = _VALUE_COLUMNS[FieldType.TEXT]
_INTEGER_COLUMN = _VALUE_COLUMNS[FieldType.INTEGER]
_PROFILE_KEY = ("dataset", "column_name")


def profile_columns(histories: dict[Dataset, DataFrame]) -> DataFrame:
    """Compute null, distinct, blank and padded counts and min/max per key and attribute column.

    Columns are unpivoted and counted by value first, so all statistics share one scan and one large
    shuffle, and frequent values are combined map-side. Values keep their type for comparisons.
    Adjacent integers are bucketed into bitmap words, so a task does not hold an entry for every id.
    """
    unpivoted_df = union_all(
        history.selectExpr(
            f"{literal(dataset.name)} AS dataset",
            f"inline(array({comma_join(map(_cell_struct, dataset.fields))}))",
        )
        for dataset, history in histories.items()
    )
    value_columns = list(_VALUE_COLUMNS.values())
    non_integer_columns = [
        column for column in value_columns if column != _INTEGER_COLUMN
    ]
    is_null = " AND ".join(
        f"{column} IS NULL" for column in ("word", *non_integer_columns)
    )
    per_value_aggs = to_aliased_columns(
        n="count(*)",
        integers=count_distinct_in_word(_INTEGER_COLUMN),
        min_integer=f"min({_INTEGER_COLUMN})",
        max_integer=f"max({_INTEGER_COLUMN})",
    )
    count_aggs = {
        "row_count": "sum(n)",
        "null_count": f"sum(n) FILTER (WHERE {is_null})",
        "distinct_count": f"sum(greatest(integers, 1)) FILTER (WHERE NOT ({is_null}))",
        "blank_count": f"sum(n) FILTER (WHERE trim({_TEXT_COLUMN}) = '')",
        "padded_count": f"sum(n) FILTER (WHERE trim({_TEXT_COLUMN}) NOT IN ('', {_TEXT_COLUMN}))",
    }
    min_max_aggs = {
        f"{agg}_value": _min_max_expr(agg, [f"{agg}_integer", *non_integer_columns])
        for agg in ("min", "max")
    }
    stats_df = (
        unpivoted_df.groupBy(
            *_PROFILE_KEY,
            *non_integer_columns,
            *to_aliased_columns(word=bitmap_word_index(_INTEGER_COLUMN)),
        )
        .agg(*per_value_aggs)
        .groupBy(*_PROFILE_KEY)
        .agg(*to_aliased_columns(**count_aggs, **min_max_aggs))
    )
    all_columns_df = create_small_dataframe(
        unpivoted_df.sparkSession,
        [(dataset.name, column) for dataset in histories for column in dataset.columns],
        "dataset string, column_name string",
    )
    return all_columns_df.join(stats_df, list(_PROFILE_KEY), "left").fillna(
        0, list(count_aggs)
    )


def _min_max_expr(agg: str, columns: list[str]) -> str:
    return (
        f"coalesce({comma_join(text_form(f'{agg}({column})') for column in columns)})"
    )


def _cell_struct(field: Field) -> str:
    values = {
        column: (
            field.name
            if field_type is field.kind
            else f"CAST(NULL AS {field_type.value})"
        )
        for field_type, column in _VALUE_COLUMNS.items()
    }
    return record(column_name=literal(field.name), **values)

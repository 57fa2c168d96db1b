"""Set operations for combining and comparing DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from starmill.functions.columns import to_aliased_columns
from starmill.operators.key_blocks import apply_per_key


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, using a balanced tree to keep plan analysis cheap."""
    dfs = list(dfs)
    if len(dfs) < 2:
        (df,) = dfs
        return df
    middle = len(dfs) // 2
    return union_all(dfs[:middle]).unionByName(union_all(dfs[middle:]))


def count_copies_per_side(
    left: DataFrame, right: DataFrame, key: str | None = None
) -> DataFrame:
    """Count each distinct row per side as ``left_copies`` and ``right_copies`` (null-safe).

    One aggregation gives the differences in both directions, where ``exceptAll`` would need two.
    If both inputs are materialized, pass a ``key`` column to shuffle them by key block.
    """

    def count_copies(rows: DataFrame, keys: list[str]) -> DataFrame:
        return rows.groupBy(*dict.fromkeys([*left.columns, *keys])).agg(
            *to_aliased_columns(
                left_copies="count_if(_left)", right_copies="count_if(NOT _left)"
            )
        )

    sides = left.selectExpr("*", "true AS _left"), right.selectExpr(
        "*", "false AS _left"
    )
    combined = union_all(sides)
    return (
        apply_per_key(combined, key, count_copies)
        if key
        else count_copies(combined, [])
    )

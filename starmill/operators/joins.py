"""Joins for skewed keys and large tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from starmill.functions.columns import comma_join
from starmill.session import SKEW_SETTINGS, apply_default_settings

# About 50 MB of executor memory for rows with a few numeric columns.
MAX_BROADCAST_ROWS = 500_000


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames so that adaptive query execution can split skewed partitions.

    Spark only splits a skewed join if both inputs come directly from a shuffle and nothing
    downstream relies on the join's partitioning. A side that was just deduplicated by the join
    key, as every dimension is, breaks the first condition, and a hot key then lands in one task.
    Also joining on *whether the key is null* matches the same rows but gives the join its own
    partitioning, so both conditions hold. Spark can still broadcast a small side.

    Pass the side that may have duplicate keys as ``left``; its key columns are the ones returned.
    The skew thresholds in ``SKEW_SETTINGS`` are applied unless the session sets its own.
    """
    apply_default_settings(left.sparkSession, SKEW_SETTINGS)
    keys = [on] if isinstance(on, str) else list(on)
    right_keys = [f"_right_{key}" for key in keys]
    operator = "<=>" if nulls_match else "="
    conditions = [
        f"{key} {operator} {right_key}" for key, right_key in zip(keys, right_keys)
    ]
    conditions.append(f"isnull({keys[0]}) = isnull({right_keys[0]})")
    renamed = right.withColumnsRenamed(dict(zip(keys, right_keys)))
    return left.join(renamed, expr(" AND ".join(conditions)), how).drop(*right_keys)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized ``df`` and add a broadcast hint if it is small enough."""
    return broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def semi_join(df: DataFrame, keys: DataFrame, nulls_match: bool = False) -> DataFrame:
    """Return exactly the rows of ``df`` that match a row of ``keys`` on all its columns."""
    return skew_join(df, keys.distinct(), keys.columns, "semi", nulls_match)


def as_of_join(
    df: DataFrame, versions: DataFrame, key: str, date_column: str, valid_from: str
) -> DataFrame:
    """Join each row to the latest version of its key effective on or before ``date_column``.

    ``versions`` must have at most one row per key and ``valid_from`` date. The lookup runs once
    per distinct key and date, so the window is bounded by the number of dates even for a hot key,
    and each row matches at most one version.
    """
    value_columns = [
        column for column in versions.columns if column not in (key, valid_from)
    ]
    changes = versions.selectExpr(
        key,
        f"{valid_from} AS {date_column}",
        f"struct({comma_join(value_columns)}) AS _new",
    )
    lookup_keys = df.select(key, date_column).dropna().distinct()
    effective_version = (
        f"last(_new, true) OVER (PARTITION BY {key} ORDER BY {date_column})"
    )
    lookup = (
        changes.unionByName(lookup_keys, allowMissingColumns=True)
        .selectExpr("*", f"{effective_version} AS _state")
        .filter("_new IS NULL")
        .select(key, date_column, "_state.*")
    )
    return skew_join(df, lookup, [key, date_column], "left")

"""Ad hoc DataFrame assertions for notebooks and scripts. Each raises ``ValueError`` on failure."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from starmill.quality.checks import not_in_predicate, value_counts

EXAMPLES_IN_MESSAGE = 10


def require_not_null(rows: DataFrame, column: str) -> None:
    """Assert that ``column`` has no nulls, and no NaNs if it is a floating-point column."""
    is_float = dict(rows.dtypes)[column] in ("float", "double")
    missing_predicate = (
        f"{column} IS NULL OR isnan({column})" if is_float else f"{column} IS NULL"
    )
    _raise_on_violations(
        value_counts(rows.filter(missing_predicate), column), column, "missing"
    )


def require_unique(rows: DataFrame, column: str) -> None:
    """Assert that ``column`` has no duplicate values. Multiple nulls count as duplicates."""
    _raise_on_violations(
        value_counts(rows, column).filter("occurrences > 1"), column, "repeated"
    )


def require_positive(rows: DataFrame, column: str) -> None:
    """Assert that every non-null value in ``column`` is greater than zero."""
    _raise_on_violations(
        value_counts(rows.filter(f"{column} <= 0"), column), column, "non-positive"
    )


def require_accepted_values(
    rows: DataFrame, column: str, accepted: Iterable[str]
) -> None:
    """Assert that every non-null value in ``column`` exactly matches a value in ``accepted``."""
    _raise_on_violations(
        value_counts(rows.filter(not_in_predicate(column, accepted)), column),
        column,
        "unexpected",
    )


def _raise_on_violations(
    violations_df: DataFrame, column: str, violation_type: str
) -> None:
    sorted_df = violations_df.orderBy("occurrences", column, ascending=[False, True])
    if examples := sorted_df.take(EXAMPLES_IN_MESSAGE):
        examples_text = ", ".join(
            f"{value!r} ({occurrences}x)" for value, occurrences in examples
        )
        raise ValueError(
            f"{column} has {violation_type} values, such as {examples_text}"
        )

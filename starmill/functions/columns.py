"""Helpers for building column expressions as SQL strings."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Escape the dollar sign too, because Spark substitutes ``${name}`` even inside string literals.
_ESCAPES = str.maketrans({"\\": r"\\", "'": r"\'", "$": r"\u0024"})


def to_aliased_columns(**expressions: str) -> list[Column]:
    """Convert ``name="expression"`` pairs to columns for ``select``, ``groupBy`` or ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]


def literal(value: str | date | datetime) -> str:
    """Format a SQL literal. A ``datetime`` is treated as UTC, like all stored timestamps."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ'{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE'{value.isoformat()}'"
    return f"'{value.translate(_ESCAPES)}'"


def quote_identifier(name: str) -> str:
    """Quote a column name with backticks if required."""
    return (
        name
        if name.isascii() and name.isidentifier()
        else f"`{name.replace('`', '``')}`"
    )


def comma_join(expressions: Iterable[str]) -> str:
    return ", ".join(expressions)


def count_nulls_in_row(columns: Iterable[str]) -> str:
    """Count the null values across ``columns`` in each row."""
    return " + ".join(f"int({column} IS NULL)" for column in columns)


def record(**fields: str) -> str:
    """Build a struct from the given field names and expressions."""
    return (
        f"struct({comma_join(f'{value} AS {name}' for name, value in fields.items())})"
    )


def explode_matching_cases(
    cases: Iterable[tuple[str, str]], keep_unmatched: bool = False
) -> str:
    """Build a SQL generator that emits one row per matching ``(condition, record)`` pair.

    With ``keep_unmatched``, an input row that matches no condition produces one row of nulls.
    """
    candidates = comma_join(
        f"CASE WHEN {condition} THEN {row} END" for condition, row in cases
    )
    generator = "inline_outer" if keep_unmatched else "inline"
    return f"{generator}(array_compact(array({candidates})))"

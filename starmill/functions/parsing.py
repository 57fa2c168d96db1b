"""Strict parsing of CSV values.

A plain cast is too permissive for ingestion: it trims whitespace and accepts ``2025`` as a date
and ``1e3`` as a price. These parsers validate the format first and return null on a mismatch.
"""

from __future__ import annotations

from starmill.datasets import Field, FieldType

# Required format of each type in a source file.
TYPE_PATTERNS = {
    FieldType.INTEGER: r"[+-]?[0-9]+",
    FieldType.PRICE: r"[+-]?[0-9]+(\.[0-9]+)?",
    FieldType.DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def _matches_type_pattern(text: str, field_type: FieldType) -> str:
    return rf"({text} RLIKE r'^{TYPE_PATTERNS[field_type]}\z')"


def parse(text: str, field_type: FieldType) -> str:
    """Parse ``text`` as ``field_type``; null if invalid. Prices round half away from zero."""
    if field_type is FieldType.TEXT:
        return text
    return f"try_cast(CASE WHEN {_matches_type_pattern(text, field_type)} THEN {text} END AS {field_type.value})"


def typed_column(field: Field) -> str:
    """Build a select expression that parses a string column and keeps its name."""
    return f"{parse(field.name, field.kind)} AS {field.name}"


def is_bad_value(field: Field) -> str:
    """Check whether a string value fails to parse as the field's type. Nulls are valid."""
    return f"({field.name} IS NOT NULL AND {parse(field.name, field.kind)} IS NULL)"


def is_number(text: str) -> str:
    """Check whether ``text`` is a decimal number of any length."""
    return _matches_type_pattern(text, FieldType.PRICE)


def is_positive_number(text: str) -> str:
    """Check whether ``text`` is a positive number, using a regex to avoid overflow or underflow."""
    return f"({is_number(text)} AND {text} RLIKE '^[+0.]*[1-9]')"


def normalize_key(text: str) -> str:
    """Normalize integer keys (``007`` becomes ``7``), leaving other strings unchanged."""
    return f"coalesce(CAST({parse(text, FieldType.INTEGER)} AS STRING), {text})"

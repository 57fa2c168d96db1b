"""String cleaning and formatting expressions."""

from __future__ import annotations

from starmill.datasets import Dataset, Field, FieldType


def cleaned(field: Field) -> str:
    """Trim a text field, and lowercase it if ``fold_case`` is set.

    Only U+0020 spaces are trimmed. Nulls and non-text fields pass through unchanged.
    """
    if field.kind is not FieldType.TEXT:
        return field.name
    trimmed = f"trim({field.name})"
    return lower_case(trimmed) if field.fold_case else trimmed


def lower_case(text: str) -> str:
    """Lowercase using Unicode rules. Plain ``lower`` depends on the JVM locale (e.g. Turkish I)."""
    return f"collate(lower(collate({text}, 'UNICODE')), 'UTF8_BINARY')"


def cleaned_columns(dataset: Dataset) -> list[str]:
    """Return select expressions for the dataset's key and cleaned attributes."""
    return [f"{cleaned(field)} AS {field.name}" for field in dataset.fields]


def text_form(value: str) -> str:
    """Cast to a string in the export format: plain digits, two-decimal prices and ISO dates."""
    return f"CAST({value} AS STRING)"

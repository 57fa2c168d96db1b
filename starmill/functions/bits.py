"""Bitmap expressions that pack neighbouring integers into one 64-bit word per row."""

from __future__ import annotations


def bitmap_word_index(value: str) -> str:
    return f"shiftright({value}, 6)"


def bitmap_bit_mask(value: str) -> str:
    return f"shiftleft(1L, int({value} & 63))"


def count_distinct_in_word(value: str) -> str:
    """Count distinct non-null values exactly. Rows must be grouped by bitmap word index."""
    return f"ifnull(bit_count(bit_or({bitmap_bit_mask(value)})), 0)"

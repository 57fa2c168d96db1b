"""Monetary expressions. Amounts use exact decimals; only ratios use doubles."""

from __future__ import annotations

LINE_AMOUNT = "CAST(quantity * unit_price AS DECIMAL(31,2))"
TOTAL_UNITS = "coalesce(sum(quantity), 0)"


def as_money(amount: str) -> str:
    return f"CAST({amount} AS DECIMAL(38,2))"


def money_or_zero(amount: str) -> str:
    return as_money(f"coalesce({amount}, 0)")


def total(amount: str = "sales_amount", where: str | None = None) -> str:
    """Sum the non-null amounts, optionally filtered by ``where``; 0 if there are none."""
    filter_clause = f" FILTER (WHERE {where})" if where else ""
    return money_or_zero(f"sum({amount}){filter_clause}")


def safe_divide(numerator: str, denominator: str) -> str:
    """Divide without rounding, returning null on division by zero."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"

"""Date and duration expressions, independent of the session time zone and locale."""

from __future__ import annotations


def calendar_attributes(date_expr: str) -> dict[str, str]:
    """Return the date dimension attributes. ``day_of_week`` is 0 (Sunday) to 6 (Saturday)."""
    return {
        "year": f"year({date_expr})",
        "quarter": f"quarter({date_expr})",
        "month": f"month({date_expr})",
        "month_name": f"monthname({date_expr})",
        "day": f"dayofmonth({date_expr})",
        "day_of_week": f"dayofweek({date_expr}) - 1",
        "day_name": f"dayname({date_expr})",
    }


def to_date(timestamp_expr: str) -> str:
    return f"CAST({timestamp_expr} AS DATE)"


def truncate_to_month(date_expr: str) -> str:
    """Truncate a date or timestamp to the first day of its month."""
    return f"trunc({to_date(date_expr)}, 'month')"


def month_index(date_expr: str) -> str:
    """Return a sequential month number for computing differences in calendar months."""
    return f"(year({date_expr}) * 12 + month({date_expr}))"


def seconds_between(start: str, end: str) -> str:
    """Return the exact duration in seconds, with microsecond precision."""
    return f"CAST({end} - {start} AS DECIMAL(18,6))"


def whole_seconds_between(start: str, end: str) -> str:
    return f"CAST(floor({seconds_between(start, end)}) AS BIGINT)"


def hours_between(start: str, end: str) -> str:
    return f"(CAST({seconds_between(start, end)} AS DOUBLE) / 3600)"

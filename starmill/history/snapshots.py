"""Order snapshot fact tables, built from status intervals.

Exports have no status change timestamp, so the ingestion timestamp is used as a proxy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.datasets import ORDERS
from starmill.functions.columns import (
    to_aliased_columns,
    record,
    explode_matching_cases,
)
from starmill.functions.dates import to_date, hours_between
from starmill.history.timeline import load_order, build_status_intervals

_IS_CLOSED = "status IN ('completed', 'cancelled')"


def order_lifecycle(order_history: DataFrame) -> DataFrame:
    """Build an accumulating snapshot with one row per order and its milestones to date.

    ``hours_pending`` includes only pending intervals that have ended.
    """
    pending_hours = (
        f"sum({hours_between('since', 'until')}) FILTER (WHERE status = 'pending')"
    )
    milestones = to_aliased_columns(
        status="max(status) FILTER (WHERE until IS NULL)",
        first_loaded_at="min(since)",
        first_closed_at=f"min(since) FILTER (WHERE {_IS_CLOSED})",
        status_since="max(since)",
        status_changes="count(until)",
        reopenings=f"count_if({_IS_CLOSED} AND next_status = 'pending')",
        hours_pending=f"ifnull({pending_hours}, 0)",
    )
    return _get_status_intervals(order_history).groupBy("order_id").agg(*milestones)


def compute_daily_backlog(order_history: DataFrame) -> DataFrame:
    """Build a periodic snapshot of end-of-day order counts per status, for days with changes.

    Uses a running total of entries minus exits to avoid exploding each order into a row per day.
    """
    event_cases = [
        ("true", record(load_day=to_date("since"), entering="true")),
        ("until IS NOT NULL", record(load_day=to_date("until"), entering="false")),
    ]
    running_total = (
        "sum(orders_in - orders_out) OVER (PARTITION BY status ORDER BY load_day)"
    )
    return (
        _get_status_intervals(order_history)
        .selectExpr("status", explode_matching_cases(event_cases))
        .groupBy("load_day", "status")
        .agg(
            *to_aliased_columns(
                orders_in="count_if(entering)", orders_out="count_if(NOT entering)"
            )
        )
        .selectExpr("*", f"{running_total} AS orders_at_close")
    )


def _get_status_intervals(order_history: DataFrame) -> DataFrame:
    return build_status_intervals(order_history, load_order(order_history, ORDERS))

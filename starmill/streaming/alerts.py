"""Alerts for orders that miss a deadline.

Deadlines are evaluated against the latest load time seen, never wall-clock time. A late-arriving
row can invalidate an alert, so alerts are kept in a mutable table rather than an event log.
"""

from __future__ import annotations

from abc import abstractmethod
from datetime import datetime

from pyspark.sql import DataFrame

from starmill.datasets import INGESTED_AT, ORDER_ITEMS, ORDERS, Dataset
from starmill.functions.columns import literal, to_aliased_columns
from starmill.history.timeline import (
    get_day_partitioned_ordering,
    build_status_intervals,
)
from starmill.operators.joins import skew_join
from starmill.operators.key_ranges import KeyRanges
from starmill.operators.merge import merge
from starmill.operators.sets import union_all
from starmill.operators.versions import newest_load
from starmill.session import Scratch
from starmill.streaming.job import HistoryJob


class _DeadlineAlerts(HistoryJob):
    """Re-evaluates orders that have new rows or whose deadline passed since the previous batch.

    The clock (latest load time) is committed with the alerts, so a restart misses no deadlines.
    """

    # The timeout as a SQL interval, and the dataset whose rows can start the timer.
    patience: str
    waiting: Dataset

    @abstractmethod
    def alerts(self, histories: dict[Dataset, DataFrame], as_of: str) -> DataFrame:
        """Return all alerts for ``histories`` at ``as_of``, a SQL timestamp literal."""

    def update(self, new_rows: dict[Dataset, DataFrame], batch_id: int) -> None:
        prev_clock = datetime.fromisoformat(
            self.result.notes().get("clock", str(datetime.min))
        )
        clock = max(prev_clock, newest_load(new_rows.values()) or prev_clock)
        start, end = (f"{literal(ts)} - {self.patience}" for ts in (prev_clock, clock))
        expired_df = self.history(self.waiting).filter(
            f"{INGESTED_AT} BETWEEN {start} AND {end}"
        )
        keys_df = union_all(
            df.select(ORDERS.key) for df in (*new_rows.values(), expired_df)
        )
        key_ranges = KeyRanges.of(keys_df)
        histories = {
            dataset: key_ranges.narrow(self.history(dataset))
            for dataset in self.datasets
        }
        with Scratch(self.spark) as scratch:
            alerts_df = scratch.store(self.alerts(histories, literal(clock)))
            merge(
                self.result,
                alerts_df,
                ORDERS.key,
                also_remove=keys_df,
                notes={"clock": str(clock)},
            )


class ItemsAwaitingOrder(_DeadlineAlerts):
    """Flags items whose order arrived over 24 hours later, or is still missing after 24 hours."""

    datasets = (ORDERS, ORDER_ITEMS)
    waiting = ORDER_ITEMS
    patience = "INTERVAL 24 HOURS"

    def alerts(self, histories: dict[Dataset, DataFrame], as_of: str) -> DataFrame:
        key_columns = [ORDER_ITEMS.key, ORDERS.key]
        first_seen = f"min({INGESTED_AT})"
        item_history_df = histories[ORDER_ITEMS].dropna(subset=key_columns)
        items_df = item_history_df.groupBy(*key_columns).agg(
            *to_aliased_columns(item_loaded_at=first_seen)
        )
        orders_df = (
            histories[ORDERS]
            .groupBy(ORDERS.key)
            .agg(*to_aliased_columns(order_loaded_at=first_seen))
        )
        return skew_join(items_df, orders_df, ORDERS.key, "left").filter(
            f"ifnull(order_loaded_at, {as_of}) > item_loaded_at + {self.patience}"
        )


class OverduePendingOrders(_DeadlineAlerts):
    """Flags each interval in which an order stayed pending over a week, with its next status."""

    datasets = (ORDERS,)
    waiting = ORDERS
    patience = "INTERVAL 168 HOURS"

    def alerts(self, histories: dict[Dataset, DataFrame], as_of: str) -> DataFrame:
        return (
            build_status_intervals(
                histories[ORDERS], get_day_partitioned_ordering(ORDERS)
            )
            .filter(
                f"status = 'pending' AND ifnull(until, {as_of}) > since + {self.patience}"
            )
            .selectExpr(
                "order_id",
                "since AS pending_since",
                "until AS resolved_at",
                "next_status",
            )
        )

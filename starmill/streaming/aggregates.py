"""Streaming aggregations backed by Spark's state store.

Each micro-batch contains the full aggregate for every changed group rather than a delta, so the
merge is idempotent. No watermark is set, because rows must be counted however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import window

from starmill.datasets import INGESTED_AT, ORDER_ITEMS, ORDERS
from starmill.functions.columns import to_aliased_columns
from starmill.operators.merge import merge, upsert_rows
from starmill.operators.versions import version_struct_expr
from starmill.session import Scratch
from starmill.streaming.job import StreamJob

# Data quality violations monitored for order items.
ITEM_VIOLATION_PREDICATES = {
    "null_order_ids": "order_id IS NULL",
    "null_product_ids": "product_id IS NULL",
    "bad_quantities": "quantity <= 0",
    "bad_prices": "unit_price <= 0",
}
ALERT_PERCENT = 2


class CurrentOrders(StreamJob):
    """Maintains the latest version of each order, with its first load time and version count."""

    datasets = (ORDERS,)
    output_mode = "update"
    key = ORDERS.key

    def prepare(self, orders_df: DataFrame) -> DataFrame:
        aggregations = to_aliased_columns(
            latest=f"max({version_struct_expr(ORDERS)})",
            first_loaded_at=f"min({INGESTED_AT})",
            version_count="count(*)",
        )
        latest_columns = [
            f"latest.{column}" for column in (*ORDERS.attribute_names, INGESTED_AT)
        ]
        per_order_df = orders_df.groupBy(self.key).agg(*aggregations)
        return per_order_df.select(
            self.key, *latest_columns, "first_loaded_at", "version_count"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(self.spark) as scratch:
            merge(self.result, scratch.store(batch_df), self.key, nulls_match=True)


class QualityWindows(StreamJob):
    """Counts invalid order items per hour of load time and flags rates above ``ALERT_PERCENT``."""

    datasets = (ORDER_ITEMS,)
    output_mode = "update"
    key = "window_start"

    def prepare(self, items_df: DataFrame) -> DataFrame:
        count_exprs = {
            "row_count": "count(*)",
            **{
                name: f"count_if({expr})"
                for name, expr in ITEM_VIOLATION_PREDICATES.items()
            },
            "bad_rows": f"count_if({' OR '.join(ITEM_VIOLATION_PREDICATES.values())})",
        }
        return (
            items_df.groupBy(window(INGESTED_AT, "1 hour"))
            .agg(*to_aliased_columns(**count_exprs))
            .selectExpr(
                f"window.start AS {self.key}",
                *count_exprs,
                f"bad_rows * 100 > row_count * {ALERT_PERCENT} AS alert",
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert the changed windows. With one row per hour, the table needs no partitioning."""
        with Scratch(self.spark) as scratch:
            hourly_df = scratch.store(batch_df)
            if self.result.exists():
                hourly_df = upsert_rows(
                    self.result.read(), hourly_df, hourly_df.select(self.key)
                )
            self.result.replace(hourly_df)

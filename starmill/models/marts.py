"""The date dimension and the sales lines, derived from current orders and items."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.datasets import INGESTED_AT, ORDER_ITEMS, ORDERS, RUN_ID
from starmill.functions.columns import comma_join, to_aliased_columns
from starmill.functions.dates import calendar_attributes
from starmill.functions.money import LINE_AMOUNT
from starmill.functions.text import cleaned_columns
from starmill.operators.joins import skew_join
from starmill.operators.key_blocks import BLOCK, KeyBlocks
from starmill.operators.versions import get_latest_values

FACT_COLUMNS = (
    "order_item_id",
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "status",
    "quantity",
    "unit_price",
    "sales_amount",
)
INCREMENTAL_COLUMNS = (*FACT_COLUMNS, INGESTED_AT)

COMPLETED = "status = 'completed'"


def build_date_dimension(orders: DataFrame) -> DataFrame:
    """Return one row per distinct order date. Gaps are not filled."""
    days = orders.selectExpr("order_date AS date_day").distinct()
    return days.select(
        "date_day", *to_aliased_columns(**calendar_attributes("date_day"))
    )


def sales_lines(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Join each item to its order's customer, date and status, without filtering on status.

    Returns ``FACT_COLUMNS`` plus ``item_loaded_at``, ``order_loaded_at`` and the later of the two
    as the line's load time. Items without an order and orders without items are dropped.
    """
    joined = skew_join(
        items.selectExpr(*ORDER_ITEMS.columns, f"{INGESTED_AT} AS item_loaded_at"),
        orders.selectExpr(*ORDERS.columns, f"{INGESTED_AT} AS order_loaded_at"),
        "order_id",
    )
    return _with_amount_and_load_time(joined)


def build_current_sales_lines(
    items: DataFrame, order_versions: DataFrame, item_versions: DataFrame | None = None
) -> DataFrame:
    """Build ``sales_lines`` from current ``items`` and the latest raw version of each order.

    For large tables, a single shuffle both deduplicates the orders and joins them to their items.
    Order sizes are measured first, from ``item_versions`` when ``items`` is not materialized.
    """
    order_keys = (items if item_versions is None else item_versions).select(ORDERS.key)
    blocks = KeyBlocks.of(order_keys.union(order_versions.select(ORDERS.key)).dropna())
    if not blocks.worthwhile:
        return sales_lines(items, get_latest_values(order_versions, ORDERS))
    lines = _join_lines_by_block(items, order_versions, blocks)
    if not blocks.crowded:
        return lines
    hot_orders = get_latest_values(blocks.left_out(order_versions), ORDERS)
    return lines.unionByName(sales_lines(blocks.left_out(items), hot_orders))


def purchases(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Return completed orders that have at least one line, with their total ``sales_amount``.

    Use this for order-level reports: items are aggregated to one row per order before the
    shuffle, and orders can be counted without a distinct.
    """
    amounts = items.groupBy("order_id").agg(
        *to_aliased_columns(sales_amount=f"sum({LINE_AMOUNT})")
    )
    completed = orders.filter(COMPLETED).select("order_id", "customer_id", "order_date")
    return completed.join(amounts, "order_id")


def with_country(df: DataFrame, customers: DataFrame) -> DataFrame:
    """Add the customer's ``country``; null for a null or unknown customer."""
    return skew_join(
        df, customers.select("customer_id", "country"), "customer_id", "left"
    )


def with_category(df: DataFrame, products: DataFrame) -> DataFrame:
    """Add the product's ``category``; null for a null or unknown product."""
    return skew_join(
        df, products.select("product_id", "category"), "product_id", "left"
    )


def _join_lines_by_block(
    items: DataFrame, order_versions: DataFrame, blocks: KeyBlocks
) -> DataFrame:
    """Join items to their order's latest version with a window that sorts it first, items last."""
    item_rows = items.selectExpr(
        *ORDER_ITEMS.columns, f"{INGESTED_AT} AS item_loaded_at", "false AS _is_order"
    )
    order_rows = order_versions.selectExpr(
        *cleaned_columns(ORDERS),
        f"{INGESTED_AT} AS order_loaded_at",
        RUN_ID,
        "true AS _is_order",
    )
    combined = item_rows.unionByName(order_rows, allowMissingColumns=True).filter(
        "order_id IS NOT NULL"
    )
    sort_columns = ["_is_order", "order_loaded_at", RUN_ID, *ORDERS.attribute_names]
    window = (
        f"PARTITION BY order_id, {BLOCK} ORDER BY {comma_join(f'{c} DESC' for c in sort_columns)} "
        "ROWS UNBOUNDED PRECEDING"
    )
    order_columns = [*ORDERS.attribute_names, "order_loaded_at"]
    first_exprs = (f"first({c}) OVER ({window}) AS _first_{c}" for c in order_columns)
    joined = (
        blocks.gather(combined)
        .selectExpr(
            "*", *first_exprs, f"first(_is_order) OVER ({window}) AS _has_order"
        )
        .filter("_has_order AND NOT _is_order")
        .selectExpr(
            *ORDER_ITEMS.columns,
            "item_loaded_at",
            *(f"_first_{c} AS {c}" for c in order_columns),
        )
    )
    return _with_amount_and_load_time(joined)


def _with_amount_and_load_time(joined: DataFrame) -> DataFrame:
    return joined.selectExpr(
        "*",
        f"{LINE_AMOUNT} AS sales_amount",
        f"greatest(item_loaded_at, order_loaded_at) AS {INGESTED_AT}",
    )

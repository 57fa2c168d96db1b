"""Point-in-time queries over sales and prices."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from starmill.datasets import (
    CUSTOMERS,
    INGESTED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from starmill.functions.columns import to_aliased_columns
from starmill.functions.dates import to_date, truncate_to_month
from starmill.functions.money import LINE_AMOUNT, as_money, total
from starmill.models.marts import COMPLETED, with_country
from starmill.models.star import Star
from starmill.operators.joins import as_of_join, skew_join
from starmill.operators.versions import get_latest_values


def get_sales_as_of(star: Star, cutoff: datetime) -> DataFrame:
    """Return sales with country, category and list price, using rows loaded before ``cutoff``."""
    snapshot = star.before(cutoff)
    products = snapshot.dim_products.selectExpr(
        "product_id", "category", "price AS list_price"
    )
    lines = with_country(snapshot.fact_sales, snapshot.dim_customers)
    return skew_join(lines, products, "product_id", "left")


def with_list_prices(fact_sales: DataFrame, product_history: DataFrame) -> DataFrame:
    """Return each line with the last list price loaded by the end of its order date, and its discount."""
    prices = get_latest_values(
        product_history, PRODUCTS, per=to_date(INGESTED_AT)
    ).selectExpr(
        "product_id",
        f"{to_date(INGESTED_AT)} AS price_day",
        "price AS list_price",
        f"{INGESTED_AT} AS price_loaded_at",
    )
    lines = fact_sales.select(
        "order_item_id", "product_id", "order_date", "quantity", "unit_price"
    )
    return as_of_join(
        lines, prices, "product_id", "order_date", "price_day"
    ).selectExpr(
        "*", f"{as_money('quantity * (list_price - unit_price)')} AS discount_amount"
    )


def with_country_at_purchase(
    purchases: DataFrame, customer_history: DataFrame
) -> DataFrame:
    """Add ``country_then``: the customer's country as loaded by the end of the order date.

    The customer dimension holds only current values, so joining to it would attribute past sales
    to a customer's new country.
    """
    load_date = to_date(INGESTED_AT)
    countries = get_latest_values(
        customer_history, CUSTOMERS, per=load_date
    ).selectExpr("customer_id", f"{load_date} AS known_from", "country AS country_then")
    return as_of_join(purchases, countries, "customer_id", "order_date", "known_from")


def revenue_restatement(order_history: DataFrame, item_history: DataFrame) -> DataFrame:
    """Compare each month's completed revenue at month-end close with its current value.

    Each version is assigned a validity interval covering the month ends at which it was current.
    A single join then handles all months, which avoids rebuilding the fact table for each one.
    """
    current_at_close = (
        "known_from <= month_start AND (month_start >= known_until) IS NOT TRUE"
    )
    orders = (
        _get_month_end_snapshots(order_history, ORDERS)
        .filter(f"{COMPLETED} AND order_date IS NOT NULL")
        .selectExpr("*", f"{truncate_to_month('order_date')} AS month_start")
        .selectExpr(
            "order_id",
            "month_start",
            f"{current_at_close} AS order_reported",
            "known_until IS NULL AS order_current",
        )
    )
    lines = skew_join(
        _get_month_end_snapshots(item_history, ORDER_ITEMS), orders, "order_id"
    ).selectExpr(
        "month_start",
        f"{LINE_AMOUNT} AS sales_amount",
        f"order_reported AND {current_at_close} AS is_reported",
        "order_current AND known_until IS NULL AS is_current",
    )
    measures = to_aliased_columns(
        reported_lines="count_if(is_reported)",
        reported_revenue=total(where="is_reported"),
        current_lines="count_if(is_current)",
        current_revenue=total(where="is_current"),
    )
    return (
        lines.filter("is_reported OR is_current")
        .groupBy("month_start")
        .agg(*measures)
        .selectExpr(
            "*", f"{as_money('current_revenue - reported_revenue')} AS restatement"
        )
    )


def _get_month_end_snapshots(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest row per key and load month, which bounds the window partition size."""
    load_month = truncate_to_month(INGESTED_AT)
    return get_latest_values(history, dataset, per=load_month).selectExpr(
        *dataset.columns,
        f"{load_month} AS known_from",
        f"lead({load_month}) OVER (PARTITION BY {dataset.key} ORDER BY {INGESTED_AT}) AS known_until",
    )

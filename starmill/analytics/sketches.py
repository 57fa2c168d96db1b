"""Approximate dashboard metrics computed from mergeable, bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.functions.columns import comma_join, to_aliased_columns
from starmill.functions.dates import truncate_to_month
from starmill.models.marts import COMPLETED, with_category, with_country
from starmill.operators.joins import skew_join
from starmill.operators.ordering import explode_trailing_windows
from starmill.session import materialize

# 2**14 HyperLogLog registers: at most 16 KiB, with a standard error of 0.8%.
HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# Number of counters in a frequent-items sketch; count error is at most 0.035% of all order lines.
MAX_TRACKED_PRODUCTS = 10_000

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_buyers(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Estimate distinct buyers and orders by month and category, merging sketches for subtotals.

    ``total_level`` is 0 per month and category, 1 per month, 2 per category and 3 overall.
    """
    base_sketches = (
        with_category(fact.filter(COMPLETED), products)
        .groupBy(
            *to_aliased_columns(month_start=truncate_to_month("order_date")), "category"
        )
        .agg(
            *to_aliased_columns(
                n="count(*)",
                buyers=_build_hll_sketch("customer_id"),
                orders=_build_hll_sketch("order_id"),
            )
        )
    )
    measures = to_aliased_columns(
        total_level="int(grouping_id())",
        line_count="sum(n)",
        buyers=_estimate_hll_union("buyers"),
        order_count=_estimate_hll_union("orders"),
    )
    totals = base_sketches.cube("month_start", "category").agg(*measures)
    return totals.selectExpr("total_level", "* EXCEPT (total_level)")


def daily_activity(orders: DataFrame) -> DataFrame:
    """Return one row per day with the order count and an HLL sketch of customer ids."""
    return (
        orders.dropna(subset=["order_id", "customer_id", "order_date"])
        .groupBy("order_date")
        .agg(
            *to_aliased_columns(
                order_count="count(*)", customers=_build_hll_sketch("customer_id")
            )
        )
    )


def estimate_rolling_active_customers(activity: DataFrame) -> DataFrame:
    """Estimate rolling 7-day and 30-day active customers using only ``daily_activity`` output."""
    measures = to_aliased_columns(
        order_count="sum(order_count) FILTER (WHERE days_ago = 0)",
        active_7d=_estimate_hll_union("IF(days_ago < 7, customers, NULL)"),
        active_30d=_estimate_hll_union("customers"),
    )
    windows = explode_trailing_windows(activity, "order_date", 30).groupBy("order_date")
    return windows.agg(*measures).filter("order_count IS NOT NULL")


def estimate_order_value_quantiles(
    purchases: DataFrame, customers: DataFrame
) -> DataFrame:
    """Estimate order value percentiles per country. Each result is an actual order's value.

    The sketch uses doubles, which lose cent precision on very large amounts, so a second pass
    looks up the exact value for each estimate.
    """
    purchases_with_country = with_country(
        purchases.filter("sales_amount IS NOT NULL"), customers
    )
    orders = materialize(purchases_with_country.select("country", "sales_amount"))
    probabilities = comma_join(map(str, PERCENTILES.values()))
    percentile_expr = f"percentile_approx(double(sales_amount), array({probabilities}), {QUANTILE_ACCURACY})"
    estimates = orders.groupBy("country").agg(
        *to_aliased_columns(estimates=percentile_expr)
    )
    exact_value_exprs = {
        name: f"max(sales_amount) FILTER (WHERE double(sales_amount) = estimates[{index}])"
        for index, name in enumerate(PERCENTILES)
    }
    return (
        skew_join(orders, materialize(estimates), "country", nulls_match=True)
        .groupBy("country")
        .agg(*to_aliased_columns(order_count="count(*)", **exact_value_exprs))
    )


def estimate_best_sellers(fact: DataFrame, min_share: float = 0.0015) -> DataFrame:
    """Return products with an estimated ``min_share`` or more of a month's lines (any status)."""
    # Upper bound on how many products can reach min_share, allowing for sketch error.
    top_k = int(2 / min_share)
    max_items_tracked = max(MAX_TRACKED_PRODUCTS, 4 * top_k)
    top_k_expr = f"approx_top_k(product_id, {top_k}, {max_items_tracked})"
    return (
        fact.dropna(subset=["product_id", "order_date"])
        .groupBy(*to_aliased_columns(month_start=truncate_to_month("order_date")))
        .agg(*to_aliased_columns(leaders=top_k_expr, month_lines="count(*)"))
        .selectExpr("month_start", "inline(leaders)", "month_lines")
        .toDF("month_start", "product_id", "estimated_lines", "month_lines")
        .filter(f"estimated_lines >= {min_share} * month_lines")
    )


def _build_hll_sketch(column: str) -> str:
    return f"hll_sketch_agg({column}, {HLL_PRECISION})"


def _estimate_hll_union(sketch_expr: str) -> str:
    return f"hll_sketch_estimate(hll_union_agg({sketch_expr}))"

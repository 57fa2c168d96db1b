"""Sales over time, by region and by category."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmill.functions.columns import to_aliased_columns
from starmill.functions.dates import calendar_attributes, month_index, truncate_to_month
from starmill.functions.money import (
    LINE_AMOUNT,
    TOTAL_UNITS,
    money_or_zero,
    safe_divide,
    total,
)
from starmill.models.marts import COMPLETED, with_category, with_country
from starmill.operators.key_blocks import KeyBlocks
from starmill.operators.lookups import with_dimensions
from starmill.operators.ordering import explode_trailing_windows
from starmill.session import materialize


def build_wide_table(
    fact: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Denormalize order lines with their current customer, product and calendar attributes.

    Calendar attributes are derived from the order date, so they need no join.
    """
    customer_attrs = customers.select("customer_id", "email", "country")
    product_attrs = products.selectExpr(
        "product_id", "product_name", "category", "price AS list_price"
    )
    dimensions = {"customer_id": customer_attrs, "product_id": product_attrs}
    order_lines = with_dimensions(materialize(fact), "order_item_id", dimensions)
    calendar_exprs = calendar_attributes("order_date")
    calendar_cols = ("year", "quarter", "month_name", "day_name")
    return order_lines.selectExpr(
        "*", *(f"{calendar_exprs[name]} AS {name}" for name in calendar_cols)
    )


def cube(fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Build a cube of completed sales by year, country and category with exact distinct counts.

    ``total_level`` is a subtotal bitmask: 4 = all years, 2 = all countries, 1 = all categories.

    A plain cube with two distinct counts would shuffle every order line 24 times. Since an order
    has one year and one customer, and a customer has one country, lines are instead rolled up to
    orders, then customers, then countries. Each step adds one subtotal, and distinct counts become
    sums. The first two steps share a single shuffle on customer key blocks.
    """
    required_cols = [
        "order_id",
        "customer_id",
        "product_id",
        "quantity",
        "sales_amount",
    ]
    completed_sales = materialize(
        fact.filter(COMPLETED).selectExpr(
            *required_cols, "year(order_date) AS order_year"
        )
    )
    additive_measures = {
        "line_count": "sum(line_count)",
        "units": "sum(units)",
        "revenue": total("revenue"),
    }

    def roll_up_to_customers(
        order_lines: DataFrame, customer_keys: list[str]
    ) -> DataFrame:
        per_order = _aggregate_with_subtotals(
            order_lines.selectExpr("*", "0 AS total_level"),
            ["order_id", *customer_keys, "order_year"],
            across=("category", 1),
            measures={
                "line_count": "count(*)",
                "units": TOTAL_UNITS,
                "revenue": total(),
            },
        )
        return _aggregate_with_subtotals(
            per_order,
            [*customer_keys, "category"],
            across=("order_year", 4),
            measures=dict(additive_measures, order_count="count(*)"),
        )

    customer_blocks = KeyBlocks.of(completed_sales.select("customer_id"), bits=6)
    per_customer = customer_blocks.apply(
        with_category(completed_sales, products), roll_up_to_customers, fan_out=4
    )
    return _aggregate_with_subtotals(
        with_country(per_customer, customers),
        ["order_year", "category"],
        across=("country", 2),
        measures=dict(
            additive_measures,
            order_count="sum(order_count)",
            customer_count="count(customer_id)",
        ),
    ).select(
        "total_level",
        "order_year",
        "country",
        "category",
        "line_count",
        "order_count",
        "customer_count",
        "units",
        "revenue",
    )


def compute_daily_trend(purchases: DataFrame) -> DataFrame:
    """Compute revenue per sales day, with rolling 7/28-calendar-day and year-to-date totals."""
    daily_sales = (
        purchases.filter("order_date IS NOT NULL")
        .groupBy("order_date")
        .agg(*to_aliased_columns(orders="count(*)", sales_amount=total()))
    )
    measures = to_aliased_columns(
        day_name=calendar_attributes("order_date")["day_name"],
        order_count="sum(orders) FILTER (WHERE days_ago = 0)",
        revenue=total(where="days_ago = 0"),
        revenue_7d=total(where="days_ago < 7"),
        revenue_28d=total(),
    )
    ytd_window = "PARTITION BY year(order_date) ORDER BY order_date"
    return (
        explode_trailing_windows(daily_sales, "order_date", 28)
        .groupBy("order_date")
        .agg(*measures)
        .filter("order_count IS NOT NULL")
        .selectExpr("*", f"sum(revenue) OVER ({ytd_window}) AS revenue_ytd")
    )


def compute_category_growth(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Compute monthly revenue per category, with month-over-month and year-over-year growth."""
    per_product = (
        fact.filter(f"{COMPLETED} AND order_date IS NOT NULL")
        .groupBy(
            "product_id",
            *to_aliased_columns(month_start=truncate_to_month("order_date")),
        )
        .agg(*to_aliased_columns(sales_amount=total()))
    )

    def build_lag_expr(months: int) -> str:
        return (
            f"max(revenue) OVER (PARTITION BY category ORDER BY {month_index('month_start')} "
            f"RANGE BETWEEN {months} PRECEDING AND {months} PRECEDING)"
        )

    def build_growth_expr(base: str) -> str:
        return f"IF({base} > 0, {safe_divide(f'revenue - {base}', base)}, NULL)"

    return (
        with_category(per_product, products)
        .groupBy("category", "month_start")
        .agg(*to_aliased_columns(revenue=total()))
        .select(
            "*",
            *to_aliased_columns(
                prior_month_revenue=build_lag_expr(1),
                prior_year_revenue=build_lag_expr(12),
            ),
        )
        .selectExpr(
            "*",
            f"{build_growth_expr('prior_month_revenue')} AS month_growth",
            f"{build_growth_expr('prior_year_revenue')} AS year_growth",
        )
    )


def order_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return line totals for each current order of any status, or zeros if it has no lines."""
    line_totals = items.groupBy("order_id").agg(
        *to_aliased_columns(
            line_count="count(*)",
            product_count="count(DISTINCT product_id)",
            units=TOTAL_UNITS,
            amount=total(LINE_AMOUNT),
        )
    )
    return (
        orders.filter("order_id IS NOT NULL")
        .select("order_id", "customer_id", "order_date", "status")
        .join(line_totals, "order_id", "left")
        .fillna(0, ["line_count", "product_count", "units"])
        .selectExpr("* EXCEPT (amount)", f"{money_or_zero('amount')} AS order_total")
    )


def compute_status_mix(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Count current orders by month, country and status, with the closed-order cancellation rate."""
    status_counts = to_aliased_columns(
        completed_orders=f"count_if({COMPLETED})",
        pending_orders="count_if(status = 'pending')",
        cancelled_orders="count_if(status = 'cancelled')",
        all_orders="count(*)",
    )
    cancellation_rate = safe_divide(
        "cancelled_orders", "cancelled_orders + completed_orders"
    )
    return (
        with_country(orders.filter("order_id IS NOT NULL"), customers)
        .groupBy(
            *to_aliased_columns(month_start=truncate_to_month("order_date")), "country"
        )
        .agg(*status_counts)
        .selectExpr(
            "* EXCEPT (all_orders)",
            "all_orders - completed_orders - pending_orders - cancelled_orders AS other_orders",
            f"{cancellation_rate} AS cancellation_rate",
        )
    )


def _aggregate_with_subtotals(
    df: DataFrame,
    keys: Sequence[str],
    across: tuple[str, int],
    measures: dict[str, str],
) -> DataFrame:
    """Group by ``keys`` with and without the ``across`` column, flagging the subtotal rows."""
    column, flag = across
    # Unlike grouping sets, explode preserves the input partitioning.
    expanded = df.selectExpr("*", f"explode(array(0, {flag})) AS _flag").selectExpr(
        f"* EXCEPT (total_level, {column})",
        "total_level + _flag AS total_level",
        f"IF(_flag = 0, {column}, NULL) AS {column}",
    )
    return expanded.groupBy("total_level", *keys, column).agg(
        *to_aliased_columns(**measures)
    )

"""Product revenue rankings and ABC classification."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from starmill.functions.columns import to_aliased_columns
from starmill.functions.money import TOTAL_UNITS, money_or_zero, safe_divide, total
from starmill.models.marts import COMPLETED
from starmill.operators.ordering import RANGE_BLOCK, Ordering, with_range_blocks

_REVENUE_RANK_ORDER = "revenue DESC, product_id"


def get_top_products_per_category(
    fact: DataFrame, products: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each category's ``top_n`` products by revenue, breaking ties by lowest product id."""
    measures = {
        "order_count": "count(DISTINCT order_id)",
        "units": TOTAL_UNITS,
        "revenue": total(),
    }
    sales = (
        fact.filter(COMPLETED)
        .groupBy("product_id")
        .agg(*to_aliased_columns(**measures))
    )
    rank_expr = (
        f"row_number() OVER (PARTITION BY category ORDER BY {_REVENUE_RANK_ORDER})"
    )
    return (
        products.join(sales, "product_id")
        .selectExpr(
            "category",
            f"{rank_expr} AS sales_rank",
            "product_id",
            "product_name",
            *measures,
        )
        .filter(f"sales_rank <= {top_n}")
    )


def assign_abc_classes(
    fact: DataFrame, products: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Assign each product an ABC class by the cumulative revenue share of higher-ranked products.

    Products without positive revenue get class ``none`` and a null rank.
    """
    sales = (
        fact.filter(COMPLETED)
        .groupBy("product_id")
        .agg(*to_aliased_columns(earned=total()))
    )
    product_revenue = (
        products.filter("product_id IS NOT NULL")
        .join(sales, "product_id", "left")
        .selectExpr("product_id", f"{money_or_zero('earned')} AS revenue")
    )
    ranked = Ordering([], _REVENUE_RANK_ORDER, RANGE_BLOCK).with_running_sums(
        with_range_blocks(product_revenue, desc("revenue"), "product_id"),
        place="1",
        so_far="greatest(revenue, 0)",
    )
    return ranked.selectExpr(
        "product_id",
        "revenue",
        "IF(revenue > 0, place, NULL) AS sales_rank",
        f"IF(revenue > 0, {safe_divide('so_far', 'so_far_total')}, NULL) AS cumulative_share",
        f"""CASE WHEN revenue <= 0 THEN 'none'
                 WHEN (so_far - revenue) * 100 < so_far_total * {a_percent} THEN 'A'
                 WHEN (so_far - revenue) * 100 < so_far_total * {b_percent} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )

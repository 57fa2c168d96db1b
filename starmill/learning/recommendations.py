"""Product recommendations based on co-purchase association rules."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc

from starmill.functions.columns import comma_join, literal, to_aliased_columns, record
from starmill.models.marts import COMPLETED
from starmill.operators.joins import skew_join
from starmill.operators.key_blocks import KeyBlocks
from starmill.operators.ordering import RANGE_BLOCK, Ordering, with_range_blocks
from starmill.operators.overlaps import build_memberships, find_overlapping_pairs
from starmill.operators.sets import union_all
from starmill.session import materialize, run_in_parallel

# Pseudo-count added to each product's order count to down-weight rules for rarely sold products.
SHRINKAGE_ORDERS = 10

_PAGE = 1024
_SCORE_RANK_ORDER = "score DESC, product_id"


def recommend(
    fact_df: DataFrame,
    as_of_date: date,
    top_n: int = 10,
    min_orders: int = 3,
    min_strength: float = 0.03,
) -> DataFrame:
    """Return each customer's top unpurchased products, based on orders before ``as_of_date``.

    A product's score is its share of all purchases plus the strength of every association rule
    from one of the customer's purchases to that product. Products with no matching rule are scored
    on popularity alone, so scoring the rule consequents and enough best sellers gives the exact
    top N over the whole catalogue without a customer-product cross join.

    Rules must meet ``min_orders`` (support) and ``min_strength`` (smoothed confidence), which
    filters out chance co-occurrences.
    """
    order_lines = materialize(
        fact_df.filter(f"{COMPLETED} AND order_date < {literal(as_of_date)}")
        .select("order_id", "customer_id", "product_id")
        .dropna()
    )
    purchases = materialize(order_lines.select("customer_id", "product_id").distinct())
    rules, ranked_products = run_in_parallel(
        fact_df.sparkSession,
        lambda: _mine_association_rules(order_lines, min_orders, min_strength),
        lambda: _rank_by_popularity(purchases),
    )
    # Join popularity onto the small rules table to avoid shuffling all candidates by product.
    enriched_rules = skew_join(
        rules,
        ranked_products.selectExpr("product_id AS partner", "popularity"),
        "partner",
    )
    rule_candidates = skew_join(purchases, enriched_rules, "product_id").selectExpr(
        "customer_id", "partner AS product_id", "strength", "popularity"
    )
    # Take enough best sellers that top_n remain after excluding the customer's purchases.
    rank_limits = materialize(
        purchases.groupBy("customer_id").agg(
            *to_aliased_columns(depth=f"count(*) + {top_n}")
        )
    )
    popular_candidates = _get_popular_candidates(rank_limits, ranked_products).select(
        *purchases.columns, "popularity"
    )
    candidates = union_all(
        [
            rule_candidates.selectExpr("*", "false AS owned"),
            popular_candidates.selectExpr("*", "0D AS strength", "false AS owned"),
            purchases.selectExpr(
                "*", "0D AS strength", "0D AS popularity", "true AS owned"
            ),
        ]
    )

    def select_top_products(df: DataFrame, partition_cols: list[str]) -> DataFrame:
        rank_expr = f"row_number() OVER (PARTITION BY {comma_join(partition_cols)} ORDER BY {_SCORE_RANK_ORDER})"
        return (
            df.groupBy(*partition_cols, "product_id")
            .agg(
                *to_aliased_columns(
                    score="sum(strength) + max(popularity)", owned="bool_or(owned)"
                )
            )
            .filter("NOT owned")
            .selectExpr("customer_id", f"{rank_expr} AS rank_no", "product_id", "score")
            .filter(f"rank_no <= {top_n}")
        )

    return KeyBlocks.of(purchases.select("customer_id"), bits=6).apply(
        candidates, select_top_products, fan_out=4
    )


def _mine_association_rules(
    lines: DataFrame, min_orders: int, min_strength: float
) -> DataFrame:
    """Return ``product_id, partner, strength`` rules, where strength is the smoothed confidence."""

    def build_rule_expr(antecedent: str, consequent: str) -> str:
        # Round to multiples of 2**-20 so sums are exact in any order and ranks are deterministic.
        strength = f"rint(shared / (groups_{antecedent} + {SHRINKAGE_ORDERS}) * {2**20}) / {2**20}"
        return record(
            product_id=f"item_{antecedent}",
            partner=f"item_{consequent}",
            strength=strength,
        )

    pairs = find_overlapping_pairs(
        build_memberships(lines, "order_id", "product_id"), min_orders
    )
    rules = pairs.selectExpr(
        f"inline(array({build_rule_expr('a', 'b')}, {build_rule_expr('b', 'a')}))"
    )
    return materialize(rules.filter(f"strength >= {min_strength}"))


def _rank_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by number of buyers, returning ``product_id, place, popularity``."""
    buyer_counts = purchases.groupBy("product_id").agg(
        *to_aliased_columns(buyers="count(*)")
    )
    ranked_counts = Ordering(
        [], "buyers DESC, product_id", RANGE_BLOCK
    ).with_running_sums(
        with_range_blocks(buyer_counts, desc("buyers"), "product_id"),
        place="1",
        sold="buyers",
    )
    ranked_products = ranked_counts.selectExpr(
        "product_id", "place", "buyers / sold_total AS popularity"
    )
    return materialize(ranked_products)


def _get_popular_candidates(
    rank_limits: DataFrame, ranked_products: DataFrame
) -> DataFrame:
    """Return the ``depth`` most popular products for each customer.

    Ranks are exploded page by page to bound the array size for customers with many purchases. The
    first page, which is all that most customers need, is broadcast.
    """
    pages = rank_limits.selectExpr("*", f"explode(sequence(1L, depth, {_PAGE})) AS top")
    ranks_expr = f"explode(sequence(top, least(top + {_PAGE - 1}, depth))) AS place"
    first_page_ranks, remaining_ranks = (
        pages.filter(predicate).selectExpr("customer_id", ranks_expr)
        for predicate in ("top = 1", "top > 1")
    )
    first_page_products = broadcast(ranked_products.filter(f"place <= {_PAGE}"))
    return first_page_ranks.join(first_page_products, "place").unionByName(
        skew_join(remaining_ranks, ranked_products, "place")
    )

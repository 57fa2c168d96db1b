"""Market basket analysis. A basket is the set of products in one completed order."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame

from starmill.functions.columns import to_aliased_columns
from starmill.models.marts import COMPLETED, with_category
from starmill.operators.clusters import detect_communities, connected_components
from starmill.operators.itemsets import frequent_itemsets
from starmill.operators.joins import skew_join
from starmill.operators.overlaps import (
    build_memberships,
    count_neighbours,
    find_overlapping_pairs,
)
from starmill.operators.pagerank import group_pagerank
from starmill.session import materialize, run_in_parallel

# Edge weights are cosine similarities scaled to integers, so their sums are order-independent.
_WEIGHT_SCALE = 1_000_000


def build_baskets(fact: DataFrame) -> DataFrame:
    return build_memberships(
        fact.filter(COMPLETED), group="order_id", item="product_id"
    )


def compute_pair_affinity(baskets: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs in at least ``min_orders`` baskets, with both confidences and lift."""
    basket_count, pairs = run_in_parallel(
        baskets.sparkSession,
        baskets.select("group").distinct().count,
        lambda: find_overlapping_pairs(baskets, min_orders),
    )
    return pairs.selectExpr(
        "item_a AS product_a",
        "item_b AS product_b",
        "shared AS pair_orders",
        "shared / groups_a AS confidence_a",
        "shared / groups_b AS confidence_b",
        f"double(shared) * {basket_count} / (double(groups_a) * groups_b) AS lift",
    )


def find_frequent_itemsets(baskets: DataFrame, min_orders: int = 20) -> DataFrame:
    """Return all itemsets (candidate bundles) that occur in at least ``min_orders`` baskets."""
    return frequent_itemsets(baskets, min_orders).selectExpr(
        "array_join(CAST(items AS ARRAY<STRING>), ',') AS product_ids",
        "size(items) AS set_size",
        "support AS order_count",
        "is_maximal",
    )


def compute_copurchase_pagerank(baskets: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each product's PageRank centrality in the co-purchase graph."""
    scores = group_pagerank(baskets, iterations)
    return scores.join(
        count_neighbours(baskets.filter("group_size > 1")), "item"
    ).selectExpr("item AS product_id", "neighbours", "total_weight", "score")


def detect_product_communities(
    baskets: DataFrame,
    products: DataFrame,
    resolution: float = 1,
    min_orders: int = 3,
    min_lift: float = 3,
) -> DataFrame:
    """Return each co-purchased product's community and that community's most common category.

    Core communities are detected using only edges that meet ``min_orders`` and ``min_lift``.
    Without these thresholds, chance co-occurrences in large orders and best sellers that appear in
    all kinds of baskets would merge everything into one community. The remaining products are then
    assigned by a weighted vote over their baskets; ``is_core`` distinguishes the two cases. A
    higher ``resolution`` gives smaller communities.
    """
    edges = (
        compute_pair_affinity(baskets, min_orders)
        .filter(f"lift >= {min_lift}")
        .selectExpr(
            "product_a AS a",
            "product_b AS b",
            f"ceil({_WEIGHT_SCALE} * sqrt(confidence_a * confidence_b)) AS weight",
        )
    )
    labels = _assign_to_communities(
        baskets.filter("group_size > 1"), detect_communities(edges, resolution)
    )
    members = materialize(with_category(labels, products))
    community_stats = (
        members.groupBy("community", "category")
        .agg(*to_aliased_columns(n="count(*)", first="min(product_id)"))
        .groupBy("community")
        .agg(
            *to_aliased_columns(
                community_id="min(first)",
                community_size="sum(n)",
                main="min(struct(-n, category, n)) FILTER (WHERE category != '')",
            )
        )
    )
    return skew_join(members, community_stats, "community").selectExpr(
        "product_id",
        "community_id",
        "community_size",
        "is_core",
        "category",
        "main.category AS main_category",
        "main.n / community_size AS main_category_share",
        "category = main.category AS in_main_category",
    )


def _assign_to_communities(baskets: DataFrame, core_labels: DataFrame) -> DataFrame:
    """Return ``product_id, community, is_core`` for all basket products without generating pairs.

    Each basket votes for the core community with the most products in it. The vote's weight grows
    with that community's share and shrinks with basket size. A basket with no core product casts a
    zero-weight vote for another of its products. Each non-core product links only to its top
    candidate, so it can never merge two core communities. Non-core products with no path to a core
    form their own communities.
    """
    members = skew_join(
        baskets, core_labels.selectExpr("node AS item", "community"), "item", "left"
    )
    community_counts = members.groupBy("group", "community").agg(
        *to_aliased_columns(
            n="count(community)", least="min(item)", greatest="max(item)"
        )
    )
    basket_votes = community_counts.groupBy("group").agg(
        *to_aliased_columns(
            main="max(struct(n, community))",
            least="min(least)",
            greatest="max(greatest)",
        )
    )
    candidate_expr = "coalesce(main.community, IF(item = least, greatest, least))"
    weight_expr = (
        f"ceil({_WEIGHT_SCALE} * main.n / ((group_size - 1) * sqrt(group_size)))"
    )
    assignment_edges = (
        skew_join(members.filter("community IS NULL"), basket_votes, "group")
        .groupBy(*to_aliased_columns(a="item", choice=candidate_expr))
        .agg(*to_aliased_columns(votes=f"sum({weight_expr})", orders="count(*)"))
        .groupBy("a")
        .agg(*to_aliased_columns(b="max_by(choice, struct(votes, orders, choice))"))
    )
    components = connected_components(
        assignment_edges.union(core_labels.select("node", "community"))
    )
    return components.join(core_labels, "node", "left").selectExpr(
        "node AS product_id",
        "component AS community",
        "community IS NOT NULL AS is_core",
    )


def find_similar_products(
    fact: DataFrame, min_buyers: int = 5, min_similarity: float = 0.3
) -> DataFrame:
    """Return product pairs whose buyer sets have at least the given Jaccard similarity.

    Prefix filtering on each product's least active buyers finds all such pairs in few comparisons.
    Unlike MinHash, it is not distorted by a guest account that has bought nearly everything.
    """
    buyers = build_memberships(
        fact.filter(COMPLETED), group="customer_id", item="product_id"
    )
    # Minimum overlap for two sets of size min_buyers to reach the similarity threshold.
    threshold = Fraction(str(min_similarity))
    min_overlap = max(1, math.ceil(2 * min_buyers * threshold / (1 + threshold)))
    return (
        find_overlapping_pairs(buyers, min_overlap, min_similarity)
        .filter(f"least(groups_a, groups_b) >= {min_buyers}")
        .selectExpr(
            "item_a AS product_a",
            "item_b AS product_b",
            "shared AS shared_buyers",
            "shared / (groups_a + groups_b - shared) AS similarity",
        )
    )

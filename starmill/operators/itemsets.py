"""Frequent itemsets, mined level by level with joins (Agrawal and Srikant, 1994).

``FPGrowth`` needs each group as one array and the frequent items in one process. This module
keeps each group as a set of rows, so group size is not limited.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.functions.columns import to_aliased_columns
from starmill.operators.joins import skew_join
from starmill.operators.overlaps import find_overlapping_pairs
from starmill.operators.sets import union_all
from starmill.session import Scratch, materialize


def frequent_itemsets(members: DataFrame, min_support: int) -> DataFrame:
    """Find all itemsets of two or more items that occur in at least ``min_support`` groups.

    Returns the sorted ``items``, their ``support`` and an ``is_maximal`` flag.

    Itemsets are extended only along frequent pairs, from less to more frequent items, so a
    search never starts from the many groups that contain a very frequent item.
    """
    a_is_rarer = "groups_a <= groups_b"
    pairs = find_overlapping_pairs(members, min_support).selectExpr(
        f"IF({a_is_rarer}, item_a, item_b) AS last",
        f"IF({a_is_rarer}, item_b, item_a) AS item",
    )
    with Scratch(members.sparkSession) as scratch:
        frequent_pairs = scratch.store(pairs)
        paired_items = frequent_pairs.selectExpr(
            "explode(array(last, item)) AS item"
        ).distinct()
        multi_item_members = members.filter("group_size > 1").select("group", "item")
        members = scratch.store(
            skew_join(multi_item_members, paired_items, "item", "semi")
        )
        occurrences = members.selectExpr("group", "array(item) AS items")
        candidates = frequent_pairs.selectExpr("array(last) AS items", "item")
        levels = []
        while not levels or not candidates.isEmpty():
            prefix_matches = skew_join(occurrences, candidates, "items")
            extended = skew_join(
                prefix_matches, members, ["group", "item"], "semi"
            ).selectExpr("group", "array_append(items, item) AS items")
            occurrences = scratch.store(extended, occurrences, candidates)
            supports = occurrences.groupBy("items").agg(
                *to_aliased_columns(support="count(*)")
            )
            levels.append(scratch.store(supports.filter(f"support >= {min_support}")))
            candidates = scratch.store(_generate_candidates(levels[-1], frequent_pairs))
        return _mark_maximal(materialize(union_all(levels)))


def _generate_candidates(itemsets: DataFrame, frequent_pairs: DataFrame) -> DataFrame:
    """Return candidate extensions as ``items, item``.

    A candidate is kept only if replacing the last item with the new one is also a frequent itemset.
    """
    prefixes = itemsets.selectExpr("items", "element_at(items, -1) AS last")
    candidates = skew_join(prefixes, frequent_pairs, "last")
    sibling = "array_append(array_remove(items, last), item) AS sibling"
    return skew_join(
        candidates.selectExpr("items", "item", sibling),
        itemsets.selectExpr("items AS sibling"),
        "sibling",
        "semi",
    ).drop("sibling")


def _mark_maximal(itemsets: DataFrame) -> DataFrame:
    subsets_expr = (
        "explode(transform(items, item -> array_remove(items, item))) AS items"
    )
    subsets = itemsets.selectExpr(subsets_expr, "true AS contained").distinct()
    return itemsets.join(subsets, "items", "left").selectExpr(
        "sort_array(items) AS items", "support", "contained IS NULL AS is_maximal"
    )

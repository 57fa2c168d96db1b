"""Exact co-occurrence in a membership relation, such as products in orders.

A self-join is quadratic in group size, so one very large group can cost more than all the others
combined. These operators return exact results without expanding such groups into pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.functions.columns import to_aliased_columns
from starmill.operators.joins import skew_join
from starmill.operators.versions import descending_rank_expr
from starmill.session import materialize

# Up to this group size, generating all pairs is cheaper than pruning them.
SMALL_GROUP = 32
# Groups above this size are always split across multiple tasks.
LARGE_GROUP = 512
# Maximum large groups per item in a precomputed union; any others are joined directly.
SHARED_UNION_DEPTH = 8


def build_memberships(rows: DataFrame, group: str, item: str) -> DataFrame:
    """Materialize the distinct non-null ``group, item`` pairs with their ``group_size``."""
    members = materialize(
        rows.select(*to_aliased_columns(group=group, item=item)).dropna().distinct()
    )
    group_sizes = members.groupBy("group").agg(
        *to_aliased_columns(group_size="count(*)")
    )
    return materialize(skew_join(members, group_sizes, "group"))


def find_overlapping_pairs(
    members: DataFrame, min_shared: int, min_jaccard: float = 0
) -> DataFrame:
    """Find item pairs with at least ``min_shared`` common groups and ``min_jaccard`` similarity.

    Returns ``item_a < item_b``, their ``shared`` group count, and totals ``groups_a, groups_b``.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). If an item needs k common groups,
    its k - 1 largest groups (the suffix) can be skipped: every match must also share one of the
    others (the prefix). Only prefix groups generate candidates. Suffix groups are then probed for
    the candidates that could still reach the thresholds.
    """
    with_cutoffs = materialize(
        skew_join(
            members, _compute_size_cutoffs(members, min_shared, min_jaccard), "item"
        )
    )
    prefixes = with_cutoffs.filter("group_size <= cutoff AND group_size > 1")

    def select_side(side: str) -> DataFrame:
        aliased_cols = [
            f"{column} AS {column}_{side}"
            for column in ("item", "groups", "cutoff", "aside")
        ]
        return prefixes.selectExpr("group", "group_size", *aliased_cols)

    def meets_thresholds_expr(shared: str) -> str:
        union_size = f"(groups_a + groups_b - {shared})"
        return f"{shared} >= {min_shared} AND {shared} >= {min_jaccard} * {union_size}"

    # Side a has the lower cutoff, so any common group not yet counted is in its suffix.
    pair_cols = ["item_a", "item_b", "groups_a", "groups_b"]
    candidates = materialize(
        _join_within_groups(select_side("a"), "item_a", select_side("b"))
        .filter("cutoff_a < cutoff_b OR (cutoff_a = cutoff_b AND item_a < item_b)")
        .filter(meets_thresholds_expr("least(groups_a, groups_b)"))
        .groupBy(*pair_cols, "aside_a")
        .agg(*to_aliased_columns(shared="count(*)"))
        .filter(meets_thresholds_expr("(shared + aside_a)"))
    )
    suffixes_a = with_cutoffs.filter("group_size > cutoff").selectExpr(
        "item AS item_a", "group"
    )
    members_b = with_cutoffs.filter(f"group_size > {SMALL_GROUP}").selectExpr(
        "item AS item_b", "group"
    )
    probes = skew_join(candidates, suffixes_a, "item_a")
    matches = skew_join(probes, members_b, ["item_b", "group"], "semi")
    return (
        candidates.select(*pair_cols, "shared")
        .union(matches.selectExpr(*pair_cols, "1"))
        .groupBy(*pair_cols)
        .agg(*to_aliased_columns(shared="sum(shared)"))
        .filter(meets_thresholds_expr("shared"))
        .selectExpr(
            "least(item_a, item_b) AS item_a",
            "greatest(item_a, item_b) AS item_b",
            "shared",
            "IF(item_a < item_b, groups_a, groups_b) AS groups_a",
            "IF(item_a < item_b, groups_b, groups_a) AS groups_b",
        )
    )


def count_neighbours(members: DataFrame) -> DataFrame:
    """Count the other items that share a group with each integer ``item``, as ``neighbours``.

    Each group is encoded as a sparse bitset of 64-bit words, and an item's neighbours are the union
    of its groups' bitsets. Items in the same large groups share one precomputed union, so a large
    group is read once per combination of groups rather than once per member.
    """
    words = members.groupBy(
        "group", "group_size", *to_aliased_columns(word="shiftright(item, 6)")
    ).agg(*to_aliased_columns(bits="bit_or(shiftleft(1L, int(item & 63)))"))
    large_group_words = words.filter(f"group_size > {LARGE_GROUP}")
    ranked_groups = members.filter(f"group_size > {LARGE_GROUP}").selectExpr(
        "*", f"{descending_rank_expr(['item'], ['group_size', 'group'])} AS place"
    )
    combinations = materialize(
        ranked_groups.filter(f"place <= {SHARED_UNION_DEPTH}")
        .groupBy("item")
        .agg(*to_aliased_columns(large="sort_array(collect_list(group))"))
    )
    combination_groups = (
        combinations.select("large")
        .distinct()
        .selectExpr("large", "explode(large) AS group")
    )
    shared_words = materialize(
        skew_join(combination_groups, large_group_words, "group")
        .groupBy("large", "word")
        .agg(*to_aliased_columns(shared_bits="bit_or(bits)"))
    )
    remaining_members = skew_join(members, combinations, "item", "left").filter(
        "array_contains(large, group) IS NOT TRUE"
    )
    remaining_large_groups = (
        remaining_members.filter(f"group_size > {LARGE_GROUP}")
        .select("group")
        .distinct()
    )
    remaining_words = words.filter(f"group_size <= {LARGE_GROUP}").union(
        skew_join(large_group_words, remaining_large_groups, "group", "semi")
    )
    item_words = (
        _join_within_groups(remaining_members, "item", remaining_words)
        .groupBy("item", "large", "word")
        .agg(*to_aliased_columns(bits="bit_or(bits)"))
    )
    item_counts = skew_join(
        item_words, shared_words, ["large", "word"], "left"
    ).selectExpr("item", "bit_count(bits & ~ifnull(shared_bits, 0)) AS found")
    shared_counts = shared_words.groupBy("large").agg(
        *to_aliased_columns(found="sum(bit_count(shared_bits))")
    )
    return (
        item_counts.union(
            skew_join(combinations, shared_counts, "large").select("item", "found")
        )
        .groupBy("item")
        .agg(*to_aliased_columns(neighbours="sum(found) - 1"))
    )


def _compute_size_cutoffs(
    members: DataFrame, min_shared: int, min_jaccard: float
) -> DataFrame:
    """Compute each item's ``groups`` count, group size ``cutoff`` and suffix length (``aside``)."""
    by_size = members.groupBy(
        "item", *to_aliased_columns(size=f"greatest(group_size, {SMALL_GROUP})")
    ).agg(
        *to_aliased_columns(
            n="count(*)",
            this_large="sum(count(*)) OVER (PARTITION BY item ORDER BY max(group_size) DESC)",
            groups="sum(count(*)) OVER (PARTITION BY item)",
        )
    )
    min_overlap = f"greatest({min_shared}, {min_jaccard} * groups)"
    in_suffix = f"size > {SMALL_GROUP} AND this_large < {min_overlap}"
    return (
        by_size.filter(f"groups >= {min_shared}")
        .groupBy("item", "groups")
        .agg(
            *to_aliased_columns(
                cutoff=f"max(IF({in_suffix}, 0, size))",
                aside=f"sum(IF({in_suffix}, n, 0))",
            )
        )
    )


def _join_within_groups(
    left: DataFrame, left_item_col: str, right: DataFrame
) -> DataFrame:
    """Join on ``group``, salting large groups to spread their output across tasks."""
    num_salts = f"int(ceil(group_size / {LARGE_GROUP}))"
    left = left.selectExpr(
        "* EXCEPT (group_size)", f"pmod(hash({left_item_col}), {num_salts}) AS salt"
    )
    right = right.selectExpr(
        "* EXCEPT (group_size)", f"explode(sequence(0, {num_salts} - 1)) AS salt"
    )
    # An explicit partition count stops AQE from coalescing partitions because their input is small.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    join_keys = ["group", "salt"]
    return left.repartition(num_partitions, *join_keys).join(
        right.hint("merge"), join_keys
    )

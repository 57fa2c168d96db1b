"""Weighted PageRank over items linked by shared group membership."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from starmill.functions.bits import bitmap_word_index
from starmill.functions.columns import to_aliased_columns
from starmill.operators.joins import skew_join
from starmill.operators.key_ranges import has_integer_keys
from starmill.operators.overlaps import LARGE_GROUP
from starmill.session import Scratch, cached, materialize

# Maximum number of scores to broadcast, about 100 MB in memory. Larger sets use a shuffle join.
MAX_BROADCAST_ITEMS = 2_000_000
ITERATIONS_PER_CHECKPOINT = 4

# An array of scores for 64 consecutive items uses as much memory as this many individual scores.
_ARRAY_COST = 12


def group_pagerank(
    members: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as ``item, total_weight, score``, weighting edges by shared group count.

    Edges are never materialized. Each item contributes ``score / total_weight`` to the other
    members of its groups, so it receives each group's total contribution minus its own. An
    iteration therefore takes one pass over the memberships, regardless of group size. When the
    scores can be broadcast, contributions are pre-aggregated on each core before the shuffle.
    """
    linked = members.filter("group_size > 1")
    num_items, max_group_size = linked.selectExpr(
        "count(DISTINCT item)", "ifnull(max(group_size), 0)"
    ).first()
    large_groups = (
        linked.filter(f"group_size > {LARGE_GROUP}")
        if max_group_size > LARGE_GROUP
        else None
    )
    uniform_score = f"{1 / max(num_items, 1)!r}D"
    total_weight = "sum(group_size - 1)"
    can_broadcast = num_items <= MAX_BROADCAST_ITEMS
    use_arrays = not can_broadcast and _can_broadcast_as_arrays(linked.select("item"))
    parallelism = members.sparkSession.sparkContext.defaultParallelism

    def with_contributions(rows: DataFrame, scores: DataFrame) -> DataFrame:
        contributions = scores.selectExpr("item", "score / total_weight AS offer")
        if can_broadcast:
            return rows.join(contributions.hint("broadcast"), "item")
        return (
            _join_arrays(rows, contributions)
            if use_arrays
            else skew_join(rows, contributions, "item")
        )

    # Large groups read the scores twice, which would double the query plan on every iteration.
    checkpoint_interval = ITERATIONS_PER_CHECKPOINT if large_groups is None else 1
    by_group = linked.filter(f"group_size <= {LARGE_GROUP}").repartition("group")
    with (
        cached(by_group.sortWithinPartitions("group")) as small_groups,
        Scratch(members.sparkSession) as scratch,
    ):
        small_groups.count()
        scores = linked.groupBy("item").agg(
            *to_aliased_columns(total_weight=total_weight, score=uniform_score)
        )
        checkpoint = scores
        for iteration in range(1, iterations + 1):
            incoming = with_contributions(small_groups, scores).selectExpr(
                "*", "sum(offer) OVER (PARTITION BY group) AS offers"
            )
            if can_broadcast or use_arrays:
                incoming = incoming.coalesce(parallelism)
            if large_groups is not None:
                outgoing = with_contributions(large_groups, scores)
                group_totals = outgoing.groupBy("group").agg(
                    *to_aliased_columns(offers="sum(offer)")
                )
                incoming = incoming.unionByName(
                    skew_join(outgoing, group_totals, "group")
                )
            score_expr = (
                f"(1 - {damping}D) * {uniform_score} + {damping}D * sum(offers - offer)"
            )
            scores = incoming.groupBy("item").agg(
                *to_aliased_columns(total_weight=total_weight, score=score_expr)
            )
            if iteration % checkpoint_interval == 0 and iteration < iterations:
                scores = checkpoint = scratch.store(scores, checkpoint)
        return materialize(scores)


def _can_broadcast_as_arrays(items: DataFrame) -> bool:
    if not has_integer_keys(items):
        return False
    num_arrays = items.selectExpr(bitmap_word_index("item")).distinct().count()
    return num_arrays * _ARRAY_COST <= MAX_BROADCAST_ITEMS


def _join_arrays(rows: DataFrame, offers: DataFrame) -> DataFrame:
    """Broadcast-join each item's contribution (``offer``), packing consecutive items into arrays."""
    arrays = (
        offers.groupBy(*to_aliased_columns(_word=bitmap_word_index("item")))
        .agg(
            *to_aliased_columns(
                by_place="map_from_entries(collect_list(struct(int(item & 63), offer)))"
            )
        )
        .selectExpr(
            "_word", "transform(sequence(0, 63), at -> by_place[at]) AS _offers"
        )
    )
    joined = rows.join(
        arrays.hint("broadcast"), expr(f"{bitmap_word_index('item')} = _word")
    )
    return joined.selectExpr(*rows.columns, "_offers[int(item & 63)] AS offer")

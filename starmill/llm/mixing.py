"""Mix sources to target weights using Pareto order sampling (Rosén, 1997).

Each source is assigned a target word count and repeated in full as many times as fits. The
remainder is filled by a sample with a fixed word budget: each document gets an inclusion
probability, documents are ranked by random odds divided by inclusion odds, and a prefix of that
ranking is selected. Each source thus lands within half a document of its target, whereas
independent sampling would miss it by many documents.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    explode,
    expr,
    lit,
    struct,
    when,
)

from starmill.functions.columns import comma_join, to_aliased_columns
from starmill.llm.arrays import WHITESPACE, TokenizedTexts, make_translation_table
from starmill.llm.documents import (
    lot,
    apply_text_udf,
    make_temp_column_name,
    with_struct_fields,
    with_lookup,
)
from starmill.operators.joins import broadcast_if_small, skew_join
from starmill.operators.ordering import RANGE_BLOCK, Ordering, with_range_blocks
from starmill.session import Scratch, materialize

# Number of blocks per source for running sums over the ranking, regardless of source size.
_RANK_BLOCKS = 4096
_TRANSLATION_TABLE = make_translation_table(WHITESPACE, fold_case=False)


@dataclass(frozen=True)
class Recipe:
    """Configuration for allocating a word budget across sources.

    The budget is ``total_share`` times the number of whitespace-separated words in the corpus.

    ``weights`` maps each source to its weight; unlisted sources get weight 0. If it is a sequence,
    weights are assigned round-robin to the sorted sources, with null last. Each target is capped at
    ``max_copies`` times the source size, and the excess is redistributed to other sources by weight.

    Inclusion probabilities are proportional to document size raised to ``length_bias``, capped at
    1. A bias of 0 makes them uniform. Higher values reduce the variance caused by a few very long
    documents, at the cost of oversampling them.
    """

    weights: Mapping[str | None, float] | Sequence[float] = (3, 1, 2)
    total_share: float = 1.5
    max_copies: int = 2
    length_bias: float = 0.5
    seed: int = 0

    def __post_init__(self):
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if (
            not weights
            or min(*weights, self.total_share, self.max_copies, self.length_bias) < 0
        ):
            raise ValueError(
                "A recipe needs weights, and none of its numbers can be negative."
            )

    def weighted(self, sources: DataFrame) -> DataFrame:
        """Add a ``weight`` column to a DataFrame with one row per ``source``."""
        if isinstance(self.weights, Mapping):
            source = col("source")
            cases = (
                when(source.eqNullSafe(name), w) for name, w in self.weights.items()
            )
            return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
        numbered_sources = Ordering(
            [], "source NULLS LAST", RANGE_BLOCK
        ).with_running_sums(
            with_range_blocks(sources, asc_nulls_last("source")), turn="1"
        )
        weight_expr = f"array({comma_join(map(str, self.weights))})[int((turn - 1) % {len(self.weights)})]"
        return numbered_sources.selectExpr(
            *sources.columns, f"double({weight_expr}) AS weight"
        )

    def appeal(self, size: str) -> str:
        return f"pow({size}, {self.length_bias}D)"

    def inclusion(self, size: str, scale: str) -> str:
        return f"IF({size} > 0, least({scale} * {self.appeal(size)}, 1), 0)"

    def rank(self, size: str, random_value: str, scale: str) -> str:
        """Build SQL for random odds over inclusion odds: 0 at probability 1, null at probability 0."""
        probability = self.inclusion(size, scale)
        return f"try_divide({random_value} / (1 - {random_value}) * (1 - {probability}), {probability})"


def plan_mix(documents: DataFrame, config: Recipe = Recipe()) -> DataFrame:
    """Add per-document ``size``, ``inclusion`` and ``copies``, and per-source ``source_size`` and ``target``.

    ``inclusion`` is the probability of one extra copy beyond the source's full copies. Texts are
    read twice and never shuffled: rank cutoffs are computed on a narrow projection, then looked up
    by source for each document.

    A null ``source`` is treated as a separate source. Text that is null or has no words has size 0
    and gets only its source's full copies; a source with no words gets no copies. Random values
    depend only on the seed, id and text, so results are deterministic, and duplicate rows have the
    same rank and are included or excluded together.
    """
    planned_documents, plan_col = _with_sampling_plan(documents, config)
    return with_struct_fields(planned_documents, col(plan_col)).drop(plan_col)


def mix(documents: DataFrame, config: Recipe = Recipe()) -> DataFrame:
    """Return each row unchanged, repeated ``copies`` times as computed by ``plan_mix``."""
    planned_documents, plan_col = _with_sampling_plan(documents, config)
    return planned_documents.withColumn(
        plan_col, explode(expr(f"array_repeat(1, {plan_col}.copies)"))
    ).drop(plan_col)


def _with_sampling_plan(documents: DataFrame, config: Recipe) -> tuple[DataFrame, str]:
    """Return the documents with a sampling plan struct column, and the name of that column."""
    word_count = apply_text_udf(
        lambda texts: pa.array(TokenizedTexts.split(texts, _TRANSLATION_TABLE).counts),
        "bigint",
    )
    size_col = make_temp_column_name()
    random_col = make_temp_column_name()
    plan_col = make_temp_column_name()
    sized_docs = documents.withColumns(
        {size_col: word_count, random_col: expr(lot(config.seed))}
    )
    doc_stats = sized_docs.selectExpr(
        "source", f"{size_col} AS size", f"{random_col} AS lot"
    )
    source_plans = _build_source_plans(doc_stats, config)
    lookup = broadcast_if_small(source_plans).selectExpr(
        "source", f"struct(*) AS {plan_col}"
    )
    is_sampled = (
        f"{config.rank(size_col, random_col, f'{plan_col}.scale')} <= {plan_col}.cut"
    )
    doc_plan = struct(
        *to_aliased_columns(
            size=size_col,
            source_size=f"{plan_col}.source_size",
            target=f"{plan_col}.target",
            inclusion=config.inclusion(size_col, f"{plan_col}.scale"),
            copies=f"{plan_col}.whole_copies + IF({is_sampled}, 1, 0)",
        )
    )
    return (
        with_lookup(sized_docs, "source", lookup)
        .withColumn(plan_col, doc_plan)
        .drop(size_col, random_col),
        plan_col,
    )


def _build_source_plans(doc_stats: DataFrame, config: Recipe) -> DataFrame:
    """Compute each source's word target, full copy count, probability scale and rank cutoff."""
    with Scratch(doc_stats.sparkSession) as scratch:
        doc_stats = scratch.store(doc_stats)
        words_by_size = scratch.store(
            doc_stats.groupBy("source", "size").agg(
                *to_aliased_columns(words="sum(size)")
            )
        )
        source_sizes = words_by_size.groupBy("source").agg(
            *to_aliased_columns(source_size="sum(words)")
        )
        targets = _allocate_word_targets(
            scratch.store(config.weighted(source_sizes)), config
        )
        # Choose the scale so that the sample's expected word count equals the remaining target.
        size_groups = skew_join(
            words_by_size, targets, "source", nulls_match=True
        ).selectExpr("*", "words AS cap", f"words * {config.appeal('size')} AS weight")
        levels = size_groups.selectExpr("*", _water_filling_level_expr())
        sources = scratch.store(
            levels.groupBy(*targets.columns).agg(
                *to_aliased_columns(scale="greatest(max(level), 0)")
            )
        )
        words_by_rank = (
            skew_join(
                doc_stats, broadcast_if_small(sources), "source", nulls_match=True
            )
            .groupBy(
                "source",
                "rest",
                *to_aliased_columns(rank=config.rank("size", "lot", "scale")),
            )
            .agg(*to_aliased_columns(words="sum(size)"))
            .filter("rank IS NOT NULL")
        )
        rank_order = Ordering(
            ["source"], "rank", f"floor({_RANK_BLOCKS} * (1 - 1 / (1 + rank)))"
        )
        cutoffs = (
            rank_order.with_running_sums(words_by_rank, through="words")
            .filter("through - words / 2 <= rest")
            .groupBy("source")
            .agg(*to_aliased_columns(cut="max(rank)"))
        )
        return materialize(
            skew_join(sources, cutoffs, "source", "left", nulls_match=True)
        )


def _allocate_word_targets(sources: DataFrame, config: Recipe) -> DataFrame:
    """Allocate the word budget by weight, redistributing the excess until no more sources hit their cap."""
    cap = f"{config.max_copies} * source_size"
    words_per_weight = 0.0
    while True:
        is_capped = f"weight * {words_per_weight!r}D >= {cap}"
        remaining_budget = (
            f"{config.total_share}D * sum(source_size) - sum(IF({is_capped}, {cap}, 0))"
        )
        (next_estimate,) = sources.selectExpr(
            f"try_divide({remaining_budget}, sum(IF({is_capped}, 0, weight)))"
        ).first()
        if next_estimate is None or next_estimate <= words_per_weight:
            break
        words_per_weight = next_estimate
    target_expr = f"least(weight * {words_per_weight!r}D, {cap}) AS target"
    return (
        sources.selectExpr("source", "source_size", target_expr)
        .selectExpr(
            "*", "int(ifnull(try_divide(target, source_size), 0)) AS whole_copies"
        )
        .selectExpr("*", "target - whole_copies * source_size AS rest")
    )


def _water_filling_level_expr() -> str:
    """Build SQL for the candidate water-filling ``level`` of each size group.

    At a source's maximum level, ``least(weight * level, cap)`` sums to ``rest``. Groups reach their
    caps in order of ``cap / weight``. Each group's level assumes that exactly the preceding groups
    are capped, and an incorrect assumption always underestimates the level. The window size is
    bounded by the word count of the longest text.
    """
    window_spec = "PARTITION BY source ORDER BY try_divide(cap, weight) NULLS LAST"
    capped_words = f"sum(cap) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - cap"
    capped_weight = (
        f"sum(weight) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) - weight"
    )
    total_weight = f"sum(weight) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    return f"IF(weight > 0, try_divide(rest - ({capped_words}), {total_weight} - ({capped_weight})), NULL) AS level"

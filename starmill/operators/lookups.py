"""Join several large dimensions to a larger fact table.

Chained joins shuffle every row once per dimension, each time in a new order that compresses
poorly and with all the string columns added so far. This module shuffles the fact rows once,
preserving key locality, and sends each task one copy of every dimension row it references.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from starmill.operators.joins import skew_join
from starmill.operators.key_blocks import KeyBlocks

# Maximum rows per dimension in one task, about 130 MB with a few short string columns.
LOOKUPS_PER_TASK = 1_000_000

_TASK = "_task"


def with_dimensions(
    facts: DataFrame, key: str, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Left-join ``facts`` to each of the ``dimensions``, a mapping of join key to DataFrame.

    Facts are partitioned by blocks of their own ``key``, so a hot join key does not cause skew.
    ``facts`` is read more than once, so materialize it first.
    """
    blocks = KeyBlocks.of(facts.select(key))
    if not blocks.worthwhile or blocks.crowded:
        for join_key, dimension in dimensions.items():
            facts = skew_join(facts, dimension, join_key, "left")
        return facts
    parallelism = facts.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, blocks.count // LOOKUPS_PER_TASK + 1)
    with_partition_id = facts.selectExpr(
        "*", f"pmod(hash({blocks.number}), {num_partitions}) AS {_TASK}"
    )
    joined = with_partition_id.repartitionById(num_partitions, _TASK)
    for join_key, dimension in dimensions.items():
        lookup = skew_join(
            with_partition_id.select(_TASK, join_key).distinct(), dimension, join_key
        )
        # Inputs co-partitioned by ID join locally. Hash-partitioned inputs would be shuffled again.
        partitioned_lookup = lookup.repartitionById(num_partitions, _TASK).hint(
            "shuffle_hash"
        )
        joined = skew_join(joined, partitioned_lookup, [_TASK, join_key], "left")
    return joined.drop(_TASK)

"""Repartition large tables by blocks of consecutive keys.

Rows with nearby IDs tend to share their load time, run ID and dates. Hash partitioning by key
separates them, so shuffle compression degrades as the partition count grows. Partitioning by key
block preserves locality at any scale, and later groupings that include the key reuse that shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from starmill.functions.columns import comma_join, to_aliased_columns
from starmill.operators.key_ranges import NULL_SENTINEL, KeyRanges, has_integer_keys
from starmill.session import materialize

BLOCK = "_key_block"
# Keys in the same block differ only in this many low-order bits.
BLOCK_BITS = 14
# Tables with at most this many rows use a regular shuffle by key.
MAX_PLAIN_ROWS = 1_000_000
# Larger blocks are skewed and fall back to a shuffle by key, which Spark can pre-aggregate or split.
MAX_BLOCK_ROWS = 1_000_000
MAX_SKEWED_BLOCKS = 1000
# About 400 MB of sort memory per task.
ROWS_PER_TASK = 2_500_000

_HISTOGRAM_BITS = 4

# A transformation that takes a DataFrame and the columns to group by in place of the key.
KeyedJob = Callable[[DataFrame, list[str]], DataFrame]


@dataclass(frozen=True)
class KeyBlocks:
    """Key distribution: ``count`` rows in ``filled`` blocks, with skewed block IDs in ``crowded``."""

    key: str
    bits: int
    count: int = 0
    filled: int = 0
    crowded: tuple[int, ...] = ()

    @classmethod
    def of(cls, keys: DataFrame, bits: int | None = None) -> KeyBlocks:
        """Compute block statistics in one pass over a key column. Only integer keys form blocks.

        Use fewer ``bits`` for a more even distribution when each key has many rows.
        """
        bits = BLOCK_BITS if bits is None else bits
        (key,) = keys.columns
        if not has_integer_keys(keys):
            return cls(key, bits)
        stats = (
            keys.groupBy(*to_aliased_columns(block=_block_id_expr(key, bits)))
            .agg(*to_aliased_columns(size="count(*)"))
            .groupBy(
                *to_aliased_columns(crowded=f"IF(size > {MAX_BLOCK_ROWS}, block, NULL)")
            )
            .agg(*to_aliased_columns(rows="sum(size)", blocks="count(*)"))
            .take(MAX_SKEWED_BLOCKS + 1)
        )
        if len(stats) > MAX_SKEWED_BLOCKS:
            return cls(key, bits)
        skewed_blocks = tuple(row.crowded for row in stats if row.crowded is not None)
        row_count = sum(row.rows for row in stats)
        block_count = sum(row.blocks for row in stats)
        return cls(key, bits, row_count, block_count, skewed_blocks)

    @property
    def worthwhile(self) -> bool:
        return self.count > MAX_PLAIN_ROWS

    @property
    def number(self) -> str:
        """SQL expression for a row's block ID."""
        return _block_id_expr(self.key, self.bits)

    def gather(self, rows: DataFrame, fan_out: int = 1) -> DataFrame:
        """Return the rows in non-skewed blocks, evenly repartitioned by ``BLOCK``.

        ``fan_out`` is the expected number of output rows per input row.
        """
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_partitions = max(parallelism, self.count * fan_out // ROWS_PER_TASK + 1)
        block_expr = f"{_block_id_expr(self.key, self.bits)} AS {BLOCK}"
        non_skewed = rows.filter(f"NOT {self._is_crowded}")
        return non_skewed.selectExpr("*", block_expr).repartition(num_partitions, BLOCK)

    def left_out(self, rows: DataFrame) -> DataFrame:
        """Return the rows in skewed blocks, which ``gather`` excludes."""
        return rows.filter(self._is_crowded)

    def apply(
        self, rows: DataFrame, transform: KeyedJob, fan_out: int = 1
    ) -> DataFrame:
        """Equivalent to ``transform(rows, [key])``, provided it processes each key independently."""
        if not self.worthwhile:
            return transform(rows, [self.key])
        result = transform(self.gather(rows, fan_out), [self.key, BLOCK]).drop(BLOCK)
        return (
            result.unionByName(transform(self.left_out(rows), [self.key]))
            if self.crowded
            else result
        )

    def repeated_keys(self, rows: DataFrame) -> KeyRanges | None:
        """Return the duplicate keys, including null, or None if there are too many to broadcast.

        Counts for consecutive keys are packed into one histogram row. This has no benefit for
        small tables or sparse keys, so those also return None.
        """
        if not self.worthwhile or self.count << _HISTOGRAM_BITS < self.filled << (
            self.bits + 1
        ):
            return None
        key, width = self.key, 1 << _HISTOGRAM_BITS
        count_exprs = comma_join(
            f"count_if(ifnull({key} & {width - 1}, 0) = {i})" for i in range(width)
        )
        duplicates = (
            rows.groupBy(*to_aliased_columns(first=f"{key} & {-width}"))
            .agg(*to_aliased_columns(tallies=f"array({count_exprs})"))
            .selectExpr("first", "posexplode(tallies) AS (place, tally)")
            .filter("tally > 1")
        )
        duplicate_keys = KeyRanges.of(
            materialize(duplicates.selectExpr(f"first + place AS {key}"))
        )
        return duplicate_keys if duplicate_keys.can_broadcast else None

    @property
    def _is_crowded(self) -> str:
        block_ids = comma_join(f"{block_id}L" for block_id in self.crowded)
        return (
            f"({_block_id_expr(self.key, self.bits)} IN ({block_ids}))"
            if block_ids
            else "false"
        )


def apply_per_key(rows: DataFrame, key: str, transform: KeyedJob) -> DataFrame:
    """Compute block statistics and run ``KeyBlocks.apply``. The key should be cheap to scan."""
    return KeyBlocks.of(rows.select(key)).apply(rows, transform)


def _block_id_expr(key: str, bits: int) -> str:
    return f"ifnull(shiftright(bigint({key}), {bits}), {NULL_SENTINEL})"

"""Filter a large table by a batch of keys using range-based data skipping.

IDs are assigned sequentially, so the keys in a batch cluster in a few ranges, as do the keys in
each data file. Scans can therefore skip all data outside the batch's ranges.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, shiftright
from pyspark.sql.types import IntegralType

from starmill.functions.bits import bitmap_bit_mask, bitmap_word_index
from starmill.functions.columns import comma_join, to_aliased_columns
from starmill.operators.joins import skew_join
from starmill.session import materialize

# Keys in the same range differ only in this many low-order bits: initially 131,072 keys per range.
RANGE_BITS = 17
# Ranges are widened until there are at most this many, which bounds driver memory usage.
MAX_RANGES = 4096
# About 70 MB of executor memory.
MAX_BROADCAST_KEYS = 2_000_000
NULL_SENTINEL = f"{-(2**63)}L"

_SPANS_PER_FILTER = 32
_BITS_PER_WIDENING = 3
# A bitmap covers 512 keys with the same high-order bits and uses as much memory as three keys.
_BITMAP_BITS = 9
_BITMAP_COST = 3


@dataclass(frozen=True)
class KeyRanges:
    """A column of ``count`` integer keys, with the min and max key of each non-empty range."""

    keys: DataFrame
    count: int
    bits: int
    spans: list[tuple[int, int]]
    has_null: bool
    most_bitmaps: int

    @classmethod
    def of(cls, keys: DataFrame, bits: int = RANGE_BITS) -> KeyRanges:
        (key,) = keys.columns
        agg_exprs = to_aliased_columns(
            low=f"min({key})", high=f"max({key})", keys="count(*)"
        )
        by_range = keys.groupBy(shiftright(col(key).cast("bigint"), bits)).agg(
            *agg_exprs
        )
        stats = by_range.take(MAX_RANGES + 1)
        if len(stats) > MAX_RANGES:
            return cls.of(keys, min(bits + _BITS_PER_WIDENING, 63))
        spans = sorted((row.low, row.high) for row in stats if row.low is not None)
        key_count = sum(row["keys"] for row in stats)
        max_bitmaps = sum(
            min(row["keys"], _count_bitmaps_between(row.low, row.high)) for row in stats
        )
        return cls(keys, key_count, bits, spans, len(spans) < len(stats), max_bitmaps)

    @property
    def can_broadcast(self) -> bool:
        """Whether the keys fit in executor memory, either as individual values or as bitmaps."""
        return min(self.count, self.most_bitmaps * _BITMAP_COST) <= MAX_BROADCAST_KEYS

    def reaches(self, key: int | None) -> bool:
        """Return whether ``key`` falls in one of the non-empty ranges."""
        return self.has_null if key is None else key >> self.bits in self._numbers

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Prefilter ``rows`` by key. The result may also include all rows of some other keys.

        A range predicate is pushed down to the Parquet reader, which skips row groups and pages
        outside the spans. If the keys can be broadcast, a semi join filters the remaining rows.
        Neither step shuffles the rows. Key matching is null-safe.
        """
        (key,) = self.keys.columns
        within_spans = rows.filter(self._filter(key))
        if not self.can_broadcast:
            return within_spans
        if self.count > MAX_BROADCAST_KEYS:
            return self.having(within_spans, nulls_match=True)
        null_safe_key = f"ifnull({key}, {NULL_SENTINEL})"
        broadcast_keys = broadcast(self.keys.selectExpr(f"{null_safe_key} AS _wanted"))
        return within_spans.join(
            broadcast_keys, expr(f"{null_safe_key} = _wanted"), "semi"
        )

    def narrow_or(self, rows: DataFrame, condition: str) -> DataFrame:
        """Return the rows that pass ``narrow`` or satisfy ``condition``, using a single scan."""
        (key,) = self.keys.columns
        candidates = rows.filter(f"({condition}) OR {self._filter(key)}")
        if not self.spans or not self.can_broadcast:
            return candidates
        if self.count > MAX_BROADCAST_KEYS:
            flagged = self._join(candidates, "left", nulls_match=True)
            return flagged.filter(f"({condition}) OR _found").drop("_found")
        null_safe_key = f"ifnull({key}, {NULL_SENTINEL})"
        broadcast_keys = broadcast(self.keys.selectExpr(f"{null_safe_key} AS _wanted"))
        # Rows that satisfy the condition join on the minimum key, so they always match.
        join_key = f"IF({condition}, {self.spans[0][0]}L, {null_safe_key})"
        return candidates.join(broadcast_keys, expr(f"{join_key} = _wanted"), "semi")

    def having(self, rows: DataFrame, nulls_match: bool = False) -> DataFrame:
        """Return only the rows with a matching key (semi join). Shuffles unless ``can_broadcast``."""
        return self._join(rows, "semi", nulls_match)

    def lacking(self, rows: DataFrame, nulls_match: bool = False) -> DataFrame:
        """Return the rows without a matching key (anti join)."""
        return self._join(rows, "anti", nulls_match)

    def mark(self, rows: DataFrame, flag_col: str) -> DataFrame:
        """Add a boolean ``flag_col`` indicating whether each row has a matching non-null key."""
        flagged = self._join(rows, "left", nulls_match=False)
        return flagged.selectExpr(
            "* EXCEPT (_found)", f"_found IS NOT NULL AS {flag_col}"
        )

    def _join(self, rows: DataFrame, how: str, nulls_match: bool) -> DataFrame:
        (key,) = self.keys.columns
        if self.count <= MAX_BROADCAST_KEYS or not self.can_broadcast:
            keys = self.keys.distinct().selectExpr("*", "true AS _found")
            if self.can_broadcast and not nulls_match:
                # A single integer join key lets Spark use its most compact hash table.
                broadcast_keys = broadcast(keys.withColumnRenamed(key, "_wanted"))
                return rows.join(broadcast_keys, expr(f"{key} = _wanted"), how).drop(
                    "_wanted"
                )
            keys = broadcast(keys) if self.can_broadcast else keys
            return skew_join(rows, keys, key, how, nulls_match)
        bitmap_id, offset = _bitmap_position_exprs(key)
        is_set = f"{bitmap_id} = _bitmap AND (_words[{bitmap_word_index(offset)}] & {bitmap_bit_mask(offset)}) != 0"
        condition = is_set if nulls_match else f"{is_set} AND {key} IS NOT NULL"
        bitmaps = broadcast(self._bitmaps.selectExpr("*", "true AS _found"))
        return rows.join(bitmaps, expr(condition), how).drop("_bitmap", "_words")

    @cached_property
    def _bitmaps(self) -> DataFrame:
        bitmap_id, offset = _bitmap_position_exprs(*self.keys.columns)
        word_exprs = comma_join(
            f"bit_or(IF({bitmap_word_index(offset)} = {word_index}, {bitmap_bit_mask(offset)}, 0L))"
            for word_index in range((1 << _BITMAP_BITS) // 64)
        )
        by_bitmap = self.keys.groupBy(*to_aliased_columns(_bitmap=bitmap_id))
        return materialize(
            by_bitmap.agg(*to_aliased_columns(_words=f"array({word_exprs})"))
        )

    @cached_property
    def _numbers(self) -> set[int]:
        return {low >> self.bits for low, _ in self.spans}

    def _filter(self, key: str) -> str:
        """Build a range predicate that excludes only the widest gaps, keeping it cheap to evaluate."""
        spans = self.spans
        predicates = [f"{key} IS NULL"] if self.has_null else []
        gaps = {i: spans[i][0] - spans[i - 1][1] for i in range(1, len(spans))}
        boundaries = sorted(
            {0, *nlargest(_SPANS_PER_FILTER - 1, gaps, key=gaps.get), len(spans)}
        )
        predicates += [
            f"{key} BETWEEN {spans[a][0]}L AND {spans[b - 1][1]}L"
            for a, b in pairwise(boundaries)
        ]
        return " OR ".join(predicates) or "false"


def filter_by_key_ranges(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Prefilter a single table with ``KeyRanges.narrow``. Reads ``keys`` twice."""
    return KeyRanges.of(keys).narrow(rows)


def has_integer_keys(keys: DataFrame) -> bool:
    return all(isinstance(field.dataType, IntegralType) for field in keys.schema)


def _bitmap_position_exprs(key: str) -> tuple[str, str]:
    """Return SQL expressions for a key's bitmap ID and bit offset. Null gets its own bitmap."""
    bitmap_id = f"ifnull(shiftright(bigint({key}), {_BITMAP_BITS}), {NULL_SENTINEL})"
    return bitmap_id, f"ifnull(int({key} & {(1 << _BITMAP_BITS) - 1}), 0)"


def _count_bitmaps_between(low: int | None, high: int | None) -> int:
    return 1 if low is None else (high >> _BITMAP_BITS) - (low >> _BITMAP_BITS) + 1

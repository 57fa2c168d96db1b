"""Lag, lead, running totals and medians over groups of any size.

A window function processes each group in a single task. These operators can split a group into
blocks processed in parallel, combining only one or two rows per block to propagate results.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame

from starmill.functions.columns import comma_join, to_aliased_columns
from starmill.operators.joins import skew_join
from starmill.session import materialize

RANGE_BLOCK = "_range"


@dataclass(frozen=True)
class Ordering:
    """A window specification partitioned by ``keys``. Empty ``keys`` means one global group.

    ``order_by`` is a SQL sort specification with no ties within a group. ``block`` is a non-null
    expression that is non-decreasing in that order, such as the date of a timestamp. Omit it only
    if the groups are known to be small.
    """

    keys: Sequence[str]
    order_by: str
    block: str | None = None

    def with_previous(self, rows: DataFrame, **values: str) -> DataFrame:
        """Add the ``lag`` of each expression, which is null for the first row of a group."""
        return self._with_neighbour(rows, "lag", values)

    def with_next(self, rows: DataFrame, **values: str) -> DataFrame:
        """Add the ``lead`` of each expression, which is null for the last row of a group."""
        return self._with_neighbour(rows, "lead", values)

    def with_running_sums(self, rows: DataFrame, **amounts: str) -> DataFrame:
        """Add each amount's cumulative sum as ``<name>`` and its group total as ``<name>_total``."""
        if self.block is None:
            for name, amount in amounts.items():
                rows = rows.selectExpr(
                    "*",
                    f"sum({amount}) OVER ({self._window()}) AS {name}",
                    f"sum({amount}) OVER ({self._partition()}) AS {name}_total",
                )
            return rows
        block_exprs, row_exprs = {}, []
        for name, amount in amounts.items():
            block_sum = f"sum({amount})"
            partition_clause = self._partition()
            running_block_sum = (
                f"sum({block_sum}) OVER ({partition_clause} ORDER BY _block)"
            )
            block_exprs[f"_carry_{name}"] = f"{running_block_sum} - {block_sum}"
            block_exprs[f"{name}_total"] = f"sum({block_sum}) OVER ({partition_clause})"
            local_running_sum = f"sum({amount}) OVER ({self._window('_block')})"
            row_exprs += [
                f"_carry_{name} + {local_running_sum} AS {name}",
                f"{name}_total",
            ]
        with_block = rows.selectExpr("*", f"{self.block} AS _block")
        block_offsets = with_block.groupBy(*self.keys, "_block").agg(
            *to_aliased_columns(**block_exprs)
        )
        joined = skew_join(
            with_block, block_offsets, [*self.keys, "_block"], nulls_match=True
        )
        return joined.selectExpr(*rows.columns, *row_exprs)

    def _with_neighbour(
        self, rows: DataFrame, window_fn: str, values: dict[str, str]
    ) -> DataFrame:
        if self.block is None:
            return rows.selectExpr(
                "*",
                *(
                    f"{window_fn}({v}) OVER ({self._window()}) AS {name}"
                    for name, v in values.items()
                ),
            )
        block_window = self._window(self.block)
        rows = rows.selectExpr(
            "*",
            f"{window_fn}(true) OVER ({block_window}) IS NULL AS _crosses",
            f"(lag(true) OVER ({block_window}) AND lead(true) OVER ({block_window})) AS _inside",
            *(
                f"{window_fn}({v}) OVER ({block_window}) AS _near_{name}"
                for name, v in values.items()
            ),
        )
        # Only each block's first and last rows are combined; the rest stay partitioned by block.
        boundary_window = self._window(f"CASE WHEN _inside THEN {self.block} END")
        return rows.selectExpr(
            f"* EXCEPT (_crosses, _inside, {comma_join(f'_near_{name}' for name in values)})",
            *(
                f"IF(_crosses, {window_fn}({v}) OVER ({boundary_window}), _near_{name}) AS {name}"
                for name, v in values.items()
            ),
        )

    def _partition(self, *extra_keys: str) -> str:
        keys = [*self.keys, *extra_keys]
        return f"PARTITION BY {comma_join(keys)}" if keys else ""

    def _window(self, *extra_keys: str) -> str:
        return f"{self._partition(*extra_keys)} ORDER BY {self.order_by}"


def with_range_blocks(rows: DataFrame, *order_by: Column | str) -> DataFrame:
    """Range-partition the rows evenly by ``order_by`` and add the partition ID as ``RANGE_BLOCK``.

    The result is materialized because the boundaries are sampled and could change on recomputation.
    """
    partitioned = rows.repartitionByRange(*order_by)
    return materialize(
        partitioned.selectExpr("*", f"spark_partition_id() AS {RANGE_BLOCK}")
    )


def exact_median(
    rows: DataFrame, keys: Sequence[str], column: str, alias: str
) -> DataFrame:
    """Return the exact median of ``column`` per group as ``alias``, ignoring nulls.

    Unlike the built-in ``median``, this does not collect a group's distinct values in one task.
    """
    counts = (
        rows.filter(f"{column} IS NOT NULL")
        .groupBy(*keys, column)
        .agg(*to_aliased_columns(_n="count(*)"))
    )
    ranked = Ordering(keys, column, RANGE_BLOCK).with_running_sums(
        with_range_blocks(counts, *keys, column), _rank="_n"
    )
    is_middle_value = "2 * _rank >= _rank_total AND 2 * (_rank - _n) <= _rank_total"
    return (
        ranked.filter(is_middle_value)
        .groupBy(*keys)
        .agg(*to_aliased_columns(**{alias: f"avg({column})"}))
    )


def explode_trailing_windows(
    daily: DataFrame, date_col: str, window_days: int
) -> DataFrame:
    """Repeat each daily aggregate for every date whose trailing ``window_days`` days include it.

    ``days_ago`` is the row's age on that date. Grouping the result by ``date_col`` gives rolling
    totals without an unpartitioned window, which would run in a single task.
    """
    exploded = daily.selectExpr(
        "*", f"explode(sequence(0, {window_days - 1})) AS days_ago"
    )
    return exploded.selectExpr(
        f"date_add({date_col}, days_ago) AS {date_col}", f"* EXCEPT ({date_col})"
    )

"""Maintain the sales fact table and daily totals from streams of order and item versions."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.datasets import ORDER_ITEMS, ORDERS, Dataset
from starmill.functions.columns import to_aliased_columns
from starmill.functions.money import total
from starmill.models.incremental import LINE_KEY, get_affected_items
from starmill.models.marts import FACT_COLUMNS, build_current_sales_lines
from starmill.operators.key_ranges import KeyRanges, filter_by_key_ranges
from starmill.operators.merge import merge
from starmill.operators.sets import union_all
from starmill.session import Scratch
from starmill.streaming.job import HistoryJob


class SalesFactJob(HistoryJob):
    """Keeps ``result`` equal to a full rebuild of the sales fact from all versions seen so far.

    An item waits indefinitely for its order. Its sales line is deleted if the item is reassigned
    to an unknown order.
    """

    datasets = (ORDERS, ORDER_ITEMS)

    def update(self, arrived: dict[Dataset, DataFrame], batch_id: int) -> None:
        affected_items = get_affected_items(
            self.history(ORDER_ITEMS), arrived[ORDER_ITEMS], arrived[ORDERS]
        )
        with Scratch(self.spark) as scratch:
            items = scratch.store(affected_items)
            order_versions = filter_by_key_ranges(
                self.history(ORDERS), items.select(ORDERS.key)
            )
            lines = build_current_sales_lines(items, order_versions).selectExpr(
                *FACT_COLUMNS
            )
            self.exchange_lines(items.select(LINE_KEY), scratch.store(lines), batch_id)

    def exchange_lines(self, keys: DataFrame, lines: DataFrame, batch_id: int) -> None:
        """Upsert ``lines`` and delete the rows for any ``keys`` that no longer have a sales line."""
        merge(self.result, lines, LINE_KEY, also_remove=keys, nulls_match=True)


class DailyRevenueJob(SalesFactJob):
    """Maintains totals per order date and status by retracting old lines and adding new ones.

    Applying these deltas is not idempotent, so the totals are committed together with the batch
    ID, and before the fact table is updated. A retried batch either finds its ID and skips the
    totals, or finds the old lines still in place.
    """

    def exchange_lines(self, keys: DataFrame, lines: DataFrame, batch_id: int) -> None:
        fact_table = self.table("fact_sales")
        if self.result.notes().get("batch", -1) < batch_id:
            contributions = [_to_signed_deltas(lines, sign=1)]
            if fact_table.exists():
                key_ranges = KeyRanges.of(keys)
                retracted_lines = key_ranges.having(
                    key_ranges.narrow(fact_table.read()), nulls_match=True
                )
                contributions += [
                    _to_signed_deltas(retracted_lines, sign=-1),
                    self.result.read(),
                ]
            aggregations = to_aliased_columns(
                line_count="sum(line_count)",
                units="ifnull(sum(units), 0)",
                revenue=total("revenue"),
            )
            totals = (
                union_all(contributions)
                .groupBy("order_date", "status")
                .agg(*aggregations)
            )
            self.result.replace(
                totals.filter("line_count > 0"), notes={"batch": batch_id}
            )
        merge(fact_table, lines, LINE_KEY, also_remove=keys, nulls_match=True)


def _to_signed_deltas(lines: DataFrame, sign: int) -> DataFrame:
    return lines.selectExpr(
        "order_date",
        "status",
        f"{sign} AS line_count",
        f"{sign} * quantity AS units",
        f"{sign} * sales_amount AS revenue",
    )

"""All models as lazy DataFrames over one snapshot of the raw history."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime
from functools import cache, cached_property

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import (
    CUSTOMERS,
    INGESTED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from starmill.functions.columns import literal
from starmill.models import marts, views
from starmill.operators.key_ranges import filter_by_key_ranges
from starmill.operators.versions import get_latest_values
from starmill.session import Store, unstored
from starmill.sources.extract import read_history


class Star:
    """Derives models on demand, so a query reads only the raw tables that it needs."""

    def __init__(self, history: Callable[[Dataset], DataFrame]):
        self.history = cache(history)

    @classmethod
    def of_extract(cls, spark: SparkSession, extract: str) -> Star:
        return cls(lambda dataset: read_history(spark, extract, dataset))

    def before(self, cutoff: datetime) -> Star:
        """Return the models built from rows loaded strictly before ``cutoff``."""
        return self._from_rows(f"{INGESTED_AT} < {literal(cutoff)}")

    def since(self, cutoff: datetime) -> Star:
        """Return the models built from rows loaded at or after ``cutoff``."""
        return self._from_rows(f"{INGESTED_AT} >= {literal(cutoff)}")

    def focused_on(
        self, dataset: Dataset, condition: str, store: Store = unstored
    ) -> Star:
        """Prune the models to the ``dataset`` keys that ever matched a selective ``condition``.

        An attribute predicate cannot be pushed below deduplication. However, a key's latest version
        can only match if at least one of its versions does, so all other keys are pruned before the
        shuffle. Applying the condition to the pruned or the full models gives the same result.
        If ``store`` materializes the keys and their versions, the history is scanned once for each.
        """
        history = self.history(dataset)
        candidates = views.build_staging_view(history, dataset).filter(condition)
        pruned = {
            dataset: store(
                filter_by_key_ranges(history, store(candidates.select(dataset.key)))
            )
        }
        if dataset == ORDER_ITEMS:
            order_ids = candidates.select(ORDERS.key)
            pruned[ORDERS] = filter_by_key_ranges(self.history(ORDERS), order_ids)
        return Star(lambda ds: pruned[ds] if ds in pruned else self.history(ds))

    def _from_rows(self, condition: str) -> Star:
        return Star(lambda dataset: self.history(dataset).filter(condition))

    def current(self, dataset: Dataset) -> DataFrame:
        return get_latest_values(self.history(dataset), dataset)

    @cached_property
    def orders(self) -> DataFrame:
        return self.current(ORDERS)

    @cached_property
    def items(self) -> DataFrame:
        return self.current(ORDER_ITEMS)

    @cached_property
    def lines(self) -> DataFrame:
        return marts.build_current_sales_lines(
            self.items, self.history(ORDERS), self.history(ORDER_ITEMS)
        )

    @cached_property
    def purchases(self) -> DataFrame:
        return marts.purchases(self.items, self.orders)

    @cached_property
    def dim_customers(self) -> DataFrame:
        return self.current(CUSTOMERS).selectExpr(*CUSTOMERS.columns)

    @cached_property
    def dim_products(self) -> DataFrame:
        return self.current(PRODUCTS).selectExpr(*PRODUCTS.columns)

    @cached_property
    def dim_date(self) -> DataFrame:
        return marts.build_date_dimension(self.orders)

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.lines.selectExpr(*marts.FACT_COLUMNS)

    @cached_property
    def fact_sales_incremental(self) -> DataFrame:
        """The rows written by the initial load of the incremental fact table."""
        return self.lines.selectExpr(*marts.INCREMENTAL_COLUMNS)

"""Helpers for ordering each key's versions by load time, with one version per load."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from starmill.datasets import INGESTED_AT, ORDERS, Dataset
from starmill.functions.columns import comma_join
from starmill.functions.dates import to_date
from starmill.operators.key_blocks import BLOCK, apply_per_key
from starmill.operators.ordering import Ordering
from starmill.operators.versions import (
    get_max_row_per_key,
    get_latest_values,
    version_order,
)

# Maximum number of loads per key to sort in a single task.
MAX_UNSPLIT_LOADS = 100_000


def get_cleaned_versions(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the cleaned state of each non-null key after each load that included it."""
    return get_latest_values(
        history.filter(f"{dataset.key} IS NOT NULL"), dataset, per=INGESTED_AT
    )


def get_day_partitioned_ordering(dataset: Dataset) -> Ordering:
    """Return the per-key load ordering, partitioned by day to handle histories of any length."""
    return Ordering([dataset.key], INGESTED_AT, block=to_date(INGESTED_AT))


def load_order(history: DataFrame, dataset: Dataset) -> Ordering:
    """Return the per-key load ordering, partitioned by day only if a key may have too many loads.

    The table's load count is an upper bound on the states per key. Estimating it takes one pass
    over a single column, and usually avoids the extra shuffles of partitioning by day.
    """
    load_count = history.selectExpr(f"approx_count_distinct({INGESTED_AT})").first()[0]
    if load_count > MAX_UNSPLIT_LOADS:
        return get_day_partitioned_ordering(dataset)
    return Ordering([dataset.key], INGESTED_AT)


def with_previous_load(
    history: DataFrame, dataset: Dataset, **values: str
) -> DataFrame:
    """Keep the top-ranked raw row per non-null key and load, adding the previous load's ``values``.

    Key blocks are bounded in size, so they need no further partitioning and only one shuffle.
    """

    def add_previous_values(versions: DataFrame, keys: list[str]) -> DataFrame:
        ordering = (
            Ordering(keys, INGESTED_AT)
            if BLOCK in keys
            else load_order(versions, dataset)
        )
        latest_per_load = get_max_row_per_key(
            versions, [*keys, INGESTED_AT], version_order(dataset)
        )
        return ordering.with_previous(latest_per_load, **values)

    return apply_per_key(
        history.filter(f"{dataset.key} IS NOT NULL"), dataset.key, add_previous_values
    )


def drop_consecutive_duplicates(
    rows: DataFrame, ordering: Ordering, columns: Sequence[str]
) -> DataFrame:
    """Drop rows whose ``columns`` all match the previous row, using null-safe equality."""
    values = f"struct({comma_join(columns)})"
    lagged = ordering.with_previous(rows, _before=values)
    return lagged.filter(f"_before IS DISTINCT FROM {values}").drop("_before")


def build_status_intervals(order_history: DataFrame, ordering: Ordering) -> DataFrame:
    """Return ``order_id, status, since, until, next_status`` per interval of one cleaned status.

    ``until`` is null for an order's current interval.
    """
    interval_starts = drop_consecutive_duplicates(
        get_cleaned_versions(order_history, ORDERS), ordering, ["status"]
    )
    return ordering.with_next(
        interval_starts, until=INGESTED_AT, next_status="status"
    ).selectExpr(
        "order_id", "status", f"{INGESTED_AT} AS since", "until", "next_status"
    )

"""Incremental upserts into the sales fact table.

The watermark is the target's maximum load time, so the table is the only state and an interrupted
merge is safe to retry. Merges never delete: if an item is reassigned to an unknown order, its
sales line remains until a full refresh.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, Observation

from starmill.datasets import INGESTED_AT, ORDER_ITEMS, ORDERS, SOURCE_FILE
from starmill.functions.bits import count_distinct_in_word, bitmap_word_index
from starmill.functions.columns import literal, to_aliased_columns
from starmill.functions.money import total
from starmill.models.marts import (
    COMPLETED,
    FACT_COLUMNS,
    INCREMENTAL_COLUMNS,
    build_current_sales_lines,
)
from starmill.models.star import Star
from starmill.operators.key_ranges import KeyRanges, filter_by_key_ranges
from starmill.operators.merge import merge, rebuild
from starmill.operators.sets import count_copies_per_side
from starmill.operators.versions import get_latest_values, newest_load
from starmill.session import Scratch, Store, materialize, run_in_parallel, unstored
from starmill.sources.table import Table
from starmill.sources.watermarks import build_watermark_metadata, watermark_of

LINE_KEY = ORDER_ITEMS.key


def filter_after_watermark(df: DataFrame, watermark: datetime | None) -> DataFrame:
    return df.filter(_watermark_predicate(INGESTED_AT, watermark))


def get_affected_versions(history: DataFrame, affected_keys: DataFrame) -> DataFrame:
    """Return all versions of the items in ``affected_keys``, possibly along with other items.

    An item is affected if it or its order has a new version.
    """
    return filter_by_key_ranges(history, affected_keys.select(LINE_KEY))


def get_affected_items(
    history: DataFrame, new_items: DataFrame, new_orders: DataFrame
) -> DataFrame:
    """Return the latest values for each item selected by ``get_affected_versions``."""
    new_order_items = filter_by_key_ranges(history, new_orders.select(ORDERS.key))
    affected_keys = new_items.select(LINE_KEY).union(new_order_items.select(LINE_KEY))
    return get_latest_values(get_affected_versions(history, affected_keys), ORDER_ITEMS)


def get_changed_lines(
    star: Star, watermark: datetime | None, store: Store = unstored
) -> DataFrame:
    """Return the sales lines whose item or order was loaded strictly after ``watermark``.

    The predicate references both sides of the join, so the optimizer cannot push it down. Instead,
    the affected keys are found first from files loaded after the watermark, and all other scans
    are restricted to those key ranges.

    The keys and their versions are read several times. Pass a ``store`` to materialize them so
    each history is scanned only twice: once for the keys and once for the versions.
    """
    if watermark is None:
        return star.lines
    items = star.history(ORDER_ITEMS)
    orders = star.history(ORDERS)
    new_order_ranges = KeyRanges.of(
        store(filter_after_watermark(orders, watermark).select(ORDERS.key))
    )
    affected_items = new_order_ranges.narrow_or(
        items, _watermark_predicate(INGESTED_AT, watermark)
    )
    affected_keys = store(affected_items.select(LINE_KEY, ORDERS.key))
    item_versions, order_versions = run_in_parallel(
        items.sparkSession,
        lambda: store(get_affected_versions(items, affected_keys).drop(SOURCE_FILE)),
        lambda: store(
            filter_by_key_ranges(orders, affected_keys.select(ORDERS.key)).drop(
                SOURCE_FILE
            )
        ),
    )
    current_items = get_latest_values(item_versions, ORDER_ITEMS)
    return filter_after_watermark(
        build_current_sales_lines(current_items, order_versions, item_versions),
        watermark,
    )


def observe_max_load_time(
    lines: DataFrame,
) -> tuple[DataFrame, Callable[[], datetime | None]]:
    """Return the observed lines and a callable that gets their maximum load time after the write."""
    observation = Observation()
    return (
        lines.observe(observation, *to_aliased_columns(newest=f"max({INGESTED_AT})")),
        lambda: observation.get["newest"],
    )


def merge_lines(
    target: Table,
    lines: DataFrame,
    max_load_time: datetime | None,
    full_refresh: bool = False,
    before_commit: Callable[[], None] | None = None,
    store: Store = unstored,
) -> None:
    """Upsert the materialized ``lines`` that were loaded after the target's watermark.

    ``max_load_time`` is the latest load time in ``lines``. A ``full_refresh`` overwrites the target
    with all of ``lines``, which removes stale rows. A merge reads the changed lines several times,
    so pass a ``store`` if they are a small fraction of the input.
    """
    if full_refresh:
        rebuild(target, lines, LINE_KEY, build_watermark_metadata(max_load_time))
        return
    watermark = watermark_of(target)
    if watermark is None or (max_load_time and max_load_time > watermark):
        changed_lines = filter_after_watermark(lines, watermark)
        metadata = build_watermark_metadata(max_load_time)
        changed_lines = store(changed_lines) if watermark else changed_lines
        merge(
            target, changed_lines, LINE_KEY, notes=metadata, before_commit=before_commit
        )


def merge_changes(
    target: Table,
    star: Star,
    full_refresh: bool = False,
    before_commit: Callable[[], None] | None = None,
) -> None:
    """Merge new changes from the history into the target, creating it on the first run."""
    watermark = None if full_refresh else watermark_of(target)
    with Scratch(target.spark) as scratch:
        with Scratch(target.spark) as version_scratch:
            changed_lines = get_changed_lines(star, watermark, version_scratch.store)
            lines, get_max_load_time = observe_max_load_time(
                changed_lines.selectExpr(*INCREMENTAL_COLUMNS)
            )
            staged_lines = scratch.store(lines)
        merge_lines(
            target, staged_lines, get_max_load_time(), full_refresh, before_commit
        )


def preview_changes(target: DataFrame, star: Star) -> DataFrame:
    """Dry-run the next merge, returning each changed line with its changed side and merge action."""
    watermark = newest_load([target])
    item_changed = _watermark_predicate("item_loaded_at", watermark)
    order_changed = _watermark_predicate("order_loaded_at", watermark)
    with Scratch(target.sparkSession) as version_scratch:
        lines = materialize(get_changed_lines(star, watermark, version_scratch.store))
    existing_keys = KeyRanges.of(
        filter_by_key_ranges(target, lines.select(LINE_KEY)).select(LINE_KEY)
    )
    return existing_keys.mark(lines, "_known").selectExpr(
        *INCREMENTAL_COLUMNS,
        f"CAST({literal(watermark) if watermark else 'NULL'} AS TIMESTAMP_NTZ) AS watermark",
        f"IF({item_changed}, IF({order_changed}, 'both', 'item'), 'order') AS changed_side",
        "IF(_known, 'update', 'insert') AS merge_action",
    )


def detect_drift(incremental_df: DataFrame, full_df: DataFrame) -> DataFrame:
    """Return the symmetric difference of the two fact tables, preserving duplicates.

    ``found_in`` names the table that holds each extra row. The keys of both inputs are read
    eagerly, so pass materialized DataFrames.
    """
    return (
        count_copies_per_side(
            incremental_df.select(*FACT_COLUMNS),
            full_df.select(*FACT_COLUMNS),
            LINE_KEY,
        )
        .selectExpr("*", "left_copies - right_copies AS surplus")
        .filter("surplus != 0")
        .selectExpr("*", "explode(sequence(1, abs(surplus)))")
        .selectExpr("IF(surplus > 0, 'incremental', 'full') AS found_in", *FACT_COLUMNS)
    )


def summarize(target: DataFrame) -> DataFrame:
    """Return the row count, distinct item count, completed revenue and watermark as one row."""
    partial_aggs = to_aliased_columns(
        lines="count(*)",
        items=count_distinct_in_word(LINE_KEY),
        completed=total(where=COMPLETED),
        newest=f"max({INGESTED_AT})",
    )
    final_aggs = to_aliased_columns(
        row_count="ifnull(sum(lines), 0)",
        item_count="ifnull(sum(items), 0)",
        completed_total=total("completed"),
        watermark="max(newest)",
    )
    return (
        target.groupBy(*to_aliased_columns(word=bitmap_word_index(LINE_KEY)))
        .agg(*partial_aggs)
        .agg(*final_aggs)
    )


def _watermark_predicate(column: str, watermark: datetime | None) -> str:
    return f"{column} > {literal(watermark)}" if watermark else "true"

"""Predefined queries for individual models and for incremental maintenance."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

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
from starmill.models import incremental, views
from starmill.models.star import Star
from starmill.operators.key_ranges import filter_by_key_ranges
from starmill.operators.merge import merge, rebuild
from starmill.operators.sets import union_all
from starmill.reports import Interrupted
from starmill.session import materialize, run_in_parallel
from starmill.sources.extract import read_history
from starmill.sources.table import Table
from starmill.sources.warehouse import materialize_as_table, create_scratch_table

MID_YEAR = datetime(2025, 7, 1)
LAST_QUARTER = datetime(2025, 10, 1)
QUARTER_STARTS = (datetime(2025, 1, 1), datetime(2025, 4, 1), MID_YEAR, LAST_QUARTER)


def stg_customers(spark: SparkSession, extract: str) -> DataFrame:
    """Return all customer versions with trimmed names and country and a lower-cased email."""
    return views.build_staging_view(read_history(spark, extract, CUSTOMERS), CUSTOMERS)


def stg_products(spark: SparkSession, extract: str) -> DataFrame:
    """Return all product versions with a trimmed name and category."""
    return views.build_staging_view(read_history(spark, extract, PRODUCTS), PRODUCTS)


def stg_orders(spark: SparkSession, extract: str) -> DataFrame:
    """Return all order versions with a trimmed, lower-cased status."""
    return views.build_staging_view(read_history(spark, extract, ORDERS), ORDERS)


def stg_order_items(spark: SparkSession, extract: str) -> DataFrame:
    """Return all order item versions; items have no text columns to clean."""
    return views.build_staging_view(
        read_history(spark, extract, ORDER_ITEMS), ORDER_ITEMS
    )


def int_customers_deduped(spark: SparkSession, extract: str) -> DataFrame:
    """Return the latest version of each customer, cleaned, with lineage columns."""
    return views.build_deduped_view(read_history(spark, extract, CUSTOMERS), CUSTOMERS)


def int_products_deduped(spark: SparkSession, extract: str) -> DataFrame:
    """Return the latest version of each product, cleaned, with lineage columns."""
    return views.build_deduped_view(read_history(spark, extract, PRODUCTS), PRODUCTS)


def int_orders_deduped(spark: SparkSession, extract: str) -> DataFrame:
    """Return the latest version of each order, cleaned, with lineage columns."""
    return views.build_deduped_view(read_history(spark, extract, ORDERS), ORDERS)


def int_order_items_deduped(spark: SparkSession, extract: str) -> DataFrame:
    """Return the latest version of each order item, with lineage columns."""
    return views.build_deduped_view(
        read_history(spark, extract, ORDER_ITEMS), ORDER_ITEMS
    )


def dim_customers(spark: SparkSession, extract: str) -> DataFrame:
    """Build the customer dimension: current attributes of all customers, with or without orders."""
    return _build_dimension(spark, extract, CUSTOMERS)


def dim_products(spark: SparkSession, extract: str) -> DataFrame:
    """Build the product dimension: the current name, category and list price of every product."""
    return _build_dimension(spark, extract, PRODUCTS)


def dim_date(spark: SparkSession, extract: str) -> DataFrame:
    """Build the date dimension from the dates of current orders."""
    return materialize_as_table("dim_date", Star.of_extract(spark, extract).dim_date)


def fact_sales(spark: SparkSession, extract: str) -> DataFrame:
    """Build the sales fact table: current order lines with their order attributes and amounts."""
    return materialize_as_table(
        "fact_sales", Star.of_extract(spark, extract).fact_sales
    )


def fact_sales_incremental(
    spark: SparkSession,
    extract: str,
    earlier_builds: Sequence[datetime] = QUARTER_STARTS,
) -> DataFrame:
    """Build the fact table by merging as of each of ``earlier_builds``, then as of now."""
    star = Star.of_extract(spark, extract)
    target = create_scratch_table(spark, "fact_sales_incremental")
    for snapshot in (*map(star.before, earlier_builds), star):
        incremental.merge_changes(target, snapshot)
    return target.read()


def fact_drift(spark: SparkSession, extract: str) -> DataFrame:
    """Diff the incremental fact table against a rebuild. Any row means a full refresh is needed."""
    rebuilt = materialize(Star.of_extract(spark, extract).fact_sales)
    return incremental.detect_drift(fact_sales_incremental(spark, extract), rebuilt)


def high_watermark_filter(
    spark: SparkSession, extract: str, last_build: datetime = LAST_QUARTER
) -> DataFrame:
    """Return the lines that the next merge after ``last_build`` would apply, with the reason."""
    star = Star.of_extract(spark, extract)
    target = materialize(
        star.before(last_build).lines.select(incremental.LINE_KEY, INGESTED_AT)
    )
    return incremental.preview_changes(target, star)


def fact_merge_restart(
    spark: SparkSession, extract: str, first_build: datetime = MID_YEAR
) -> DataFrame:
    """Simulate a merge failure between write and commit, then restart, rerun and fully refresh.

    Returns the row count, completed revenue and watermark visible to readers after each phase.
    """
    star = Star.of_extract(spark, extract)
    location = create_scratch_table(spark, "fact_sales_incremental").location

    def inject_failure() -> None:
        raise Interrupted

    phases = {
        "initial": lambda target: incremental.merge_changes(
            target, star.before(first_build)
        ),
        "stopped": lambda target: incremental.merge_changes(
            target, star, before_commit=inject_failure
        ),
        "restarted": lambda target: incremental.merge_changes(target, star),
        "repeated": lambda target: incremental.merge_changes(target, star),
        "full_refresh": lambda target: incremental.merge_changes(
            target, star, full_refresh=True
        ),
    }
    summaries = []
    for phase, run in phases.items():
        with suppress(Interrupted):
            run(Table(spark, location))
        summary = incremental.summarize(Table(spark, location).read())
        summaries.append(summary.selectExpr(f"{literal(phase)} AS phase", "*"))
    return union_all(summaries)


def merge_upsert(
    spark: SparkSession, extract: str, batch_start: datetime = MID_YEAR
) -> DataFrame:
    """Upsert the customers loaded since ``batch_start`` into the dimension built before it."""
    star = Star.of_extract(spark, extract)
    existing = star.before(batch_start).dim_customers.selectExpr(
        "*", "'kept' AS merge_action"
    )
    target = create_scratch_table(spark, "dim_customers")
    _, batch = run_in_parallel(
        spark,
        lambda: rebuild(target, materialize(existing), CUSTOMERS.key),
        lambda: materialize(star.since(batch_start).dim_customers),
    )
    matches = filter_by_key_ranges(target.read(), batch.select(CUSTOMERS.key))
    flagged = batch.join(
        matches.selectExpr(CUSTOMERS.key, "true AS _known"), CUSTOMERS.key, "left"
    )
    action = "IF(_known, 'updated', 'inserted') AS merge_action"
    merge(
        target,
        materialize(flagged.selectExpr(*CUSTOMERS.columns, action)),
        CUSTOMERS.key,
    )
    return target.read()


def _build_dimension(spark: SparkSession, extract: str, dataset: Dataset) -> DataFrame:
    current = views.build_deduped_view(read_history(spark, extract, dataset), dataset)
    current.createOrReplaceTempView(f"int_{dataset.name}_deduped")
    return materialize_as_table(
        f"dim_{dataset.name}", current.selectExpr(*dataset.columns)
    )

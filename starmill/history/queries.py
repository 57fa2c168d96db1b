"""Predefined queries over an extract's versioned raw history."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import (
    CUSTOMERS,
    DATASETS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Dataset,
)
from starmill.history import as_of, changes, maintenance, snapshots
from starmill.models.marts import with_country
from starmill.models.star import Star
from starmill.operators.sets import union_all
from starmill.session import parallel_map, materialize
from starmill.sources.extract import read_histories, read_history
from starmill.sources.warehouse import Warehouse, materialize_as_table

MID_YEAR = datetime(2025, 7, 1)


def customer_history_scd2(spark: SparkSession, extract: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with one row per validity period."""
    periods = changes.build_scd2(read_history(spark, extract, CUSTOMERS), CUSTOMERS)
    return materialize_as_table("dim_customer_history", periods)


def attribute_change_feed(spark: SparkSession, extract: str) -> DataFrame:
    """Return attribute changes in all datasets, with old and new values, timestamp and run ID."""
    return _union_dataset_reports(spark, extract, changes.attribute_changes)


def run_change_summary(spark: SparkSession, extract: str) -> DataFrame:
    """Count new keys, real changes and redundant versions per run and dataset."""
    return _union_dataset_reports(spark, extract, changes.run_effects)


def order_status_transitions(spark: SparkSession, extract: str) -> DataFrame:
    """Summarize order status transitions and the time spent in each status."""
    return changes.compute_status_transitions(read_history(spark, extract, ORDERS))


def order_lifecycle(spark: SparkSession, extract: str) -> DataFrame:
    """Build a fact table of order milestones: first load, first closure and reopening count."""
    lifecycles = snapshots.order_lifecycle(read_history(spark, extract, ORDERS))
    return materialize_as_table("fact_order_lifecycle", lifecycles)


def daily_order_backlog(spark: SparkSession, extract: str) -> DataFrame:
    """Count the orders entering, leaving and remaining in each status per day."""
    return snapshots.compute_daily_backlog(read_history(spark, extract, ORDERS))


def version_conflicts(spark: SparkSession, extract: str) -> DataFrame:
    """Find keys with conflicting versions at the same load timestamp."""
    return changes.find_version_conflicts(read_histories(spark, extract))


def history_compaction(spark: SparkSession, extract: str) -> DataFrame:
    """Compact the order item history in a trial clone and return the result."""
    table = Warehouse.trial(spark, extract).raw(ORDER_ITEMS)
    maintenance.compact_history(table, ORDER_ITEMS)
    return table.read()


def rollback_runs(spark: SparkSession, extract: str) -> DataFrame:
    """Roll back all failed runs in a trial clone and return the reverted or removed keys."""
    warehouse = Warehouse.trial(spark, extract)
    return maintenance.roll_back(
        warehouse, maintenance.find_failed_runs(warehouse.log.read())
    )


def fact_sales_as_of(
    spark: SparkSession, extract: str, cutoff: datetime = MID_YEAR
) -> DataFrame:
    """Return the sales fact table with customer and product attributes as of ``cutoff``."""
    return as_of.get_sales_as_of(Star.of_extract(spark, extract), cutoff)


def revenue_restatement(spark: SparkSession, extract: str) -> DataFrame:
    """Return the change in each month's revenue since month-end close."""
    star = Star.of_extract(spark, extract)
    return as_of.revenue_restatement(star.history(ORDERS), star.history(ORDER_ITEMS))


def sales_at_list_price(spark: SparkSession, extract: str) -> DataFrame:
    """Return each sales line with the list price effective on its order date, and its discount."""
    star = Star.of_extract(spark, extract)
    return as_of.with_list_prices(star.fact_sales, star.history(PRODUCTS))


def purchases_at_customer_country(spark: SparkSession, extract: str) -> DataFrame:
    """Return completed orders with the customer's country as of the order date and today."""
    star = Star.of_extract(spark, extract)
    purchases = as_of.with_country_at_purchase(
        materialize(star.purchases), star.history(CUSTOMERS)
    )
    return with_country(purchases, star.dim_customers).withColumnRenamed(
        "country", "country_now"
    )


def _union_dataset_reports(
    spark: SparkSession,
    extract: str,
    build_report: Callable[[DataFrame, Dataset], DataFrame],
) -> DataFrame:
    histories = read_histories(spark, extract)
    return union_all(
        parallel_map(spark, lambda ds: build_report(histories[ds], ds), DATASETS)
    )

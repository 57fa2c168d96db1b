"""Predefined queries that replay an extract through a streaming job, restarting it along the way.

Each query returns the job's final result table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import DATASETS, RUN_ID, Dataset
from starmill.functions.columns import literal, to_aliased_columns
from starmill.operators.sets import union_all
from starmill.session import create_scratch_folder
from starmill.sources.archive import restore_extract, with_drop_numbers
from starmill.sources.extract import read_history
from starmill.sources.warehouse import Warehouse
from starmill.streaming.aggregates import CurrentOrders, QualityWindows
from starmill.streaming.alerts import ItemsAwaitingOrder, OverduePendingOrders
from starmill.streaming.drops import DropIngestion, mark_ready, read_ready_drops
from starmill.streaming.job import StreamJob
from starmill.streaming.replay import replay
from starmill.streaming.sales import DailyRevenueJob, SalesFactJob


def stream_current_orders(spark: SparkSession, extract: str) -> DataFrame:
    """Return the current orders, maintained from versions that arrive out of order."""
    return _replay_job(spark, extract, CurrentOrders)


def stream_quality_windows(spark: SparkSession, extract: str) -> DataFrame:
    """Return rule violations in incoming order items, per hourly window of load time."""
    return _replay_job(spark, extract, QualityWindows)


def stream_fact_sales(spark: SparkSession, extract: str) -> DataFrame:
    """Return the sales fact table, maintained from the order and item version streams."""
    return _replay_job(spark, extract, SalesFactJob)


def stream_daily_revenue(spark: SparkSession, extract: str) -> DataFrame:
    """Return daily totals per status, retracting amounts when orders or items are corrected."""
    return _replay_job(spark, extract, DailyRevenueJob)


def stream_items_awaiting_order(spark: SparkSession, extract: str) -> DataFrame:
    """Return an alert for each item whose order did not arrive within a day."""
    return _replay_job(spark, extract, ItemsAwaitingOrder)


def stream_overdue_pending_orders(spark: SparkSession, extract: str) -> DataFrame:
    """Return the orders that stayed pending for more than a week, with their outcomes."""
    return _replay_job(spark, extract, OverduePendingOrders)


def stream_ingest_drops(spark: SparkSession, extract: str) -> DataFrame:
    """Ingest drops as they are marked ready, restarting halfway; return keys with new versions."""
    warehouse = Warehouse.trial(spark, extract)
    landing_area = create_scratch_folder(spark, "landing")
    drops = restore_extract(spark, extract, landing_area)
    midpoint = len(drops) // 2
    for ready_drops in (drops[:midpoint], drops[midpoint:]):
        for folder in ready_drops:
            mark_ready(spark, folder)
        job = DropIngestion(warehouse)
        job.start(read_ready_drops(spark, landing_area)).awaitTermination()
    runs = with_drop_numbers(job.result.read()).selectExpr(
        "drop_no", f"run_id AS {RUN_ID}"
    )

    def summarize_added_versions(dataset: Dataset) -> DataFrame:
        aggregations = to_aliased_columns(
            versions_added="count(drop_no)",
            first_drop="min(drop_no)",
            last_drop="max(drop_no)",
            is_new=f"every(drop_no IS NOT NULL OR {dataset.key} IS NULL)",
        )
        versions = warehouse.history(dataset).join(runs, RUN_ID, "left")
        grouped = versions.groupBy(
            *to_aliased_columns(dataset=literal(dataset.name), business_key=dataset.key)
        )
        return grouped.agg(*aggregations).filter("versions_added > 0")

    return union_all(map(summarize_added_versions, DATASETS))


def _replay_job(
    spark: SparkSession, extract: str, job_type: type[StreamJob]
) -> DataFrame:
    job = job_type(spark, create_scratch_folder(spark, "stream"))
    replay(
        job,
        {dataset: read_history(spark, extract, dataset) for dataset in job.datasets},
    )
    return job.result.read()

"""Predefined queries for monitoring the loads recorded in an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import DATASETS
from starmill.functions.columns import literal
from starmill.monitoring import arrivals, audit, deliveries
from starmill.operators.sets import union_all
from starmill.sources.archive import restore_scratch_files, with_drop_numbers
from starmill.sources.extract import read_histories, read_log


def load_audit_reconciliation(spark: SparkSession, extract: str) -> DataFrame:
    """Reconcile each run's logged row counts with the rows it wrote to the raw tables."""
    return audit.reconcile_row_counts(
        read_log(spark, extract), read_histories(spark, extract)
    )


def load_failure_recovery(spark: SparkSession, extract: str) -> DataFrame:
    """Group failed loads into incidents and report each table's time to recovery."""
    return audit.find_load_incidents(read_log(spark, extract))


def source_freshness(spark: SparkSession, extract: str) -> DataFrame:
    """Return each raw table's size, watermark, staleness and longest gap between loads."""
    return arrivals.compute_freshness(read_histories(spark, extract))


def load_volume_anomalies(spark: SparkSession, extract: str) -> DataFrame:
    """Count rows loaded per dataset and day, flagging unusually high or low volumes."""
    return arrivals.detect_volume_anomalies(read_histories(spark, extract))


def late_arriving_parents(spark: SparkSession, extract: str) -> DataFrame:
    """Report how often, and by how long, referenced orders, products and customers arrive late."""
    return arrivals.summarize_late_parents(read_histories(spark, extract))


def delivery_turnover(spark: SparkSession, extract: str) -> DataFrame:
    """Count the keys added, removed and changed in each file since the previous delivery."""
    files = restore_scratch_files(spark, extract)
    return with_drop_numbers(
        union_all(deliveries.compute_key_churn(spark, files, ds) for ds in DATASETS)
    )


def delivery_orphans(spark: SparkSession, extract: str) -> DataFrame:
    """Find orders, products and customers a drop references before they are stored or delivered."""
    files = restore_scratch_files(spark, extract)
    histories = read_histories(spark, extract)
    orphans = union_all(
        deliveries.find_missing_parents(
            files, child, parent, histories[parent]
        ).selectExpr(
            "drop",
            f"{literal(name)} AS relation_name",
            "parent_id",
            "records",
            "int(arrives_in) AS arrives_in_drop",
        )
        for name, (child, parent) in arrivals.RELATIONS.items()
    )
    return with_drop_numbers(orphans)

"""Built-in queries that report data quality issues in an extract's deliveries and models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from starmill.functions.columns import literal
from starmill.models.definitions import MODELS, STAGING, models_in
from starmill.models.star import Star
from starmill.operators.sets import union_all
from starmill.quality import coverage, deliveries, suite
from starmill.quality.checks import ReadModel, Unique, find_violating_rows, find_orphans
from starmill.quality.origins import count_violations_by_run
from starmill.quality.profile import profile_columns
from starmill.session import create_small_dataframe
from starmill.sources.archive import (
    parse_drop_number,
    restore_scratch_drops,
    restore_scratch_files,
    with_drop_numbers,
)
from starmill.sources.extract import read_histories
from starmill.sources.records import read_first_record, read_by_position, read_records


def validate_sources(spark: SparkSession, extract: str) -> DataFrame:
    """Return each delivery rule's outcome per drop, flagging the error that would reject it."""
    rows = [
        (
            parse_drop_number(report.drop),
            rule_no,
            result.rule.dataset.name,
            result.rule.column,
            result.rule.name,
            result.outcome,
            result.failures,
            result is report.first_error,
        )
        for report in deliveries.validate_folders(
            spark, restore_scratch_drops(spark, extract)
        )
        for rule_no, result in enumerate(report.verdicts, start=1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "drop_no int, rule_no int, dataset string, column_name string, rule_name string, "
        "outcome string, failures bigint, first_error boolean",
    )


def source_preview(spark: SparkSession, extract: str) -> DataFrame:
    """Return each delivered dataset file's record count and the fields of its first record."""
    files = restore_scratch_files(spark, extract)
    counts_df = read_records(spark, files).groupBy("drop", "file_name").count()
    counts = {(drop, name): count for drop, name, count in counts_df.collect()}
    rows = [
        (
            parse_drop_number(file.drop),
            file.dataset.name,
            counts[file.drop, file.name],
            field_no,
            value,
        )
        for file in files
        for field_no, value in enumerate(read_first_record(spark, file), start=1)
    ]
    return create_small_dataframe(
        spark,
        rows,
        "drop_no int, dataset string, record_count bigint, field_no int, value string",
    )


def source_duplicate_keys(spark: SparkSession, extract: str) -> DataFrame:
    """Return duplicate keys within each delivered file, with their number of distinct variants."""
    return with_drop_numbers(
        deliveries.find_duplicate_keys(spark, restore_scratch_files(spark, extract))
    )


def source_invalid_values(spark: SparkSession, extract: str) -> DataFrame:
    """Return delivered values that violate a not-null, positive or accepted-values rule."""
    return with_drop_numbers(
        deliveries.find_invalid_values(spark, restore_scratch_files(spark, extract))
    )


def null_violations(spark: SparkSession, extract: str) -> DataFrame:
    """Return the model rows that fail each not-null check."""
    checks = [check for check in suite.SUITE if check.name == "not_null"]
    return find_violating_rows(
        checks, _make_model_reader(Star.of_extract(spark, extract))
    )


def repeated_keys(spark: SparkSession, extract: str) -> DataFrame:
    """Return duplicate keys in staging (expected, as it keeps versions) and marts (unexpected)."""
    read_model = _make_model_reader(Star.of_extract(spark, extract))
    checks = [Unique(model.name, model.key) for model in models_in(STAGING)]
    checks += [check for check in suite.SUITE if isinstance(check, Unique)]
    return union_all(
        check.violations(read_model).selectExpr(
            f"{literal(check.model)} AS model",
            f"{literal(check.column)} AS column_name",
            f"{check.column} AS key_value",
            "occurrences",
        )
        for check in checks
    )


def unexpected_statuses(spark: SparkSession, extract: str) -> DataFrame:
    """Count current orders for each status outside the accepted values."""
    check = suite.KNOWN_STATUS
    star = Star.of_extract(spark, extract).focused_on(ORDERS, check.offending)
    return check.violations(_make_model_reader(star))


def orphaned_sales_lines(spark: SparkSession, extract: str) -> DataFrame:
    """Return sales lines whose customer or product is missing from its dimension."""
    read_model = _make_model_reader(Star.of_extract(spark, extract))
    orphans = find_orphans(suite.fact_relationships("fact_sales"), read_model)
    return orphans.select("order_item_id", "order_id", "column_name", "missing_id")


def non_positive_sales_lines(spark: SparkSession, extract: str) -> DataFrame:
    """Return sales lines with a quantity of zero or less, or a negative price."""
    check = suite.POSITIVE_SALES_VALUES
    star = Star.of_extract(spark, extract).focused_on(ORDER_ITEMS, check.offending)
    return check.violations(_make_model_reader(star)).select(
        "order_item_id", "quantity", "unit_price"
    )


def failed_checks_by_run(spark: SparkSession, extract: str) -> DataFrame:
    """Count current check violations by load run, to identify runs to repair or roll back."""
    return count_violations_by_run(Star.of_extract(spark, extract), suite.SUITE)


def unmatched_orders_and_items(spark: SparkSession, extract: str) -> DataFrame:
    """Return items with no order and orders with no items, which the fact table silently drops."""
    star = Star.of_extract(spark, extract)
    return coverage.find_unmatched_orders_and_items(star.orders, star.items)


def keys_missing_from_exports(spark: SparkSession, extract: str) -> DataFrame:
    """Return customers and products that are still current but appear in no delivered file."""
    star = Star.of_extract(spark, extract)
    files = restore_scratch_files(spark, extract)
    return union_all(
        coverage.find_unexported_keys(
            star.history(dataset),
            read_by_position(spark, files, dataset),
            star.fact_sales,
            dataset,
        )
        for dataset in (CUSTOMERS, PRODUCTS)
    )


def column_profile(spark: SparkSession, extract: str) -> DataFrame:
    """Compute exact statistics for every business column in the raw history."""
    return profile_columns(read_histories(spark, extract))


def _make_model_reader(star: Star) -> ReadModel:
    return lambda name: MODELS[name].rows(star)

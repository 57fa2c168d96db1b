"""Predefined queries that run the end-to-end jobs against a trial clone of an extract."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import DATASETS, ORDER_ITEMS, ORDERS, RUN_ID
from starmill.functions.columns import literal
from starmill.history.maintenance import quarantine_invalid_keys
from starmill.ingestion.loader import ingest_folder
from starmill.models.definitions import FULL_FACT, MARTS, MODELS, Model, models_in
from starmill.models.star import Star
from starmill.operators.sets import union_all
from starmill.plans import runs
from starmill.plans.environment import Environment
from starmill.plans.inventory import (
    count_column_changes,
    build_data_dictionary,
    describe_models,
    summarize_change,
)
from starmill.plans.refunds import REFUNDS_MART, REFUNDS_PROJECT
from starmill.plans.sampling import write_sample
from starmill.quality.checks import WHOLE_ROW
from starmill.quality.suite import COMPLETED_REVENUE, MART_SIZES, SUITE
from starmill.session import parallel_map, materialize, create_small_dataframe
from starmill.sources.archive import parse_drop_number, restore_scratch_drops
from starmill.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LAST_DEPLOYMENT = datetime(2025, 10, 1)

# The raw history cutoff at which each target is built. None means the full history.
STAGGERED_BUILDS = {
    "prod": datetime(2025, 1, 1),
    "ci": datetime(2025, 5, 1),
    "dev": datetime(2025, 9, 1),
    "qa": None,
}

_MART_NAMES = [model.name for model in models_in(MARTS)]


def refresh_warehouse(
    spark: SparkSession, extract: str, target: str = "dev"
) -> DataFrame:
    """Run one refresh per drop, and report each run's outcome and resulting mart metrics."""
    warehouse = Warehouse.trial(spark, extract)
    rows = []
    for folder in restore_scratch_drops(spark, extract):
        report = runs.refresh(warehouse, folder, target)
        build_metrics = [None] * (len(_MART_NAMES) + 3)
        if quality := report.quality:
            row_counts = [int(quality.figures[measure]) for measure in MART_SIZES]
            failure_counts = len(quality.failed), sum(quality.failures.values())
            build_metrics = [
                *row_counts,
                quality.figures[COMPLETED_REVENUE],
                *failure_counts,
            ]
        rows_loaded = report.ingestion.rows_loaded
        rows.append(
            (parse_drop_number(folder), report.outcome, rows_loaded, *build_metrics)
        )
    return create_small_dataframe(
        spark,
        rows,
        "drop_no int, outcome string, rows_loaded bigint, customer_rows bigint, "
        "product_rows bigint, date_rows bigint, fact_rows bigint, incremental_rows bigint, "
        "completed_total decimal(38,2), failed_checks int, violations bigint",
    )


def build_star_schema(spark: SparkSession, extract: str) -> DataFrame:
    """Build and publish all models, then profile each one through the catalog."""
    return describe_models(_build_environment(spark, extract))


def quality_suite(spark: SparkSession, extract: str) -> DataFrame:
    """Build the models and return the result of every data quality check."""
    return runs.check_environment(_build_environment(spark, extract)).to_frame(spark)


def ci_gated_build(spark: SparkSession, extract: str) -> DataFrame:
    """Run a gated build in the CI schemas and return the outcome of every model and check."""
    environment = Environment(Warehouse.trial(spark, extract), "ci")
    report = runs.run_gated_build(environment.warehouse, environment.target)
    steps = [(name, WHOLE_ROW, "build", "skipped", None) for name in report.skipped]
    for check in SUITE:
        failures = report.failures.get(check)
        outcome = {None: "skipped", 0: "passed"}.get(failures, "failed")
        steps.append((check.model, check.column, check.name, outcome, failures))
    built_df = describe_models(environment, report.built).selectExpr(
        "model", literal(WHOLE_ROW), "'build'", "'built'", "row_count"
    )
    schema = "model string, column_name string, step_name string, outcome string, row_count bigint"
    return create_small_dataframe(spark, steps, schema).union(built_df)


def deploy_production(
    spark: SparkSession, extract: str, last_deployment: datetime = LAST_DEPLOYMENT
) -> DataFrame:
    """Build production as of ``last_deployment``, deploy over it, and report what changed."""
    production = Environment(Warehouse.trial(spark, extract), "prod")
    production.build(Star(production.warehouse.history).before(last_deployment))
    previous_marts = {name: production.read(name) for name in _MART_NAMES}
    failed_models = [
        check.model
        for check in runs.deploy(production.warehouse, production.target).failed
    ]
    return union_all(
        summarize_change(before_df, production.read(name), MODELS[name].key).selectExpr(
            f"{literal(name)} AS model",
            "*",
            f"{failed_models.count(name)} AS failed_checks",
        )
        for name, before_df in previous_marts.items()
    )


def gated_release(spark: SparkSession, extract: str) -> DataFrame:
    """Attempt a release before and after quarantining invalid keys, and report mart row counts."""
    warehouse = Warehouse.trial(spark, extract)

    def attempt_release(attempt_no: int, quarantined_rows: int) -> list[tuple]:
        report = runs.release(warehouse, full_refresh=quarantined_rows > 0)
        ci_counts, prod_counts = (
            _count_published(Environment(warehouse, target))
            for target in ("ci", "prod")
        )
        summary = report.outcome, len(report.ci.failed), quarantined_rows
        return [
            (attempt_no, name, *summary, ci_counts.get(name), prod_counts.get(name))
            for name in _MART_NAMES
        ]

    first_attempt = attempt_release(1, quarantined_rows=0)
    return create_small_dataframe(
        spark,
        first_attempt
        + attempt_release(2, quarantined_rows=quarantine_invalid_keys(warehouse)),
        "attempt int, model string, outcome string, failed_checks int, quarantined_rows bigint, "
        "ci_rows bigint, prod_rows bigint",
    )


def model_catalog(spark: SparkSession, extract: str) -> DataFrame:
    """Return the catalog's data dictionary after building and then rebuilding all models."""
    environment = _build_environment(spark, extract)
    environment.build()
    return build_data_dictionary(environment)


def onboard_dataset(spark: SparkSession, extract: str) -> DataFrame:
    """Load, build and check refunds using only their project definition, and return the mart."""
    project = REFUNDS_PROJECT
    warehouse = Warehouse.trial(
        spark, extract, [ORDERS.raw_table, ORDER_ITEMS.raw_table]
    )
    warehouse.create_raw_tables(project.datasets)
    loads = [
        (
            ingest_folder(warehouse, folder, datasets=project.datasets).run_id,
            parse_drop_number(folder),
        )
        for folder in restore_scratch_drops(spark, extract)
    ]
    environment = Environment(warehouse, "dev", project)
    environment.build()
    quality = runs.check_environment(environment)
    logger.log(
        logging.INFO if quality.succeeded else logging.WARNING,
        "; ".join(quality.details()),
    )
    refunds_df = spark.table(environment.name_of(REFUNDS_MART))
    return refunds_df.join(
        create_small_dataframe(spark, loads, f"{RUN_ID} string, drop_no int"), RUN_ID
    ).select(
        *("drop_no" if column == RUN_ID else column for column in refunds_df.columns)
    )


def deployment_preview(
    spark: SparkSession, extract: str, last_deployment: datetime = LAST_DEPLOYMENT
) -> DataFrame:
    """Count, per column, the already published rows that the next deployment would change."""
    current_star = Star.of_extract(spark, extract)
    deployed_star = current_star.before(last_deployment)

    def diff_model(model: Model) -> DataFrame:
        before_df, after_df = parallel_map(
            spark,
            lambda star: materialize(model.rows(star)),
            (deployed_star, current_star),
        )
        changes_df = count_column_changes(before_df, after_df, model.key)
        return changes_df.selectExpr(f"{literal(model.name)} AS model", "*")

    models = MODELS["dim_customers"], MODELS["dim_products"], FULL_FACT
    return union_all(parallel_map(spark, diff_model, models))


def publish_environments(spark: SparkSession, extract: str) -> DataFrame:
    """Build four targets as their shared raw layer grows, then count each published model's rows.

    Views end up identical across targets, while each mart reflects the data at its build time.
    """
    warehouse = Warehouse.trial(spark)
    pending = Star.of_extract(spark, extract)
    for target, cutoff in STAGGERED_BUILDS.items():
        _append_history(warehouse, pending.before(cutoff) if cutoff else pending)
        Environment(warehouse, target).build()
        if cutoff:
            pending = pending.since(cutoff)
    return union_all(
        describe_models(Environment(warehouse, target)).selectExpr(
            f"{literal(target)} AS target_name", "model", "schema_name", "row_count"
        )
        for target in STAGGERED_BUILDS
    )


def dev_environment_sample(spark: SparkSession, extract: str) -> DataFrame:
    """Write a deterministic 10% sample of customers and their related records as a raw layer."""
    return write_sample(Star.of_extract(spark, extract), Warehouse.trial(spark))


def _build_environment(spark: SparkSession, extract: str) -> Environment:
    environment = Environment(Warehouse.trial(spark, extract), "dev")
    environment.build()
    return environment


def _append_history(warehouse: Warehouse, star: Star) -> None:
    parallel_map(
        warehouse.spark,
        lambda dataset: warehouse.raw(dataset).append(star.history(dataset)),
        DATASETS,
    )


def _count_published(environment: Environment) -> dict[str, int]:
    built_marts = [
        model.name for model in models_in(MARTS) if environment.table_of(model).exists()
    ]
    if not built_marts:
        return {}
    return dict(
        describe_models(environment, built_marts).select("model", "row_count").collect()
    )

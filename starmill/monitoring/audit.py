"""Reports on the audit log."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.datasets import FAILED, RUN_ID, SUCCESS, Dataset
from starmill.functions.columns import literal, to_aliased_columns
from starmill.functions.dates import to_date, whole_seconds_between
from starmill.operators.ordering import Ordering
from starmill.operators.sets import union_all
from starmill.session import materialize

_ATTEMPT_ORDER = "ingestion_timestamp, pipeline_run_id, file_name"


def reconcile_row_counts(
    log: DataFrame, histories: dict[Dataset, DataFrame]
) -> DataFrame:
    """Compare logged and stored row counts for each run and target table."""
    load_keys = ["run_id", "target_table"]
    logged = (
        log.withColumnRenamed("pipeline_run_id", "run_id")
        .groupBy(*load_keys)
        .agg(
            *to_aliased_columns(
                logged_rows=f"sum(rows_loaded) FILTER (WHERE status = '{SUCCESS}')",
                failed_attempts=f"count_if(status = '{FAILED}')",
            )
        )
    )
    stored = union_all(
        history.select(
            *to_aliased_columns(
                run_id=RUN_ID, target_table=literal(dataset.target_table)
            )
        )
        for dataset, history in histories.items()
    )
    verdict = """CASE WHEN logged_rows IS NULL AND stored_rows > 0 THEN 'unlogged'
                      WHEN logged_rows != stored_rows THEN 'mismatch'
                      ELSE 'ok' END"""
    return (
        logged.join(
            stored.groupBy(*load_keys).agg(*to_aliased_columns(stored_rows="count(*)")),
            load_keys,
            "full",
        )
        .fillna(0, ["failed_attempts", "stored_rows"])
        .selectExpr("*", f"{verdict} AS verdict")
    )


def find_load_incidents(log: DataFrame) -> DataFrame:
    """Group each table's consecutive failed loads into incidents, with the recovery load, if any.

    Partitioning by table alone gives too few partitions, so attempts are also split by day.
    """
    attempts = log.filter(f"status IN ('{SUCCESS}', '{FAILED}')").selectExpr(
        "*", f"status = '{SUCCESS}' AS succeeded"
    )
    by_time = Ordering(["target_table"], _ATTEMPT_ORDER, to_date("ingestion_timestamp"))
    failure = f"IF(succeeded, NULL, struct({_ATTEMPT_ORDER}, file_hash, error_message))"
    # Gaps and islands: consecutive failures and the next success share a count of prior successes.
    streaks = materialize(
        by_time.with_running_sums(attempts, successes="int(succeeded)")
        .groupBy(
            "target_table", *to_aliased_columns(streak="successes - int(succeeded)")
        )
        .agg(
            *to_aliased_columns(
                first_failure=f"min({failure})",
                last_failure=f"max({failure})",
                attempts="count_if(NOT succeeded)",
                file_count="count(DISTINCT IF(succeeded, NULL, file_hash))",
                recovered_at="max(IF(succeeded, ingestion_timestamp, NULL))",
                recovered_with="max(IF(succeeded, file_hash, NULL))",
            )
        )
        .filter("attempts > 0")
        .selectExpr("*", "first_failure.ingestion_timestamp AS first_failed_at")
    )
    by_streak = Ordering(["target_table"], "streak", to_date("first_failed_at"))
    return by_streak.with_running_sums(streaks, incident_no="1").selectExpr(
        "target_table",
        "int(incident_no) AS incident_no",
        "first_failed_at",
        "first_failure.error_message AS first_error",
        "attempts",
        "file_count",
        "recovered_at",
        f"{whole_seconds_between('first_failed_at', 'recovered_at')} AS outage_seconds",
        "recovered_with = last_failure.file_hash AS same_file",
    )

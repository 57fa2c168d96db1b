"""Change tracking: SCD Type 2 dimensions, change feeds, status transitions and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.datasets import INGESTED_AT, ORDERS, RUN_ID, Dataset
from starmill.functions.columns import (
    comma_join,
    literal,
    to_aliased_columns,
    record,
    explode_matching_cases,
)
from starmill.functions.dates import hours_between
from starmill.functions.text import cleaned, cleaned_columns, text_form
from starmill.history.timeline import (
    load_order,
    get_cleaned_versions,
    build_status_intervals,
    with_previous_load,
    drop_consecutive_duplicates,
)
from starmill.operators.joins import skew_join
from starmill.operators.ordering import exact_median
from starmill.operators.sets import union_all
from starmill.session import materialize


def build_scd2(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Build an SCD Type 2 dimension with one row per period of unchanged cleaned attributes.

    ``valid_to`` is exclusive and null for the current period. Formatting-only changes do not
    start a new period, but reverting to earlier values does.
    """
    ordering = load_order(history, dataset)
    period_starts = drop_consecutive_duplicates(
        get_cleaned_versions(history, dataset), ordering, dataset.attribute_names
    )
    versioned = ordering.with_running_sums(period_starts, version_no="1")
    return ordering.with_next(versioned, valid_to=INGESTED_AT).selectExpr(
        *dataset.columns,
        "int(version_no) AS version_no",
        f"{INGESTED_AT} AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )


def attribute_changes(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per cleaned attribute that changed since the key's previous load."""
    attribute_names = dataset.attribute_names
    change_cases = [
        (
            f"{name} IS DISTINCT FROM before.{name}",
            record(
                column_name=literal(name),
                old_value=text_form(f"before.{name}"),
                new_value=text_form(name),
            ),
        )
        for name in attribute_names
    ]
    cleaned_struct = record(
        **{field.name: cleaned(field) for field in dataset.attributes}
    )
    return (
        with_previous_load(history, dataset, before=cleaned_struct)
        .filter("before IS NOT NULL")
        .selectExpr(*cleaned_columns(dataset), INGESTED_AT, RUN_ID, "before")
        .selectExpr(
            f"{literal(dataset.name)} AS dataset",
            f"{dataset.key} AS business_key",
            f"{INGESTED_AT} AS changed_at",
            explode_matching_cases(change_cases),
            f"{RUN_ID} AS run_id",
        )
    )


def run_effects(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the versions that each run made current, by change type.

    A cosmetic change differs only before cleaning; an unchanged version has identical raw values.
    A high count of either means that a source has changed its formatting and is bloating history.
    """
    raw_struct = f"struct({comma_join(dataset.attribute_names)})"
    cleaned_struct = record(
        **{field.name: cleaned(field) for field in dataset.attributes}
    )
    counts = to_aliased_columns(
        new_keys="count_if(was IS NULL)",
        real_changes=f"count_if(was_clean != {cleaned_struct})",
        cosmetic_changes=f"count_if(was_clean = {cleaned_struct} AND was != {raw_struct})",
        unchanged_versions=f"count_if(was = {raw_struct})",
    )
    return (
        with_previous_load(history, dataset, was=raw_struct, was_clean=cleaned_struct)
        .groupBy(*to_aliased_columns(dataset=literal(dataset.name), run_id=RUN_ID))
        .agg(*counts)
    )


def compute_status_transitions(order_history: DataFrame) -> DataFrame:
    """Count order status transitions, with the mean and median hours spent in the prior status."""
    intervals = build_status_intervals(order_history, load_order(order_history, ORDERS))
    transitions = materialize(
        intervals.filter("until IS NOT NULL").selectExpr(
            "order_id",
            "status AS from_status",
            "next_status AS to_status",
            f"{hours_between('since', 'until')} AS hours",
        )
    )
    group_keys = ["from_status", "to_status"]
    measures = to_aliased_columns(
        transitions="count(*)",
        order_count="count(DISTINCT order_id)",
        mean_hours="avg(hours)",
    )
    totals = transitions.groupBy(*group_keys).agg(*measures)
    medians = exact_median(transitions, group_keys, "hours", "median_hours")
    return skew_join(totals, medians, group_keys, nulls_match=True)


def find_version_conflicts(histories: dict[Dataset, DataFrame]) -> DataFrame:
    """Find keys with conflicting cleaned versions at one load time, resolved only by tie-breaking.

    Duplicate keys within a load are rare, so they are identified first from just the key and
    timestamp columns. Attributes are then compared only for those duplicates.
    """
    versions = union_all(
        history.selectExpr(
            f"{literal(dataset.name)} AS dataset",
            f"{dataset.key} AS business_key",
            f"{INGESTED_AT} AS loaded_at",
            f"array({comma_join(map(text_form, map(cleaned, dataset.attributes)))}) AS variant",
            RUN_ID,
        )
        for dataset, history in histories.items()
    ).filter("business_key IS NOT NULL")
    entity_keys = ["dataset", "business_key"]
    load_keys = [*entity_keys, "loaded_at"]
    duplicate_keys = materialize(
        versions.groupBy(*load_keys).count().filter("count > 1").select(*load_keys)
    )
    last_loads = (
        skew_join(
            versions,
            duplicate_keys.select(*entity_keys).distinct(),
            entity_keys,
            "semi",
        )
        .groupBy(*entity_keys)
        .agg(*to_aliased_columns(last_loaded_at="max(loaded_at)"))
    )
    counts = {
        "row_count": "count(*)",
        "variants": "count(DISTINCT variant)",
        "run_count": f"count(DISTINCT {RUN_ID})",
    }
    conflicts = (
        skew_join(versions, duplicate_keys, load_keys, "semi")
        .groupBy(*load_keys)
        .agg(*to_aliased_columns(**counts))
    )
    return skew_join(
        conflicts.filter("variants > 1"), last_loads, entity_keys
    ).selectExpr(*load_keys, *counts, "loaded_at = last_loaded_at AS affects_current")

"""Reports across successive file drops. Drop names sort in arrival order."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import Dataset, FieldType
from starmill.functions.columns import comma_join, literal, to_aliased_columns
from starmill.functions.parsing import parse
from starmill.session import create_small_dataframe
from starmill.sources.landing import LandedFile
from starmill.sources.records import read_by_position


def compute_key_churn(
    spark: SparkSession, files: Sequence[LandedFile], dataset: Dataset
) -> DataFrame:
    """Count added, removed, changed and unchanged keys between a dataset's consecutive files.

    Full exports should remove few keys, so a high count suggests a truncated file.
    """
    drops = sorted(file.drop for file in files if file.dataset == dataset)
    comparisons = [
        (drop, current)
        for previous, current in pairwise(drops)
        for drop in (previous, current)
    ]
    records = read_by_position(spark, files, dataset).selectExpr(
        "drop AS side",
        f"{parse(dataset.key, FieldType.INTEGER)} AS key",
        f"array({comma_join(dataset.attribute_names)}) AS variant",
    )
    counts = to_aliased_columns(
        added_keys="count_if(NOT was)",
        dropped_keys="count_if(NOT now)",
        changed_keys="count_if(was AND now AND differs)",
        unchanged_keys="count_if(NOT differs)",
    )
    return (
        records.filter("key IS NOT NULL")
        .join(
            create_small_dataframe(spark, comparisons, "side string, drop string"),
            "side",
        )
        .groupBy("drop", "key", "variant")
        .agg(
            *to_aliased_columns(was="bool_or(side != drop)", now="bool_or(side = drop)")
        )
        .groupBy("drop", "key")
        .agg(
            *to_aliased_columns(
                differs="bool_or(was != now)", was="bool_or(was)", now="bool_or(now)"
            )
        )
        .groupBy("drop", *to_aliased_columns(dataset=literal(dataset.name)))
        .agg(*counts)
    )


def find_missing_parents(
    files: Sequence[LandedFile],
    child: Dataset,
    parent: Dataset,
    parent_history: DataFrame,
) -> DataFrame:
    """Return parent ids that a drop references but that are neither stored nor delivered yet.

    Loading the drop would create orphan records for these ids. ``arrives_in`` is the first later
    drop that contains the parent, if any.
    """

    def read_parent_ids(dataset: Dataset) -> DataFrame:
        records = read_by_position(parent_history.sparkSession, files, dataset)
        ids = records.selectExpr(
            "drop", f"{parse(parent.key, FieldType.INTEGER)} AS parent_id"
        )
        return ids.filter("parent_id IS NOT NULL")

    stored = parent_history.selectExpr(f"{parent.key} AS parent_id").distinct()
    delivered = (
        read_parent_ids(parent)
        .groupBy("parent_id")
        .agg(*to_aliased_columns(arrives_in="min(drop)"))
    )
    return (
        read_parent_ids(child)
        .groupBy("drop", "parent_id")
        .agg(*to_aliased_columns(records="count(*)"))
        .join(stored, "parent_id", "anti")
        .join(delivered, "parent_id", "left")
        .filter("arrives_in IS NULL OR arrives_in > drop")
    )

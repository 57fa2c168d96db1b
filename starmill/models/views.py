"""The staging and deduplicated layers, each as a DataFrame and as SQL for its catalog view."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starmill.datasets import LINEAGE_COLUMNS, Dataset
from starmill.functions.columns import comma_join, record
from starmill.functions.text import cleaned, cleaned_columns
from starmill.operators.versions import get_latest_versions, version_order


def build_staging_view(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Return all loaded versions, cleaned, with lineage columns."""
    return history.selectExpr(*cleaned_columns(dataset), *LINEAGE_COLUMNS)


def staging_sql(source: str, dataset: Dataset) -> str:
    return f"SELECT {comma_join([*cleaned_columns(dataset), *LINEAGE_COLUMNS])} FROM {source}"


def build_deduped_view(history: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the latest version of each key, cleaned, with lineage columns.

    Cleaning runs after deduplication because the raw text is part of the version order.
    """
    return build_staging_view(get_latest_versions(history, dataset), dataset)


def deduped_sql(source: str, dataset: Dataset) -> str:
    """Return SQL that selects the latest version of each key.

    Uses an aggregate rather than a rank, so queries for only keys or counts shuffle only keys.
    """
    aliases = {expr: f"part_{i}" for i, expr in enumerate(version_order(dataset))}
    latest = f"max({record(**{alias: expr for expr, alias in aliases.items()})})"
    columns = [
        f"{latest}.{aliases[cleaned(attr)]} AS {attr.name}"
        for attr in dataset.attributes
    ]
    columns += [f"{latest}.{aliases[name]} AS {name}" for name in LINEAGE_COLUMNS]
    return f"SELECT {dataset.key}, {comma_join(columns)} FROM {source} GROUP BY {dataset.key}"

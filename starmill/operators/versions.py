"""Deduplicate record history to the latest version of each key.

Versions are ordered by load time, run ID, cleaned attributes, raw attributes and source file, with
nulls lowest. This is a total order, so the loader and all models agree on the current version.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from starmill.datasets import INGESTED_AT, RUN_ID, SOURCE_FILE, Dataset, FieldType
from starmill.functions.columns import comma_join, record
from starmill.functions.text import cleaned, cleaned_columns
from starmill.operators.key_blocks import KeyBlocks
from starmill.operators.sets import union_all


def version_order(dataset: Dataset) -> list[str]:
    raw_text_cols = [
        field.name for field in dataset.attributes if field.kind is FieldType.TEXT
    ]
    return [
        INGESTED_AT,
        RUN_ID,
        *map(cleaned, dataset.attributes),
        *raw_text_cols,
        SOURCE_FILE,
    ]


def version_struct_expr(dataset: Dataset) -> str:
    """Build a struct of load time, run ID and cleaned attributes; its ``max`` is the current state."""
    attribute_exprs = {field.name: cleaned(field) for field in dataset.attributes}
    return record(**{INGESTED_AT: INGESTED_AT, RUN_ID: RUN_ID}, **attribute_exprs)


def descending_rank_expr(keys: Sequence[str], order_by: Sequence[str]) -> str:
    sort_spec = comma_join(f"{expression} DESC" for expression in order_by)
    return f"row_number() OVER (PARTITION BY {comma_join(keys)} ORDER BY {sort_spec})"


def get_max_row_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the highest ``order_by`` values per key. Null keys form one group.

    Spark also applies this form of rank filter before the shuffle, so each input partition emits
    at most one row per key, even for skewed keys.
    """
    ranked = rows.selectExpr("*", f"{descending_rank_expr(keys, order_by)} AS _rank")
    return ranked.filter("_rank = 1").drop("_rank")


def get_latest_versions(
    history: DataFrame, dataset: Dataset, per: str | None = None
) -> DataFrame:
    """Return the latest raw row for each key, or for each key and period if ``per`` is given."""
    return _get_latest_rows(history, dataset.key, per, version_order(dataset))


def get_latest_values(
    history: DataFrame, dataset: Dataset, per: str | None = None
) -> DataFrame:
    """Return the cleaned attributes, load time and run ID of the ``get_latest_versions`` rows.

    Rows that tie on these columns are interchangeable here, so other columns are never shuffled.
    """
    values = history.selectExpr(*cleaned_columns(dataset), INGESTED_AT, RUN_ID)
    return _get_latest_rows(
        values, dataset.key, per, [INGESTED_AT, RUN_ID, *dataset.attribute_names]
    )


def newest_load(tables: Iterable[DataFrame]) -> datetime | None:
    """Return the latest load time across the tables, or None if they are all empty."""
    load_times = union_all(table.select(INGESTED_AT) for table in tables)
    return load_times.selectExpr(f"max({INGESTED_AT})").first()[0]


def _get_latest_rows(
    rows: DataFrame, key: str, per: str | None, order_by: Sequence[str]
) -> DataFrame:
    """Keep the latest rows. In large histories, single-version keys skip the shuffle and sort."""

    def deduplicate(versions: DataFrame, keys: list[str]) -> DataFrame:
        return get_max_row_per_key(versions, [*keys, per] if per else keys, order_by)

    blocks = KeyBlocks.of(rows.select(key))
    duplicate_keys = blocks.repeated_keys(rows)
    if duplicate_keys is None:
        return blocks.apply(rows, deduplicate)
    deduplicated = blocks.apply(
        duplicate_keys.having(rows, nulls_match=True), deduplicate
    )
    return duplicate_keys.lacking(rows, nulls_match=True).unionByName(deduplicated)

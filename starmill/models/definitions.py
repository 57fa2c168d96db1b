"""Definitions of the 13 published models: layers, dependencies, descriptions and materializations."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from operator import attrgetter

from pyspark.sql import DataFrame

from starmill.datasets import (
    CUSTOMERS,
    DATASETS,
    INGESTED_AT,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    RUN_ID,
    SOURCE_FILE,
    Dataset,
)
from starmill.models import views
from starmill.models.star import Star
from starmill.sources.catalog import Description

STAGING, INTERMEDIATE, MARTS = LAYERS = ("STAGING", "INTERMEDIATE", "MARTS")
VIEW = "view"
TABLE = "table"
INCREMENTAL = "incremental"

_LINEAGE_COLUMNS = {
    SOURCE_FILE: "The delivered file that brought this version.",
    INGESTED_AT: "When that file was loaded, in UTC.",
    RUN_ID: "The run that loaded it, as the audit log names it.",
}
_DATE_COLUMNS = {
    "date_day": "A day on which some current order was placed.",
    "year": "Its calendar year.",
    "quarter": "Its quarter, from 1 to 4.",
    "month": "Its month, from 1 to 12.",
    "month_name": "Its month in three English letters, like Mar.",
    "day": "Its day of the month.",
    "day_of_week": "Its weekday, from 0 for Sunday to 6 for Saturday.",
    "day_name": "Its weekday in three English letters, like Sun.",
}
_FACT_COLUMNS = {
    **ORDERS.meanings,
    **ORDER_ITEMS.meanings,
    "sales_amount": "Quantity times the price paid, whatever the order's status.",
}


@dataclass(frozen=True)
class Model:
    """A model definition. Views also set ``dataset`` and ``sql``, a query builder for its raw table."""

    name: str
    layer: str
    materialization: str
    key: str
    parents: tuple[str, ...]
    rows: Callable[[Star], DataFrame]
    description: Description = Description()
    dataset: Dataset | None = None
    sql: Callable[[str, Dataset], str] | None = None


def staging_view(dataset: Dataset) -> Model:
    return Model(
        f"stg_{dataset.name}",
        STAGING,
        VIEW,
        dataset.key,
        parents=(),
        rows=lambda star: views.build_staging_view(star.history(dataset), dataset),
        description=_describe_with_lineage(
            f"Every loaded version of the {dataset.name}, cleaned.", dataset
        ),
        dataset=dataset,
        sql=views.staging_sql,
    )


def current_view(dataset: Dataset) -> Model:
    return Model(
        f"int_{dataset.name}_deduped",
        INTERMEDIATE,
        VIEW,
        dataset.key,
        parents=(staging_view(dataset).name,),
        rows=lambda star: views.build_deduped_view(star.history(dataset), dataset),
        description=_describe_with_lineage(
            f"The {dataset.name} as last loaded, one row per key.", dataset
        ),
        dataset=dataset,
        sql=views.deduped_sql,
    )


def define_views(*datasets: Dataset) -> tuple[Model, ...]:
    """Define the staging and current-state views for each dataset."""
    return (*map(staging_view, datasets), *map(current_view, datasets))


def define_mart(
    name: str,
    key: str,
    sources: tuple[Dataset, ...],
    description: Description = Description(),
    rows: Callable[[Star], DataFrame] | None = None,
    materialization: str = TABLE,
) -> Model:
    """Define a mart table derived from the current-state views of ``sources``.

    ``rows`` builds its DataFrame and defaults to reading the ``Star`` attribute of the same
    name as the mart.
    """
    parents = tuple(current_view(dataset).name for dataset in sources)
    return Model(
        name,
        MARTS,
        materialization,
        key,
        parents,
        rows or attrgetter(name),
        description,
    )


def _describe_with_lineage(summary: str, dataset: Dataset) -> Description:
    return Description(
        summary.replace("_", " "), {**dataset.meanings, **_LINEAGE_COLUMNS}
    )


DIMENSIONS = (
    define_mart(
        "dim_customers",
        CUSTOMERS.key,
        (CUSTOMERS,),
        Description(
            "Every account's present details, buyer or not.", CUSTOMERS.meanings
        ),
    ),
    define_mart(
        "dim_products",
        PRODUCTS.key,
        (PRODUCTS,),
        Description(
            "Every product ever listed, as the catalogue last gave it.",
            PRODUCTS.meanings,
        ),
    ),
    define_mart(
        "dim_date",
        "date_day",
        (ORDERS,),
        Description(
            "The calendar of order dates. Days without orders are absent.",
            _DATE_COLUMNS,
        ),
    ),
)
FULL_FACT = define_mart(
    "fact_sales",
    ORDER_ITEMS.key,
    (ORDERS, ORDER_ITEMS),
    Description(
        "One row per current item of a known order, rebuilt each time.", _FACT_COLUMNS
    ),
)
INCREMENTAL_FACT = define_mart(
    "fact_sales_incremental",
    ORDER_ITEMS.key,
    (ORDERS, ORDER_ITEMS),
    Description(
        "The sales lines, kept current by merging changes. Only a full refresh removes a line.",
        {
            **_FACT_COLUMNS,
            INGESTED_AT: "When the item or its order was last loaded, in UTC.",
        },
    ),
    materialization=INCREMENTAL,
)

MODELS = {
    model.name: model
    for model in (*define_views(*DATASETS), *DIMENSIONS, FULL_FACT, INCREMENTAL_FACT)
}


def models_in(layer: str) -> list[Model]:
    return [model for model in MODELS.values() if model.layer == layer]

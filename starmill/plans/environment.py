"""A target's own copy of the model layers, built on the shared raw layer."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame

from starmill.datasets import INGESTED_AT, LINEAGE_COLUMNS
from starmill.models import incremental
from starmill.models.definitions import (
    FULL_FACT,
    INCREMENTAL_FACT,
    INTERMEDIATE,
    LAYERS,
    MARTS,
    STAGING,
    TABLE,
    VIEW,
    Model,
)
from starmill.models.star import Star
from starmill.plans.project import SHOP_PROJECT, Project
from starmill.session import Scratch, parallel_map, run_in_parallel
from starmill.sources import catalog
from starmill.sources.table import Table, schema_of
from starmill.sources.warehouse import RAW_SCHEMA, Warehouse

logger = logging.getLogger(__name__)

# Targets whose schema names are prefixed with the target name.
ISOLATED_TARGETS = ("dev", "ci", "prod")


def schema_name(target: str, layer: str | None, default_schema: str = "default") -> str:
    """Return a layer's schema name, e.g. ``DEV_MARTS`` for an isolated target, else ``MARTS``.

    Falls back to ``default_schema`` if ``layer`` is None.
    """
    if layer is None:
        return default_schema
    prefix = f"{target.upper()}_" if target in ISOLATED_TARGETS else ""
    return prefix + layer.strip()


class Environment:
    """Builds and reads a project's models for ``target``.

    Other targets and the raw tables are never modified.
    """

    def __init__(
        self, warehouse: Warehouse, target: str = "dev", project: Project = SHOP_PROJECT
    ):
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.target = target
        self.project = project

    def schema_of(self, model: Model) -> str:
        return schema_name(self.target, model.layer)

    def name_of(self, model: Model) -> str:
        """Return the model's qualified catalog name, as used in SQL queries."""
        return self.warehouse.catalog_name(self.schema_of(model), model.name)

    def table_of(self, model: Model) -> Table:
        return self.warehouse.table(self.schema_of(model), model.name)

    def read(self, name: str) -> DataFrame:
        """Read a built model directly from storage, bypassing the catalog."""
        model = self.project.by_name[name]
        if model.materialization == VIEW:
            return model.rows(Star(self.warehouse.history))
        return self.table_of(model).read()

    def build(self, star: Star | None = None, full_refresh: bool = False) -> None:
        """Build all models and publish them in dependency order.

        Marts are built from ``star``, which defaults to the full stored history. Changes are
        merged into the incremental fact table, unless ``full_refresh`` is set to overwrite it.
        """
        star = star or Star(self.warehouse.history)
        marts = self.project.models_in(MARTS)
        self._claim_schemas()
        write_marts = partial(self._write, marts, star, full_refresh)
        run_in_parallel(self.spark, self._publish_views, write_marts)
        parallel_map(self.spark, self._publish, marts)

    def merge_fact(self) -> None:
        """Update only the incremental fact table, shuffling the changes but not the full history.

        Intended for frequent runs between full builds.
        """
        self.prepare()
        incremental.merge_changes(
            self.table_of(INCREMENTAL_FACT), Star(self.warehouse.history)
        )
        self._publish(INCREMENTAL_FACT)

    def prepare(self) -> None:
        """Create the target's schemas and register the raw tables that its views read."""
        self._claim_schemas()
        self.warehouse.publish_raw()

    def build_models(
        self, models: Sequence[Model], star: Star, full_refresh: bool = False
    ) -> None:
        """Build and publish mutually independent models in parallel."""
        self._write(models, star, full_refresh)
        parallel_map(self.spark, self._publish, models)

    def attach(self) -> None:
        """Register previously built models in a session that starts with an empty catalog."""
        self._claim_schemas()
        self._publish_views()
        existing_marts = [
            model
            for model in self.project.models_in(MARTS)
            if self.table_of(model).exists()
        ]
        parallel_map(self.spark, self._publish, existing_marts)

    def _claim_schemas(self) -> None:
        """Claim the raw and target schemas for this warehouse.

        The shared raw schema goes first, so that nothing is left claimed if it is rejected.
        """
        self.warehouse.claim_schema(RAW_SCHEMA)
        schemas = [schema_name(self.target, layer) for layer in LAYERS]
        parallel_map(self.spark, self.warehouse.claim_schema, schemas)

    def _publish_views(self) -> None:
        self.warehouse.publish_raw()
        for layer in (STAGING, INTERMEDIATE):
            parallel_map(self.spark, self._publish, self.project.models_in(layer))

    def _write(self, models: Sequence[Model], star: Star, full_refresh: bool) -> None:
        fact_models = [
            model for model in models if model in (FULL_FACT, INCREMENTAL_FACT)
        ]
        write_tasks = (
            [partial(self._write_facts, fact_models, star, full_refresh)]
            if fact_models
            else []
        )
        write_tasks += [
            partial(self._write_table, model, star)
            for model in models
            if model.materialization == TABLE and model not in fact_models
        ]
        run_in_parallel(self.spark, *write_tasks)

    def _write_table(self, model: Model, star: Star) -> None:
        self.table_of(model).replace(model.rows(star))

    def _write_facts(
        self, fact_models: Sequence[Model], star: Star, full_refresh: bool
    ) -> None:
        """Write the fact tables, joining items and orders only once.

        When both are built, the incremental fact is loaded from the full fact's files.
        """
        incremental_table = self.table_of(INCREMENTAL_FACT)
        if FULL_FACT not in fact_models:
            incremental.merge_changes(incremental_table, star, full_refresh)
            return
        fact_df, get_max_load_time = incremental.observe_max_load_time(
            star.fact_sales_incremental
        )
        full_table = self.table_of(FULL_FACT)
        staged = full_table.stage(fact_df)
        full_table.replace(replace(staged, schema=schema_of(fact_df.drop(INGESTED_AT))))
        if INCREMENTAL_FACT in fact_models:
            staged_df = staged.read(self.spark)
            with Scratch(self.spark) as scratch:
                incremental.merge_lines(
                    incremental_table,
                    staged_df,
                    get_max_load_time(),
                    full_refresh,
                    store=scratch.store,
                )

    def _publish(self, model: Model) -> None:
        name = self.name_of(model)
        description = model.description
        if model.materialization == VIEW:
            source = self.warehouse.catalog_name(RAW_SCHEMA, model.dataset.raw_table)
            query = model.sql(source, model.dataset)
            columns = [*model.dataset.columns, *LINEAGE_COLUMNS]
            catalog.publish_view(self.spark, name, query, columns, description)
        elif model.materialization == TABLE:
            catalog.publish_rebuilt_table(name, self.table_of(model), description)
        else:
            catalog.publish_growing_table(name, self.table_of(model), description)
        logger.info("Published %s", name)

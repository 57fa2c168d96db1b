"""A storage location with the shared raw layer and the marts of every environment."""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Sequence
from functools import cache, partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import DATASETS, LOG_SCHEMA, LOG_TABLE, Dataset
from starmill.session import parallel_map, create_scratch_folder
from starmill.sources import catalog
from starmill.sources.extract import get_source_snapshot
from starmill.sources.filesystem import FileSystem, escape_glob
from starmill.sources.table import Contents, Table

RAW_SCHEMA = "RAW"
RAW_TABLES = (*(dataset.raw_table for dataset in DATASETS), LOG_TABLE)


class Warehouse:
    """A collection of tables stored under ``<location>/<schema>/<table>``.

    A catalog schema is owned by the first warehouse that publishes to it. Multiple warehouses can
    share a catalog by setting ``catalog_prefix``, which is prepended to every schema name.
    """

    def __init__(self, spark: SparkSession, location: str, catalog_prefix: str = ""):
        if escape_glob(location) != location:
            raise ValueError(
                f"The catalog would read the location {location!r} as a pattern."
            )
        self.spark = spark
        self.location = location.rstrip("/")
        self.catalog_prefix = catalog_prefix
        self._files = FileSystem(spark, location)
        self._owner = catalog.digest(self._files.qualify(location))
        self._table_at = cache(partial(Table, spark))

    @classmethod
    def trial(
        cls,
        spark: SparkSession,
        extract: str | None = None,
        tables: Iterable[str] = RAW_TABLES,
    ) -> Self:
        """Create a temporary warehouse for dry runs, optionally a zero-copy clone of an extract.

        A unique catalog prefix is used whenever unprefixed names could collide with real tables.
        """
        prefix = (
            ""
            if catalog.is_trial_only_catalog(spark)
            else f"trial_{uuid.uuid4().hex[:8]}_"
        )
        warehouse = cls(spark, create_scratch_folder(spark, "warehouse"), prefix)
        warehouse._owner = catalog.TRIAL
        for name in tables if extract is not None else ():
            warehouse.table(RAW_SCHEMA, name).point_at(
                get_source_snapshot(spark, extract, name)
            )
        return warehouse

    def table(self, schema: str, name: str) -> Table:
        return self._table_at(f"{self.location}/{schema.lower()}/{name}")

    def raw(self, dataset: Dataset) -> Table:
        return self.table(RAW_SCHEMA, dataset.raw_table)

    @property
    def log(self) -> Table:
        return self.table(RAW_SCHEMA, LOG_TABLE)

    def raw_layer(self) -> dict[str, Table]:
        """Return the existing raw tables (dataset histories and the log), keyed by table name."""
        names = self._files.names(f"{self.location}/{RAW_SCHEMA.lower()}")
        tables = {name: self.table(RAW_SCHEMA, name) for name in names}
        return {name: table for name, table in tables.items() if table.exists()}

    def history(self, dataset: Dataset) -> DataFrame:
        return self.raw(dataset).read()

    def create_raw_tables(
        self, datasets: Sequence[Dataset] = DATASETS, reset: bool = False
    ) -> None:
        """Create the raw tables and the log if they are missing; ``reset`` truncates them all."""
        schemas = {dataset.raw_table: dataset.raw_schema for dataset in datasets}
        for name, schema in {**schemas, LOG_TABLE: LOG_SCHEMA}.items():
            table = self.table(RAW_SCHEMA, name)
            if reset or not table.exists():
                table.replace(Contents(schema))

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned data folders across the raw layer and all marts."""
        return [
            folder
            for schema in self._files.entries(self.location)
            for name in self._files.names(schema.path)
            for folder in self.table(schema.name, name).unused_folders()
        ]

    def catalog_name(self, schema: str, name: str) -> str:
        return f"{self.catalog_prefix}{schema}.{name}"

    def claim_schema(self, schema: str) -> None:
        # No tables are stored in the schema's location, so dropping the schema cannot delete data.
        location = f"{self.location}/catalog/{schema.lower()}"
        catalog.claim_schema(
            self.spark, f"{self.catalog_prefix}{schema}", location, self._owner
        )

    def publish_raw(self) -> None:
        """Publish the raw layer's current state to the catalog, where model views read it."""
        self.claim_schema(RAW_SCHEMA)
        tables = self.raw_layer()

        def publish_table(name: str) -> None:
            catalog.publish_growing_table(
                self.catalog_name(RAW_SCHEMA, name), tables[name]
            )

        parallel_map(self.spark, publish_table, tables)


def create_scratch_table(spark: SparkSession, name: str) -> Table:
    """Return a table in scratch storage that lasts until the application exits."""
    return Table(spark, f"{create_scratch_folder(spark, 'table')}/{name}")


def materialize_as_table(name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back."""
    return create_scratch_table(df.sparkSession, name).replace(df).read()

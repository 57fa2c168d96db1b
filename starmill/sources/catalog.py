"""Register data stored in ``Table`` folders in the Spark catalog.

Every entry is a view or an external table, so catalog operations never delete data. Each schema
records its owner, and only that owner can publish to it.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from starmill.functions.columns import comma_join, literal
from starmill.sources.table import Table

# Owner of schemas published by trial runs. Any other owner can take them over.
TRIAL = "trial"

_OWNER_PROPERTY = "starmill.owner"
_DEFINITION_PROPERTY = "starmill.definition"


class NameTaken(ValueError):
    """Raised when a schema or table in the catalog belongs to another owner."""


@dataclass(frozen=True)
class Description:
    """Catalog comments for a table or view and, optionally, its columns."""

    summary: str = ""
    columns: Mapping[str, str] = field(default_factory=dict, hash=False)

    def column(self, name: str, data_type: str = "") -> str:
        """Return a column definition for a CREATE statement."""
        return f"{name} {data_type} {_comment_clause(self.columns.get(name))}"


def digest(text: str) -> str:
    """Hash text for a catalog property, since Spark redacts values that look like secrets."""
    return hashlib.sha256(text.encode()).hexdigest()[:32]


def is_trial_only_catalog(spark: SparkSession) -> bool:
    """Return whether the catalog is in-memory and trial runs own all non-default schemas."""
    if spark.conf.get("spark.sql.catalogImplementation") != "in-memory":
        return False
    schemas = {name for (name,) in spark.sql("SHOW SCHEMAS").collect()} - {"default"}
    return all(_get_schema_owner(spark, schema) == TRIAL for schema in schemas)


def claim_schema(spark: SparkSession, name: str, location: str, owner: str) -> None:
    """Ensure a schema exists and belongs to ``owner``, or raise ``NameTaken``.

    A non-trial owner can take over a trial schema, or a pre-created one that is empty and unowned.
    """
    owner_clause = f"PROPERTIES ({literal(_OWNER_PROPERTY)} = {literal(owner)})"
    if not spark.catalog.databaseExists(name):
        spark.sql(
            f"CREATE SCHEMA {name} LOCATION {literal(location)} WITH {owner_clause}"
        )
        return
    current_owner = _get_schema_owner(spark, name)
    if current_owner == owner:
        return
    existing_tables = [
        table for table in spark.catalog.listTables(name) if not table.isTemporary
    ]
    if current_owner == TRIAL:
        for table in existing_tables:
            if object_type := {"VIEW": "VIEW", "EXTERNAL": "TABLE"}.get(
                table.tableType
            ):
                spark.sql(f"DROP {object_type} {name}.{table.name}")
        spark.sql(f"ALTER SCHEMA {name} SET LOCATION {literal(location)}")
    elif current_owner or existing_tables or owner == TRIAL:
        raise NameTaken(
            f"The schema {name} is not this warehouse's. Choose a catalog prefix."
        )
    spark.sql(f"ALTER SCHEMA {name} SET {owner_clause}")


def publish_view(
    spark: SparkSession,
    name: str,
    query: str,
    columns: Sequence[str],
    description: Description = Description(),
) -> None:
    """Create or replace a view, unless its definition is unchanged."""
    header = f"({comma_join(map(description.column, columns))}) {_comment_clause(description.summary)}"
    if not _matches_definition(_describe(spark, name), header + query):
        spark.sql(
            f"CREATE OR REPLACE VIEW {name} {header} {_definition_property_clause(header + query)} AS {query}"
        )


def publish_rebuilt_table(
    name: str, table: Table, description: Description = Description()
) -> None:
    """Point an external table at the single folder written by a full rebuild."""
    snapshot = table.contents()
    (folder,) = snapshot.folders
    location_clause = f"LOCATION {literal(folder)}"
    if not _ensure_table(
        table.spark, name, snapshot.schema, description, location_clause
    ):
        table.spark.sql(f"ALTER TABLE {name} SET {location_clause}")


def publish_growing_table(
    name: str, table: Table, description: Description = Description()
) -> None:
    """Register a table stored as one folder per load or key range.

    The folders are partitions of the external table ``<name>__parts``. ``name`` itself is a view
    over the current partitions, so readers switch to a new snapshot atomically.
    """
    spark = table.spark
    snapshot = table.contents()
    backing_table = f"{name}__parts"
    prefix = f"{table.data_location}/"
    partitions = {
        literal(path[len(prefix) :]): path
        for path in snapshot.folders
        if path.startswith(prefix)
    }
    sources = [
        f"parquet.`{path}`" for path in snapshot.folders if not path.startswith(prefix)
    ]
    if partitions or not sources:
        storage_clause = f"PARTITIONED BY (_part) LOCATION {literal(table.location)}"
        _ensure_table(
            spark,
            backing_table,
            f"{snapshot.schema}, _part string",
            Description(),
            storage_clause,
        )
        sources.append(
            f"{backing_table} WHERE _part IN ({comma_join(partitions) or 'NULL'})"
        )
    if partitions:
        partition_specs = (
            f"PARTITION (_part = {value}) LOCATION {literal(partitions[value])}"
            for value in partitions
        )
        spark.sql(
            f"ALTER TABLE {backing_table} ADD IF NOT EXISTS {' '.join(partition_specs)}"
        )
    columns = StructType.fromDDL(snapshot.schema).names
    query = " UNION ALL ".join(
        f"SELECT {comma_join(columns)} FROM {source}" for source in sources
    )
    publish_view(spark, name, query, columns, description)


def _ensure_table(
    spark: SparkSession,
    name: str,
    schema: str,
    description: Description,
    storage_clause: str,
) -> bool:
    """Create or recreate an external table unless its definition matches; return True if created."""
    fields = StructType.fromDDL(schema)
    columns = comma_join(
        description.column(col.name, col.dataType.simpleString()) for col in fields
    )
    definition = f"({columns}) USING parquet {_comment_clause(description.summary)}"
    if metadata := _describe(spark, name):
        if metadata["Type"] != "EXTERNAL":
            raise NameTaken(f"The name {name} is taken by a {metadata['Type']} table.")
        if _matches_definition(metadata, definition):
            return False
        spark.sql(f"DROP TABLE {name}")
    spark.sql(
        f"CREATE TABLE {name} {definition} {storage_clause} {_definition_property_clause(definition)}"
    )
    return True


def _comment_clause(text: str | None) -> str:
    return f"COMMENT {literal(text)}" if text else ""


def _definition_property_clause(definition: str) -> str:
    return f"TBLPROPERTIES ({literal(_DEFINITION_PROPERTY)} = {literal(digest(definition))})"


def _matches_definition(metadata: Mapping[str, str], definition: str) -> bool:
    return f"{_DEFINITION_PROPERTY}={digest(definition)}" in metadata.get(
        "Table Properties", ""
    )


def _describe(spark: SparkSession, name: str) -> dict[str, str]:
    """Return catalog metadata for a table or view without reading its files; empty if not found."""
    if not spark.catalog.tableExists(name):
        return {}
    return {
        key: value for key, value, _ in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }


def _get_schema_owner(spark: SparkSession, schema: str) -> str | None:
    metadata = dict(spark.sql(f"DESCRIBE SCHEMA EXTENDED {schema}").collect())
    match = re.search(
        rf"\({re.escape(_OWNER_PROPERTY)},(\w+)\)", metadata.get("Properties") or ""
    )
    return match[1] if match else None

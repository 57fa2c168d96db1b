"""Definitions of the four source datasets exported by a shop, and their table schemas."""

from __future__ import annotations

from dataclasses import dataclass
from enum import Enum

SOURCE_FILE = "_source_file"
INGESTED_AT = "_ingestion_timestamp"
RUN_ID = "_pipeline_run_id"
LINEAGE_COLUMNS = (SOURCE_FILE, INGESTED_AT, RUN_ID)
LINEAGE_SCHEMA = f"{SOURCE_FILE} string, {INGESTED_AT} timestamp_ntz, {RUN_ID} string"

LOG_TABLE = "ingestion_file_log"
LOG_SCHEMA = (
    "file_name string, file_hash string, target_table string, pipeline_run_id string, "
    "status string, rows_loaded bigint, ingestion_timestamp timestamp_ntz, error_message string"
)
SUCCESS = "SUCCESS"
FAILED = "FAILED"

# Accepted values for an order's status.
ORDER_STATUSES = ("completed", "pending", "cancelled")


class FieldType(Enum):
    """A field's data type. The enum value is the Spark SQL type."""

    INTEGER = "bigint"
    PRICE = "decimal(10,2)"
    DATE = "date"
    TEXT = "string"


@dataclass(frozen=True)
class Field:
    """A source column, described by ``meaning``. Cleaning lowercases it if ``fold_case`` is set."""

    name: str
    kind: FieldType = FieldType.TEXT
    fold_case: bool = False
    meaning: str = ""


@dataclass(frozen=True)
class Dataset:
    """A source entity: an integer business key followed by its attributes, in file order."""

    name: str
    fields: tuple[Field, ...]

    def __post_init__(self):
        if len(self.fields) < 2 or self.fields[0].kind is not FieldType.INTEGER:
            raise ValueError(
                f"{self.name} needs an integer key and at least one attribute."
            )

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def attributes(self) -> tuple[Field, ...]:
        return self.fields[1:]

    @property
    def typed_fields(self) -> list[Field]:
        """The non-text fields, which require parsing and can therefore be invalid."""
        return [field for field in self.fields if field.kind is not FieldType.TEXT]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attribute_names(self) -> list[str]:
        return self.columns[1:]

    @property
    def meanings(self) -> dict[str, str]:
        return {field.name: field.meaning for field in self.fields}

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def target_table(self) -> str:
        """The raw table name as recorded in the audit log."""
        return self.raw_table.upper()

    @property
    def raw_schema(self) -> str:
        columns_ddl = ", ".join(
            f"{field.name} {field.kind.value}" for field in self.fields
        )
        return f"{columns_ddl}, {LINEAGE_SCHEMA}"


CUSTOMERS = Dataset(
    "customers",
    (
        Field(
            "customer_id",
            FieldType.INTEGER,
            meaning="The account's number in the shop.",
        ),
        Field("first_name", meaning="The account holder's given name."),
        Field("last_name", meaning="The account holder's family name."),
        Field(
            "email",
            fold_case=True,
            meaning="A contact address, which accounts can share.",
        ),
        Field("country", meaning="Where the account holder lives."),
        Field("created_at", FieldType.DATE, meaning="The day of signing up."),
    ),
)
PRODUCTS = Dataset(
    "products",
    (
        Field(
            "product_id",
            FieldType.INTEGER,
            meaning="The product's number in the catalogue.",
        ),
        Field("product_name", meaning="What the catalogue calls it."),
        Field("category", meaning="The part of the catalogue that lists it."),
        Field(
            "price",
            FieldType.PRICE,
            meaning="The list price, which orders may depart from.",
        ),
    ),
)
ORDERS = Dataset(
    "orders",
    (
        Field("order_id", FieldType.INTEGER, meaning="The order's number in the shop."),
        Field(
            "customer_id",
            FieldType.INTEGER,
            meaning="The account that placed the order.",
        ),
        Field(
            "order_date",
            FieldType.DATE,
            meaning="The day on which the order was placed.",
        ),
        Field(
            "status",
            fold_case=True,
            meaning="Pending at first, then completed or cancelled.",
        ),
    ),
)
ORDER_ITEMS = Dataset(
    "order_items",
    (
        Field(
            "order_item_id",
            FieldType.INTEGER,
            meaning="The line's number, unique across orders.",
        ),
        Field(
            "order_id", FieldType.INTEGER, meaning="The order that the line belongs to."
        ),
        Field(
            "product_id", FieldType.INTEGER, meaning="The product that the line sells."
        ),
        Field("quantity", FieldType.INTEGER, meaning="How many units were ordered."),
        Field("unit_price", FieldType.PRICE, meaning="The price paid for one unit."),
    ),
)

# Load order: parent datasets come before the datasets that reference them.
DATASETS = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)

"""Builders for small test inputs: raw rows, CSV file drops and complete extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import DATASETS, Dataset
from starmill.session import create_small_dataframe
from starmill.sources.extract import LANDING_FILES, LANDING_LINES, SCHEMAS, table_path

START_TIME = datetime(2025, 1, 1)

HEADERS = {dataset.name: ",".join(dataset.columns) for dataset in DATASETS}

# A drop that passes every validation rule. Names and email addresses are fictitious.
VALID_DROP = {
    "customers": [
        "1,Ada,Lind,ada@example.com,Sweden,2025-01-02",
        "2,Bo,Okoro, BO@Example.com,Kenya ,2025-01-03",
    ],
    "products": ["10,Lamp,Decor,4.50", '11,"Kite, red",Toys,12.00'],
    "orders": ["100,1,2025-03-02,completed", "101,2,2025-03-03,pending"],
    "order_items": ["1000,100,10,2,4.50", "1001,100,11,1,12.00", "1002,101,10,1,4.00"],
}

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "string": pa.string(),
    "date": pa.date32(),
    "decimal(10,2)": pa.decimal128(10, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def at_hour(hour: float) -> datetime:
    return START_TIME + timedelta(hours=hour)


def version(*values, hour: float = 0, run: str = "run_a") -> tuple:
    """Build a raw row from a key and its attributes, loaded ``hour`` hours after ``START_TIME``."""
    return (*values, "export.csv", at_hour(hour), run)


def history(spark: SparkSession, dataset: Dataset, rows: Sequence[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, dataset.raw_schema)


def write_drop(folder: Path, **lines: Sequence[str]) -> str:
    """Write each named dataset's lines to a CSV file with its standard header."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, records in lines.items():
        text = "".join(f"{line}\n" for line in (HEADERS[name], *records))
        (folder / f"{name}.csv").write_text(text, encoding="utf-8")
    return str(folder)


def write_extract(
    folder: Path,
    drops: Sequence[dict[str, Sequence[str]]] = (),
    **tables: Sequence[tuple],
) -> str:
    """Write an extract. Each drop maps file paths to their lines, header first."""
    files, lines = [], []
    for drop_no, drop in enumerate(drops, start=1):
        for path, content in drop.items():
            file_id = len(files) + 1
            files.append(
                (file_id, drop_no, path, content[0] if content else None, START_TIME)
            )
            lines += [
                (len(lines) + n, file_id, text) for n, text in enumerate(content[1:])
            ]
    tables = {**tables, LANDING_FILES: files, LANDING_LINES: lines[::-1]}
    for name, ddl in SCHEMAS.items():
        fields = [field.split() for field in ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, ())
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), table_path(str(folder), name)
        )
    return str(folder)


def read_rows(extract: str, table_name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(table_path(extract, table_name)).to_pylist()
    ]

"""Row-by-row Python reference implementation of the loader and the incremental merge."""

from __future__ import annotations

import csv
import hashlib
import re
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import count

from starmill.datasets import (
    DATASETS,
    LOG_TABLE,
    ORDER_ITEMS,
    ORDERS,
    Dataset,
    Field,
    FieldType,
)
from starmill.sources.extract import LANDING_FILES, LANDING_LINES
from tests.builders import read_rows


def read_drops(extract_dir: str) -> dict[int, dict[str, str]]:
    """Return the contents of every archived file, keyed by drop number and path."""
    lines_by_file = defaultdict(list)
    for _, file_id, text in sorted(read_rows(extract_dir, LANDING_LINES)):
        lines_by_file[file_id].append(text)
    drops = defaultdict(dict)
    for file_id, drop_no, path, header, _ in read_rows(extract_dir, LANDING_FILES):
        content = [] if header is None else [header, *lines_by_file[file_id]]
        drops[drop_no][path] = "".join(f"{line}\n" for line in content)
    return dict(sorted(drops.items()))


def parse_field(text: str | None, field: Field):
    if text is None or field.kind is FieldType.TEXT:
        return text
    if field.kind is FieldType.DATE and re.fullmatch(
        r"\d{4}-\d\d-\d\d", text, re.ASCII
    ):
        return date.fromisoformat(text)
    if field.kind is FieldType.INTEGER and re.fullmatch(r"[+-]?\d+", text, re.ASCII):
        if -(2**63) <= int(text) < 2**63:
            return int(text)
    if field.kind is FieldType.PRICE and re.fullmatch(
        r"[+-]?\d+(\.\d+)?", text, re.ASCII
    ):
        price = Decimal(text).quantize(Decimal("0.01"), ROUND_HALF_UP)
        if abs(price) < 10**8:
            return price
    raise ValueError(text)


def clean_row(values: tuple, dataset: Dataset) -> tuple:
    def clean_value(value, field: Field):
        if not isinstance(value, str):
            return value
        return value.strip(" ").lower() if field.fold_case else value.strip(" ")

    return tuple(map(clean_value, values, dataset.fields))


class NaiveWarehouse:
    def __init__(self, extract_dir: str):
        self.raw = {
            dataset: read_rows(extract_dir, dataset.raw_table) for dataset in DATASETS
        }
        self.loaded = {
            row[1:3] for row in read_rows(extract_dir, LOG_TABLE) if row[4] == "SUCCESS"
        }
        self.merged_fact = []
        self._clock = (
            datetime(2100, 1, 1) + timedelta(seconds=tick) for tick in count()
        )

    def current(self, dataset: Dataset) -> dict:
        def sort_key(row: tuple) -> list:
            sort_values = (*row[-2:], *clean_row(row, dataset), *row[:-2])
            return [(value is not None, value) for value in sort_values]

        return {row[0]: row for row in sorted(self.raw[dataset], key=sort_key)}

    def append(self, dataset: Dataset, content: str) -> list[tuple] | None:
        """Load one file and return the appended records, or None if any value fails to parse."""
        num_fields = len(dataset.fields)
        latest_by_key = self.current(dataset)
        appended = []
        lines = [line for line in content.split("\n")[1:] if line.strip(" \t")]
        for fields in csv.reader(lines):
            raw_values = (fields + [""] * num_fields)[:num_fields]
            try:
                record = tuple(
                    parse_field(text or None, f)
                    for text, f in zip(raw_values, dataset.fields)
                )
            except ValueError:
                return None
            existing = latest_by_key.get(record[0]) if record[0] is not None else None
            if not existing or raw_values[1:] != [
                "" if v is None else str(v) for v in existing[1:num_fields]
            ]:
                appended.append(record)
        lineage = (dataset.file_name, next(self._clock), "run")
        self.raw[dataset] += [record + lineage for record in appended]
        return appended

    def ingest(
        self, files: dict[str, str], stop_at: Dataset | None = None
    ) -> list[tuple]:
        """Run ingestion once and return ``(dataset, hash, appended records)`` per load attempt.

        The run stops after loading the ``stop_at`` dataset, without logging that load.
        """
        attempts = []
        for dataset in DATASETS:
            if (content := files.get(dataset.file_name)) is None:
                continue
            idempotency_key = (
                hashlib.sha256(content.encode()).hexdigest(),
                dataset.target_table,
            )
            if idempotency_key in self.loaded:
                continue
            appended = self.append(dataset, content)
            attempts.append((dataset, idempotency_key[0], appended))
            if appended is None or dataset == stop_at:
                break
            self.loaded.add(idempotency_key)
        return attempts

    def merge_fact(self) -> None:
        """Upsert order lines loaded after the watermark into the fact table.

        Each row is ``(item id, order id, customer id, product id, date, load time)``.
        """
        orders = self.current(ORDERS)
        watermark = max((line[-1] for line in self.merged_fact), default=datetime.min)
        order_lines = [
            (item[0], item[1], order[1], item[2], order[2], max(item[-2], order[-2]))
            for item in self.current(ORDER_ITEMS).values()
            if item[1] is not None and (order := orders.get(item[1]))
        ]
        upserts = [line for line in order_lines if line[-1] > watermark]
        upsert_ids = {line[0] for line in upserts} - {None}
        self.merged_fact = [
            line for line in self.merged_fact if line[0] not in upsert_ids
        ] + upserts

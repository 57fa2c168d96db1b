"""Lineage metadata for raw rows: source file, load timestamp and run ID."""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame

from starmill.datasets import INGESTED_AT, RUN_ID, SOURCE_FILE
from starmill.functions.columns import literal

TIMESTAMP_INCREMENT = timedelta(microseconds=1)


@dataclass(frozen=True)
class Lineage:
    """Lineage metadata shared by all rows of a file load."""

    source_file: str
    loaded_at: datetime
    run_id: str

    def stamp(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*",
            f"{literal(self.source_file)} AS {SOURCE_FILE}",
            f"{literal(self.loaded_at)} AS {INGESTED_AT}",
            f"{literal(self.run_id)} AS {RUN_ID}",
        )


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def new_run_id() -> str:
    """Generate a unique ID that sorts by start time, e.g. ``run_20260105_031500_9f2c41aa``."""
    return f"run_{utc_now():%Y%m%d_%H%M%S}_{secrets.token_hex(4)}"


def make_monotonic_clock(
    stored_timestamps: Iterable[datetime | None],
) -> Iterator[datetime]:
    """Yield the current UTC time, adjusted to strictly increase and exceed ``stored_timestamps``.

    The load timestamp determines which version is current and what an incremental merge picks up,
    so a new row must never tie with an existing one, even if the system clock moves backwards.
    """
    latest = max(filter(None, stored_timestamps), default=datetime.min)
    while True:
        latest = max(utc_now(), latest + TIMESTAMP_INCREMENT)
        yield latest

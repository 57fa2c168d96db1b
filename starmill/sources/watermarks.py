"""High watermarks: a table's latest load time, stored in its commit metadata to avoid a scan."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

from starmill.operators.versions import newest_load
from starmill.sources.table import Table

_WATERMARK_KEY = "newest_load"


def build_watermark_metadata(*load_times: datetime | None) -> dict:
    """Build commit metadata that records the latest of ``load_times`` as the table's watermark."""
    watermark = max(filter(None, load_times), default=None)
    return {_WATERMARK_KEY: watermark and watermark.isoformat()}


def read_watermark(table: Table) -> datetime | None:
    watermark_iso = table.notes().get(_WATERMARK_KEY)
    return watermark_iso and datetime.fromisoformat(watermark_iso)


def watermark_of(table: Table) -> datetime | None:
    """Return the table's latest load time, or None if the table is missing or empty.

    If the last commit has no watermark (e.g. a clone or rollback), compute it once and store it.
    """
    snapshot = table.contents()
    if snapshot and snapshot.folders and _WATERMARK_KEY not in snapshot.notes:
        metadata = build_watermark_metadata(newest_load([snapshot.read(table.spark)]))
        table.point_at(replace(snapshot, notes={**snapshot.notes, **metadata}))
    return read_watermark(table)

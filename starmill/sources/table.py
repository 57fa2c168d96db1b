"""Parquet tables with atomic commits.

Overwriting a Parquet folder deletes the old rows before the new ones exist, and a plain append
can expose partial results. Each write therefore goes to a new folder and is committed by atomically
replacing a pointer file that lists the table's folders::

    <table>/data/<id>/part-*.parquet
    <table>/pointer.json

An interrupted job leaves an orphaned folder that the pointer does not reference. Writes never
delete or modify committed files, so a DataFrame stays valid across later commits. Cleanup is
a separate job. A table supports one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from starmill.functions.columns import quote_identifier, comma_join
from starmill.session import rows_to_arrow, create_small_dataframe
from starmill.sources.filesystem import (
    FileSystem,
    compressed_parquet_writer,
    escape_glob,
)


def schema_of(df: DataFrame) -> str:
    return comma_join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in df.dtypes
    )


@dataclass(frozen=True)
class Contents:
    """A schema, its Parquet folders and commit metadata (``notes``), such as a batch ID."""

    schema: str
    folders: list[str] = field(default_factory=list)
    notes: dict = field(default_factory=dict)

    def read(
        self, spark: SparkSession, folders: Sequence[str] | None = None
    ) -> DataFrame:
        """Read the whole snapshot, or only the given ``folders``."""
        paths = [
            escape_glob(path) for path in (self.folders if folders is None else folders)
        ]
        if not paths:
            return create_small_dataframe(spark, [], self.schema)
        return spark.read.schema(self.schema).parquet(*paths)


class Table:
    """The table stored under ``location``, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.files = FileSystem(spark, location)
        self.location = self.files.qualify(location)
        self.data_location = f"{self.location}/data"
        self._pointer = f"{self.location}/pointer.json"

    def contents(self) -> Contents | None:
        """Return the current snapshot, or None if the table has never been written."""
        if not self.exists():
            return None
        return Contents(**json.loads(self.files.first_line(self._pointer)))

    def exists(self) -> bool:
        return self.files.exists(self._pointer)

    def notes(self) -> dict:
        """Return the metadata of the latest commit."""
        snapshot = self.contents()
        return snapshot.notes if snapshot else {}

    def read(self) -> DataFrame:
        """Read the latest committed snapshot."""
        snapshot = self.contents()
        if snapshot is None:
            raise FileNotFoundError(f"No table has been written to {self.location}")
        return snapshot.read(self.spark)

    def stage(self, data: DataFrame | Contents) -> Contents:
        """Write ``data`` to a new folder without committing it. A snapshot is returned as is."""
        if isinstance(data, Contents):
            return data
        folder = self._new_folder()
        compressed_parquet_writer(data).mode("append").parquet(folder)
        return Contents(schema_of(data), [folder])

    def stage_partitions(self, df: DataFrame, column: str) -> Contents:
        """Stage ``df`` partitioned by a helper ``column``, which is excluded from the schema."""
        folder = self._new_folder()
        compressed_parquet_writer(df).mode("append").partitionBy(column).parquet(folder)
        names = [
            name for name in self.files.names(folder) if name.startswith(f"{column}=")
        ]
        return Contents(
            schema_of(df.drop(column)), [f"{folder}/{name}" for name in names]
        )

    def stage_few(self, rows: Sequence[Sequence], schema: str) -> Contents:
        """Stage a few rows, such as a log entry, from the driver to avoid running a Spark job."""
        folder = self._new_folder()
        buffer = pa.BufferOutputStream()
        pq.write_table(rows_to_arrow(rows, schema), buffer)
        self.files.write_new(
            f"{folder}/part-00000.parquet", buffer.getvalue().to_pybytes()
        )
        return Contents(schema, [folder])

    def replace(self, data: DataFrame | Contents, notes: dict | None = None) -> Table:
        """Overwrite the table with ``data``. Readers see the old snapshot until the commit.

        Passing another table's snapshot creates a zero-copy clone and leaves its files unchanged.
        """
        return self.point_at(replace(self.stage(data), notes=notes or {}))

    def append(self, data: DataFrame | Contents, notes: dict | None = None) -> Table:
        """Append ``data``, creating the table if it does not exist."""
        staged = self.stage(data)
        return self.exchange(self.contents(), (), staged, notes)

    def exchange(
        self,
        base: Contents | None,
        old_folders: Collection[str],
        staged: Contents,
        notes: dict | None = None,
    ) -> Table:
        """Replace ``old_folders`` with staged ones. Fail if the table changed since ``base``."""
        if self.contents() != base:
            raise RuntimeError(
                f"Another job has written to {self.location} in the meantime."
            )
        if base and staged.schema != base.schema:
            raise ValueError(
                f"{self.location} holds ({base.schema}), not ({staged.schema})"
            )
        removed = set(old_folders)
        retained = [
            folder for folder in (base.folders if base else ()) if folder not in removed
        ]
        return self.point_at(
            Contents(staged.schema, [*retained, *staged.folders], notes or {})
        )

    def point_at(self, snapshot: Contents) -> Table:
        """Commit ``snapshot`` by atomically overwriting the pointer file."""
        self.files.overwrite(self._pointer, json.dumps(asdict(snapshot)).encode())
        return self

    def discard(self, staged: Contents) -> None:
        """Delete a snapshot staged by this instance, except for folders the table references."""
        for folder in set(staged.folders) - self._needed():
            self.files.remove_own_folder(folder)

    def tidy(self) -> None:
        """Delete folders written by this instance that the table no longer references.

        This never runs automatically, since it breaks queries still reading an earlier snapshot.
        """
        self.files.remove_own_folders(keep=self._needed())

    def unused_folders(self) -> list[str]:
        """List superseded and orphaned folders, safe to delete once no job or reader uses them."""
        current = set(self._folders())
        referenced = self._needed()
        folders = [
            f"{self.data_location}/{name}"
            for name in self.files.names(self.data_location)
        ]
        partitions = [
            entry.path
            for folder in referenced.intersection(folders) - current
            for entry in self.files.entries(folder)
            if entry.is_folder
        ]
        return sorted({*folders, *partitions} - referenced)

    def _folders(self) -> list[str]:
        snapshot = self.contents()
        return snapshot.folders if snapshot else []

    def _needed(self) -> set[str]:
        """Return the current snapshot's folders and their parents."""
        folders = self._folders()
        return {*folders, *(folder.rpartition("/")[0] for folder in folders)}

    def _new_folder(self) -> str:
        return self.files.make_folder(f"{self.data_location}/{uuid.uuid4().hex}")

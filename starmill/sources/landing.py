"""File discovery in the landing area. A drop is one delivery, identified by its folder name."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import SparkSession

from starmill.datasets import DATASETS, Dataset
from starmill.sources.filesystem import FileEntry, FileSystem, base_name


@dataclass(frozen=True)
class LandedFile:
    """A file in a drop. ``name`` is its relative path, and ``dataset`` is its target dataset."""

    drop: str
    name: str
    path: str
    size: int
    dataset: Dataset | None = None


def get_drop_name(spark: SparkSession, folder: str) -> str:
    return base_name(FileSystem(spark, folder).qualify(folder))


def list_dataset_files(
    spark: SparkSession, folders: Iterable[str], datasets: Sequence[Dataset] = DATASETS
) -> list[LandedFile]:
    """List the files to ingest, in load order.

    Only files named exactly ``<dataset>.csv`` at the top level of a folder are included.
    """
    landed_files = []
    for folder in folders:
        drop = get_drop_name(spark, folder)
        entries = FileSystem(spark, folder).entries(folder)
        files_by_name = {entry.name: entry for entry in entries if not entry.is_folder}
        landed_files += [
            LandedFile(drop, entry.name, entry.path, entry.size, dataset)
            for dataset in datasets
            if (entry := files_by_name.get(dataset.file_name))
        ]
    return landed_files


def list_all_files(spark: SparkSession, folders: Iterable[str]) -> list[LandedFile]:
    """Recursively list all files in ``folders``, regardless of name."""
    landed_files = []
    for folder in folders:
        fs = FileSystem(spark, folder)
        root = fs.qualify(folder)
        landed_files += [
            LandedFile(
                base_name(root),
                entry.path.removeprefix(f"{root}/"),
                entry.path,
                entry.size,
            )
            for entry in _walk(fs, root)
        ]
    return landed_files


def _walk(fs: FileSystem, folder: str) -> Iterator[FileEntry]:
    for entry in fs.entries(folder):
        yield from _walk(fs, entry.path) if entry.is_folder else [entry]

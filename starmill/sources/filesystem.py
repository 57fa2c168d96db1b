"""File metadata operations on any storage that the Spark session is configured for."""

from __future__ import annotations

import re
import uuid
from collections.abc import Collection, Iterator
from contextlib import closing
from dataclasses import dataclass
from functools import cache, partial
from urllib.parse import quote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

# URI schemes of object stores, where uploads are atomic but renames are not.
_OBJECT_STORES = ("s3", "s3a", "gs")


@dataclass(frozen=True)
class FileEntry:
    """A file or folder, with its fully qualified path."""

    path: str
    size: int
    is_folder: bool

    @property
    def name(self) -> str:
        return base_name(self.path)


def base_name(path: str) -> str:
    return path.rstrip("/").rsplit("/", 1)[-1]


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark reads a path such as ``export [2]`` literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def compressed_parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Zstandard Parquet v2 writer, which delta-encodes ascending IDs and timestamps."""
    return df.write.option("compression", "zstd").option("parquet.writer.version", "v2")


def write_and_read_back(
    spark: SparkSession, new_folder: str, df: DataFrame
) -> DataFrame:
    """Write ``df`` as Parquet to a newly created folder and return a DataFrame that reads it."""
    compressed_parquet_writer(df).mode("append").parquet(new_folder)
    return spark.read.schema(df.schema).parquet(escape_glob(new_folder))


def to_arrow_uri(path: str) -> str:
    """Convert a qualified path to a ``pyarrow.fs`` URI, for tasks that stream files directly."""
    scheme, rest = path.split(":", 1)
    return f"{'s3' if scheme == 's3a' else scheme}:{quote(rest, safe='/:@')}"


@cache
def _java(jvm, class_name: str, method: str | None = None):
    """Look up a JVM class or static method. Cached because each lookup is a JVM round trip."""
    java_class = getattr(jvm, class_name)
    return getattr(java_class, method) if method else java_class


class FileSystem:
    """Wraps the Hadoop file system for ``location``. Can delete only folders that it created."""

    def __init__(self, spark: SparkSession, location: str):
        sc = spark.sparkContext
        self._java = partial(_java, sc._jvm)
        self._new_array = sc._gateway.new_array
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(sc._jsc.hadoopConfiguration())
        self._made: set[str] = set()

    def qualify(self, path: str) -> str:
        """Return the fully qualified form of ``path``, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def entries(self, folder: str) -> list[FileEntry]:
        """List the direct children of ``folder``, sorted by name."""
        if not self.exists(folder):
            raise FileNotFoundError(f"No such folder: {folder}")
        entries = [
            FileEntry(
                status.getPath().toString(), status.getLen(), status.isDirectory()
            )
            for status in self._fs.listStatus(self._path(folder))
        ]
        return sorted(entries, key=lambda entry: entry.path)

    def names(self, folder: str) -> list[str]:
        """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
        statuses = (
            self._fs.listStatus(self._path(folder)) if self.exists(folder) else ()
        )
        return sorted(status.getPath().getName() for status in statuses)

    def lines(self, path: str) -> Iterator[str]:
        """Yield the lines of a UTF-8 file, one JVM call each. Use only for the first few lines."""
        decoder = self._java("java.io.InputStreamReader")(
            self._fs.open(self._path(path)), "UTF-8"
        )
        with closing(self._java("java.io.BufferedReader")(decoder)) as reader:
            yield from iter(reader.readLine, None)

    def first_line(self, path: str) -> str:
        with closing(self.lines(path)) as lines:
            return next(lines, "")

    def write_new(self, path: str, content: bytes) -> None:
        """Atomically create a small file, failing if it already exists."""
        self.move(self._draft(self._fs, path, content), path)

    def overwrite(self, path: str, content: bytes) -> None:
        """Atomically create or overwrite a small file, so readers never see a partial write."""
        target = self._path(path)
        scheme = self._fs.getUri().getScheme()
        if scheme in _OBJECT_STORES:
            with closing(self._fs.create(target, True)) as stream:
                stream.write(content)
        elif scheme == "file":
            # Bypass checksums: a checksum sidecar cannot be renamed atomically with its file.
            raw_fs = self._fs.getRawFileSystem()
            if not raw_fs.rename(
                self._path(self._draft(raw_fs, path, content)), target
            ):
                raise OSError(f"Could not update {path}")
        else:
            rename_enum = self._java("org.apache.hadoop.fs.Options$Rename")
            options = self._new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            get_context = self._java(
                "org.apache.hadoop.fs.FileContext", "getFileContext"
            )
            temp_path = self._path(self._draft(self._fs, path, content))
            get_context(self._fs.getUri(), self._fs.getConf()).rename(
                temp_path, target, options
            )

    def make_folder(self, path: str, temporary: bool = False) -> str:
        """Create a folder, failing if it exists. A ``temporary`` folder is deleted on JVM exit."""
        folder = self._fs.makeQualified(self._path(path))
        if self._fs.exists(folder):
            raise FileExistsError(path)
        self._fs.mkdirs(folder)
        if temporary:
            self._fs.deleteOnExit(folder)
        qualified_path = folder.toString()
        self._made.add(qualified_path)
        return qualified_path

    def remove_own_folder(self, folder: str) -> None:
        """Delete a folder created by this instance's ``make_folder``; raise for any other."""
        if folder not in self._made:
            raise PermissionError(f"{folder} was not made here.")
        self._fs.delete(self._path(folder), True)
        self._fs.cancelDeleteOnExit(self._path(folder))
        self._made.remove(folder)

    def remove_own_folders(self, keep: Collection[str] = ()) -> None:
        """Delete all folders created by this instance's ``make_folder``, except ``keep``."""
        for folder in self._made.difference(keep):
            self.remove_own_folder(folder)

    def move(self, source: str, target: str) -> None:
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")

    def _draft(self, fs, path: str, content: bytes) -> str:
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with closing(fs.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        return temp_path

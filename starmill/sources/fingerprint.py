"""Content hashes of landed files."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from starmill.session import create_partition_per_row
from starmill.sources.filesystem import to_arrow_uri
from starmill.sources.landing import LandedFile

CHUNK_BYTES = 8 << 20

_FILE_SCHEMA = "drop string, file_path string, size_bytes bigint"


def compute_fingerprints(
    spark: SparkSession, files: Sequence[LandedFile], chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``drop, file_path, size_bytes, file_hash`` (lowercase hex SHA-256) for each file.

    Each file is streamed in chunks by its own task. Spark's ``binaryFile`` source is
    unsuitable: it loads whole files into memory, is limited to 2 GiB and skips empty files.
    """

    def hash_files(batches):
        for batch in batches:
            hashes = []
            for uri in batch["uri"].to_pylist():
                fs, path = arrow_fs.FileSystem.from_uri(uri)
                digest = hashlib.sha256()
                with fs.open_input_stream(path, compression=None) as stream:
                    for chunk in iter(lambda: stream.read(chunk_bytes), b""):
                        digest.update(chunk)
                hashes.append(digest.hexdigest())
            hash_column = pa.array(hashes, pa.string())
            yield batch.drop_columns("uri").append_column("file_hash", hash_column)

    file_rows = [
        (file.drop, file.name, file.size, to_arrow_uri(file.path)) for file in files
    ]
    return create_partition_per_row(
        spark, file_rows, f"{_FILE_SCHEMA}, uri string"
    ).mapInArrow(hash_files, f"{_FILE_SCHEMA}, file_hash string")

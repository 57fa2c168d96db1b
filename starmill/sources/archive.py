"""Restore the files of an archived landing area from its two archive tables."""

from __future__ import annotations

import shutil
import uuid
from pathlib import PurePosixPath

from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession

from starmill.session import create_scratch_folder, create_partition_per_row
from starmill.sources.extract import LANDING_FILES, LANDING_LINES, read_table
from starmill.sources.filesystem import FileSystem, to_arrow_uri, base_name
from starmill.sources.landing import LandedFile, list_dataset_files

COPY_BYTES = 8 << 20


def restore_drops(files: DataFrame, lines: DataFrame, landing_area: str) -> list[str]:
    """Restore each drop to a new folder under ``landing_area``; return them in arrival order.

    Each file contains its header and then its lines ordered by ``line_id``, all LF-terminated. A
    null header produces an empty file. Lines are range-partitioned, so large files are sorted and
    encoded in parallel. One task per file then only has to concatenate the part files.
    """
    spark = files.sparkSession
    fs = FileSystem(spark, landing_area)
    file_rows = files.select("file_id", "drop_no", "file_path", "header_line").collect()
    drop_numbers = sorted({file.drop_no for file in file_rows})
    folders = {
        drop_no: fs.make_folder(f"{landing_area}/{drop_no:06d}")
        for drop_no in drop_numbers
    }
    parts_dir = f"{create_scratch_folder(spark, 'parts')}/lines"
    (
        lines.orderBy("file_id", "line_id")
        .select("file_id", "line_text")
        .write.partitionBy("file_id")
        .text(parts_dir)
    )
    file_specs = [
        (
            to_arrow_uri(f"{folders[drop_no]}/{_validate_relative_path(file_path)}"),
            to_arrow_uri(f"{parts_dir}/file_id={file_id}"),
            header,
        )
        for file_id, drop_no, file_path, header in file_rows
    ]
    _assemble_files(
        create_partition_per_row(
            spark, file_specs, "target string, parts string, header string"
        ),
        drafts_uri=to_arrow_uri(fs.qualify(f"{landing_area}/.drafts")),
    )
    return list(folders.values())


def restore_extract(spark: SparkSession, extract: str, landing_area: str) -> list[str]:
    files, lines = (
        read_table(spark, extract, name) for name in (LANDING_FILES, LANDING_LINES)
    )
    return restore_drops(files, lines, landing_area)


def restore_scratch_drops(spark: SparkSession, extract: str) -> list[str]:
    """Restore the landing area of an extract into scratch storage."""
    return restore_extract(spark, extract, create_scratch_folder(spark, "landing"))


def restore_scratch_files(spark: SparkSession, extract: str) -> list[LandedFile]:
    """Restore the landing area of an extract and list its dataset files."""
    return list_dataset_files(spark, restore_scratch_drops(spark, extract))


def parse_drop_number(folder: str) -> int:
    """Parse the archive's drop number from a restored drop's folder path or name."""
    return int(base_name(folder))


def with_drop_numbers(df: DataFrame) -> DataFrame:
    """Replace the ``drop`` column of restored drop names with a leading ``drop_no`` column."""
    return df.selectExpr("CAST(drop AS INT) AS drop_no", "* EXCEPT (drop)")


def _validate_relative_path(file_path: str) -> str:
    path = PurePosixPath(file_path)
    if path.is_absolute() or ".." in path.parts or not path.parts:
        raise ValueError(
            f"The archived path {file_path!r} does not lie within its drop."
        )
    return file_path


def _assemble_files(file_specs: DataFrame, drafts_uri: str) -> None:
    def copy_parts(parts_uri, out):
        fs, folder = arrow_fs.FileSystem.from_uri(parts_uri)
        file_infos = fs.get_file_info(
            arrow_fs.FileSelector(folder, allow_not_found=True)
        )
        part_paths = [
            info.path for info in file_infos if info.base_name.startswith("part-")
        ]
        for part_path in sorted(part_paths, key=lambda path: (len(path), path)):
            with fs.open_input_stream(part_path, compression=None) as source:
                shutil.copyfileobj(source, out, COPY_BYTES)

    def write_files(batches):
        fs, temp_dir = arrow_fs.FileSystem.from_uri(drafts_uri)
        fs.create_dir(temp_dir)
        for batch in batches:
            for spec in batch.to_pylist():
                # Each attempt writes its own temp file, so failed or retried tasks are safe.
                temp_path = f"{temp_dir}/{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path, compression=None) as out:
                    if spec["header"] is not None:
                        out.write(f"{spec['header']}\n".encode())
                        copy_parts(spec["parts"], out)
                _, target = arrow_fs.FileSystem.from_uri(spec["target"])
                fs.create_dir(str(PurePosixPath(target).parent))
                fs.move(temp_path, target)
            yield batch.select(["target"])

    file_specs.mapInArrow(write_files, "target string").collect()

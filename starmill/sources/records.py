"""Read landed CSV files as text records.

Files are UTF-8 with one header line and one record per line, so Spark can split a large file across
tasks. Quoted fields may contain commas and doubled quotes; backslash is not an escape character.
Values are not trimmed. Empty and missing fields are null, extra fields are dropped, and lines
containing only spaces and tabs are skipped.

All jobs read the files as lines and parse them in SQL. Spark's CSV source would silently skip a
line of control characters, and fail on a record with too many fields.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass
from itertools import islice

from pyspark.sql import DataFrame, SparkSession

from starmill.datasets import Dataset
from starmill.functions.columns import comma_join, literal, to_aliased_columns, record
from starmill.operators.sets import union_all
from starmill.session import materialize, create_small_dataframe
from starmill.sources.filesystem import FileSystem, escape_glob
from starmill.sources.landing import LandedFile

NOT_BLANK = r"btrim(line_text, ' \t') != ''"

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
# A field and its trailing comma. Possessive quantifiers never backtrack, so any length is safe.
_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'
_LINES_SCHEMA = (
    "drop string, file_name string, split bigint, row_id bigint, line_text string"
)


@dataclass(frozen=True)
class FileLayout:
    """Files of one dataset with the same header, which can be read together."""

    dataset: Dataset
    header: tuple[str | None, ...]
    files: tuple[LandedFile, ...]

    @property
    def columns(self) -> list[str]:
        """Positional column names, used because header names may be blank or duplicated."""
        return positional_names(len(self.header))

    def column_for(self, name: str) -> str | None:
        """Return the first positional column whose header is exactly ``name``, or None."""
        return self.columns[self.header.index(name)] if name in self.header else None

    def read(self, spark: SparkSession) -> DataFrame:
        """Read the files as ``drop`` followed by one string column per header field."""
        return _read_fields(spark, self.files, self.columns)


def positional_names(num_columns: int) -> list[str]:
    return [f"field_{position}" for position in range(1, max(num_columns, 1) + 1)]


def text_schema(columns: Sequence[str]) -> str:
    return comma_join(f"{column} string" for column in columns)


def group_by_layout(
    spark: SparkSession, files: Sequence[LandedFile]
) -> list[FileLayout]:
    """Group files by dataset and header, reading only the first line of each."""
    _require_distinct_files(files)
    groups = defaultdict(list)
    for file in files:
        groups[file.dataset, _read_header(spark, file)].append(file)
    return [
        FileLayout(dataset, header, tuple(group))
        for (dataset, header), group in groups.items()
    ]


def read_by_position(
    spark: SparkSession, files: Sequence[LandedFile], dataset: Dataset
) -> DataFrame:
    """Read the dataset's files as ``drop`` followed by the dataset's columns as strings.

    Fields are mapped to columns by position, ignoring the header.
    """
    return _read_fields(
        spark, [file for file in files if file.dataset == dataset], dataset.columns
    )


def read_records(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Return ``drop, file_name, line_text`` for each line, excluding headers and blank lines."""
    records_df = _read_lines(spark, files).filter(f"row_id > 0 AND {NOT_BLANK}")
    return records_df.select("drop", "file_name", "line_text")


def read_numbered_lines(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Return every line as ``drop, file_name, line_no, line_text``, with the header as line 1.

    Each task numbers the lines of its own file split. Only per-split line counts are shuffled
    to compute the offsets within each file, so no file has to pass through a single task.
    """
    lines_df = materialize(_read_lines(spark, files))
    split_keys = ["drop", "file_name", "split"]
    running_count = "sum(count(*)) OVER (PARTITION BY drop, file_name ORDER BY split)"
    offsets_df = lines_df.groupBy(*split_keys).agg(
        *to_aliased_columns(shift=f"{running_count} - max(row_id)")
    )
    return lines_df.join(materialize(offsets_df), split_keys).selectExpr(
        "drop", "file_name", "row_id + shift AS line_no", "line_text"
    )


def with_fields(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``line_text`` and add its leading fields as the given string ``columns``.

    Both steps use single-row generators so that a later filter does not re-evaluate them for
    every column reference.
    """
    fields_expr = f"""IF(contains(line_text, '"'),
        regexp_extract_all(line_text || ',', {literal(_FIELD_PATTERN)}),
        split(line_text, ',', {len(columns) + 1}))"""

    def build_value_expr(position: int) -> str:
        field = f"get(_fields, {position})"
        is_quoted = f"""startswith({field}, '"') AND endswith({field}, '"') AND {field} != '"'"""
        unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
        return (
            f"""IF({field} IN ('', '""'), NULL, IF({is_quoted}, {unquoted}, {field}))"""
        )

    struct_expr = record(
        **{column: build_value_expr(i) for i, column in enumerate(columns)}
    )
    split_df = records_df.selectExpr("*", f"explode(array({fields_expr})) AS _fields")
    return split_df.selectExpr("* EXCEPT (_fields)", f"inline(array({struct_expr}))")


def read_first_record(spark: SparkSession, file: LandedFile) -> tuple[str | None, ...]:
    """Return the fields of the first record, if any, without reading the rest of the file."""
    with closing(FileSystem(spark, file.path).lines(file.path)) as lines:
        return next(filter(None, map(_parse_csv_line, islice(lines, 1, None))), ())


def _read_fields(
    spark: SparkSession, files: Sequence[LandedFile], columns: Sequence[str]
) -> DataFrame:
    return with_fields(read_records(spark, files), columns).drop(
        "file_name", "line_text"
    )


def _read_lines(spark: SparkSession, files: Sequence[LandedFile]) -> DataFrame:
    """Read all lines, scanning each file separately so that its header has ``row_id`` 0."""
    _require_distinct_files(files)
    scans = [
        spark.read.text(escape_glob(file.path)).selectExpr(
            f"{literal(file.drop)} AS drop",
            f"{literal(file.name)} AS file_name",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS row_id",
            "make_valid_utf8(value) AS line_text",
        )
        for file in files
    ]
    return union_all(scans or [create_small_dataframe(spark, [], _LINES_SCHEMA)])


def _require_distinct_files(files: Sequence[LandedFile]) -> None:
    if len({(file.drop, file.name) for file in files}) < len(files):
        raise ValueError(
            "Drops that are read together need folders with different names."
        )


def _read_header(spark: SparkSession, file: LandedFile) -> tuple[str | None, ...]:
    return _parse_csv_line(
        FileSystem(spark, file.path)
        .first_line(file.path)
        .removeprefix(_BYTE_ORDER_MARK)
    )


def _parse_csv_line(line: str) -> tuple[str | None, ...]:
    def unquote(field: str) -> str | None:
        is_quoted = len(field) > 1 and field[0] == field[-1] == '"'
        return (field[1:-1].replace('""', '"') if is_quoted else field) or None

    return (
        tuple(map(unquote, re.findall(_FIELD_PATTERN, f"{line},")))
        if line.strip(" \t")
        else ()
    )

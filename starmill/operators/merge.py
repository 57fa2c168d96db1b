"""Upserts into a table that is range-partitioned by its key."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, lit, xxhash64

from starmill.operators import key_ranges
from starmill.operators.joins import skew_join
from starmill.operators.key_ranges import KeyRanges
from starmill.session import configured, create_small_dataframe
from starmill.sources.table import Contents, Table, schema_of

# Partition ``_range17=5`` holds the keys where ``key >> 17 == 5``. The partition for null keys has
# a non-numeric value.
_PARTITION = re.compile(r"/_range(?P<bits>\d+)=(?:(?P<number>-?\d+)|\w+)$")

# A piece is the rows of one range in one file. Pieces at least this large skip the shuffle.
MIN_PIECE_ROWS = 8192
# Bounds driver memory usage. Pieces beyond this limit are shuffled.
MAX_PIECES = 100_000
# A partition file holds one range, so one at least this size is a large piece; no count is needed.
MIN_WHOLE_FILE_BYTES = 128 << 10

_FILE = "_file"
# Each task sorts its entire input, which takes about 20 times the file size in memory.
_SMALL_SPLITS = ("spark.sql.files.maxPartitionBytes", "24m")


def upsert_rows(
    existing: DataFrame,
    rows: DataFrame,
    delete_keys: DataFrame,
    nulls_match: bool = False,
) -> DataFrame:
    """Return ``rows`` plus the ``existing`` rows whose key is not in ``delete_keys``."""
    return skew_join(
        existing, delete_keys, delete_keys.columns, "anti", nulls_match
    ).unionByName(rows)


def merge(
    table: Table,
    rows: DataFrame,
    key: str,
    *,
    also_remove: DataFrame | None = None,
    nulls_match: bool = False,
    notes: dict | None = None,
    before_commit: Callable[[], None] | None = None,
) -> None:
    """Upsert ``rows`` on an integer ``key``, replacing all existing rows with a matching key.

    Existing rows with a key in ``also_remove`` are deleted even if ``rows`` has no replacement.
    Null keys match only if ``nulls_match`` is set. ``notes`` is metadata committed with the rows.
    ``before_commit`` runs after all data is staged but before it becomes visible, and can raise
    to abort the merge.

    Only partitions with an affected key are read and rewritten. IDs increase over time, so recent
    changes touch few partitions. ``rows`` is read more than once; materialize it if it is costly.
    """
    spark = table.spark
    base_snapshot = table.contents()
    snapshot = base_snapshot or Contents(schema_of(rows))
    range_starts = _parse_range_starts(snapshot.folders)
    delete_keys = rows.select(key)
    if also_remove is not None:
        delete_keys = delete_keys.union(also_remove.select(key))
    changed_keys = affected = KeyRanges.of(
        delete_keys, _choose_range_bits(range_starts)
    )
    # Data written without range partitioning is partitioned by the next merge.
    if unpartitioned := [
        folder for folder in snapshot.folders if folder not in range_starts
    ]:
        affected = KeyRanges.of(
            delete_keys.union(snapshot.read(spark, unpartitioned).select(key)),
            changed_keys.bits,
        )
    to_rewrite = [
        *unpartitioned,
        *(folder for folder, start in range_starts.items() if affected.reaches(start)),
    ]
    pieces = rows_to_count = _with_file_hash(rows)
    whole_files = None
    if to_rewrite:
        large_files, other_files = _split_by_file_size(
            snapshot.read(spark, to_rewrite), partitioned=not unpartitioned
        )
        # Include the replaced rows so that the counting pass does not need the anti join.
        rows_to_count = other_files.unionByName(pieces)
        pieces = changed_keys.lacking(other_files, nulls_match).unionByName(pieces)
        whole_files = changed_keys.lacking(large_files, nulls_match)
    large_pieces = _find_large_pieces(rows_to_count, key, affected.bits)
    staged = _stage_ranges(table, pieces, key, affected.bits, large_pieces, whole_files)
    if before_commit:
        before_commit()
    table.exchange(base_snapshot, to_rewrite, staged, notes)


def rebuild(table: Table, rows: DataFrame, key: str, notes: dict | None = None) -> None:
    """Overwrite the table with ``rows``, partitioned for later merges. Reads ``rows`` twice."""
    bits = KeyRanges.of(rows.select(key)).bits
    pieces = _with_file_hash(rows)
    table.replace(
        _stage_ranges(table, pieces, key, bits, _find_large_pieces(pieces, key, bits)),
        notes,
    )


def compact_table(table: Table, key: str) -> None:
    """Compact appended folders into the table's range partitions without changing any rows."""
    snapshot = table.contents()
    if snapshot and len(_parse_range_starts(snapshot.folders)) < len(snapshot.folders):
        merge(table, snapshot.read(table.spark, folders=()), key, notes=snapshot.notes)


def _with_file_hash(rows: DataFrame) -> DataFrame:
    """Add a hash of the source file name as ``_FILE``, or null if ``rows`` is not a file scan."""
    try:
        return rows.withColumn(
            _FILE, xxhash64(rows.metadataColumn("_metadata").file_name)
        )
    except AnalysisException:
        return rows.withColumn(_FILE, lit(None).cast("bigint"))


def _split_by_file_size(
    scan: DataFrame, partitioned: bool
) -> tuple[DataFrame, DataFrame]:
    """Split a scan into rows from large partition files and the rest, which get a file hash.

    Spark applies the size filter during file listing, so each file is read by only one side.
    """
    file_size = scan.metadataColumn("_metadata").file_size
    is_large = file_size >= MIN_WHOLE_FILE_BYTES if partitioned else lit(False)
    return scan.filter(is_large), _with_file_hash(scan.filter(~is_large))


def _with_range(rows: DataFrame, key: str, bits: int) -> DataFrame:
    return rows.selectExpr("*", f"shiftright(bigint({key}), {bits}) AS _range{bits}")


def _find_large_pieces(rows: DataFrame, key: str, bits: int) -> list[Row]:
    """Return the (file, range) pairs with enough rows to be written without a shuffle."""
    piece_cols = [_FILE, f"_range{bits}"]
    counts = (
        _with_range(rows, key, bits)
        .select(*piece_cols)
        .dropna()
        .groupBy(*piece_cols)
        .count()
    )
    return (
        counts.filter(f"count >= {MIN_PIECE_ROWS}").select(*piece_cols).take(MAX_PIECES)
    )


def _stage_ranges(
    table: Table,
    rows: DataFrame,
    key: str,
    bits: int,
    large_pieces: list[Row],
    whole_files: DataFrame | None = None,
) -> Contents:
    """Stage range partitions, shuffling only rows outside ``large_pieces`` and ``whole_files``.

    Those rows are rebalanced into as few files as possible, so small files do not accumulate.
    """
    range_col = f"_range{bits}"
    ranged = _with_range(rows, key, bits)
    if large_pieces:
        piece_cols = [_FILE, range_col]
        schema = f"{_FILE} bigint, {range_col} bigint"
        large_piece_keys = broadcast(
            create_small_dataframe(table.spark, large_pieces, schema)
        )
        rebalanced = (
            ranged.join(large_piece_keys, piece_cols, "anti")
            .drop(_FILE)
            .hint("rebalance", range_col)
        )
        output = (
            ranged.join(large_piece_keys, piece_cols, "semi")
            .drop(_FILE)
            .unionByName(rebalanced)
        )
    else:
        output = ranged.drop(_FILE).hint("rebalance", range_col)
    if whole_files is not None:
        output = _with_range(whole_files, key, bits).unionByName(output)
    with configured(output.sparkSession, *_SMALL_SPLITS):
        return table.stage_partitions(
            output.sortWithinPartitions(range_col, key), range_col
        )


def _parse_range_starts(folders: Iterable[str]) -> dict[str, int | None]:
    """Map each partition folder to the start of its key range, skipping other folders."""
    matches = filter(None, map(_PARTITION.search, folders))
    return {
        match.string: match["number"] and int(match["number"]) << int(match["bits"])
        for match in matches
    }


def _choose_range_bits(range_starts: Mapping[str, int | None]) -> int:
    """Widen ranges as the table grows. Ranges nest, so each old partition fits in one new range."""
    bit_widths = (int(_PARTITION.search(folder)["bits"]) for folder in range_starts)
    bits, starts = max(bit_widths, default=key_ranges.RANGE_BITS), set(
        range_starts.values()
    ) - {None}
    while len({start >> bits for start in starts}) > key_ranges.MAX_RANGES:
        bits += 1
    return bits

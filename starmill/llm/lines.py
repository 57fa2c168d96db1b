"""Fuzzy line deduplication by edit distance (Bocek, Hunt and Stiller, 2007).

Two lines are within ``k`` edits if and only if deleting up to ``k`` characters from each yields
the same variant, with the deletions covering at most ``k`` distinct gaps in it. Each line emits
its hashed deletion variants as join keys. Matches are verified by edit distance, and the earliest
line is kept.

A line has about ``length ** k`` variants, so two lossless pruning steps run first. Exact duplicates
are collapsed, and the remaining lines are blocked by segment: ``k`` edits leave at least one of
``k + 1`` segments intact (Li et al., 2011), so a line that shares no segment with another cannot
have a match and needs no variants.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, collect_set, expr, sort_array

from starmill.functions.columns import comma_join, to_aliased_columns
from starmill.llm.arrays import (
    lengths_to_offsets,
    iter_batch_slices,
    concat_ranges,
    mix64,
)
from starmill.llm.documents import (
    DOCUMENT_KEY,
    SANITIZED_TEXT,
    make_temp_column_name,
    with_struct_fields,
    with_lookup,
    with_texts,
)
from starmill.operators.joins import skew_join
from starmill.session import Scratch, materialize

_VARIANT_BATCH_SIZE = 1 << 17
_NO_GAP = -1
_LINES = f"split({SANITIZED_TEXT}, '\\n')"


def deduplicate_lines(documents: DataFrame, max_edits: int = 1) -> DataFrame:
    """Remove from ``text`` every line within ``max_edits`` of an earlier line in the corpus.

    Adds ``n_lines``, the original line count, and ``removed_lines``, the zero-based numbers of the
    removed lines.

    Lines are split on line feeds and compared after trimming spaces, tabs and carriage returns. An
    edit inserts, deletes or substitutes one code point. Lines are ordered by ``doc_id``, then line
    number, and an earlier line counts as a match even if it is itself removed. Blank lines are
    always kept.

    Null text stays null, and both null and empty text have zero lines. Null ids sort last.
    Different texts with the same id are ordered by hash. Rows with the same id and text are treated
    as one document and get the same result. Lines are never truncated for comparison.
    """
    if max_edits < 0:
        raise ValueError("max_edits cannot be negative.")
    line_numbers_col = make_temp_column_name()
    removals = (
        find_duplicate_lines(documents, max_edits)
        .groupBy("key")
        .agg(sort_array(collect_set("line_no")).alias(line_numbers_col))
    )
    removed_expr = f"ifnull({line_numbers_col}, array())"
    remaining_expr = f"transform(array_except(sequence(0, size(lines) - 1), {removed_expr}), n -> lines[n])"
    result_expr = f"""transform(array(split(text, '\\n')), lines -> struct(
        IF({line_numbers_col} IS NULL, text, array_join({remaining_expr}, '\\n')) AS text,
        IF(text != '', size(lines), 0) AS n_lines,
        {removed_expr} AS removed_lines))[0]"""
    return with_struct_fields(
        with_lookup(documents, DOCUMENT_KEY, removals), expr(result_expr)
    ).drop(line_numbers_col)


def find_duplicate_lines(documents: DataFrame, max_edits: int) -> DataFrame:
    """Return the document ``key`` and ``line_no`` of each line within ``max_edits`` of an earlier one."""
    keyed_documents = documents.selectExpr(f"{DOCUMENT_KEY} AS key", "text")
    lines = (
        keyed_documents.selectExpr("key", f"posexplode({_LINES}) AS (line_no, raw)")
        .selectExpr("struct(key, line_no) AS place", f"{_trim_line('raw')} AS line")
        .filter("line != ''")
        .selectExpr("*", "length(line) AS size")
    )
    fingerprint_expr = "unhex(left(sha2(line, 256), 32)) AS fingerprint"
    with Scratch(documents.sparkSession) as scratch:
        hashed_lines = scratch.store(
            lines.selectExpr("place", fingerprint_expr, _build_blocking_keys(max_edits))
        )
        distinct_lines = scratch.store(
            hashed_lines.groupBy("fingerprint").agg(
                *to_aliased_columns(
                    first="min(place)", copies="count(*)", segments="first(segments)"
                )
            )
        )
        originals = distinct_lines.filter("copies > 1").select("fingerprint", "first")
        exact_duplicates = skew_join(
            hashed_lines.drop("segments"), originals, "fingerprint"
        ).filter("place != first")
        duplicate_positions = scratch.store(
            exact_duplicates.select("place"), hashed_lines
        )
        if max_edits:
            candidates = _find_candidate_lines(scratch, distinct_lines, keyed_documents)
            duplicate_positions = duplicate_positions.union(
                _find_near_duplicate_lines(scratch, candidates, max_edits)
            )
        return materialize(duplicate_positions.select("place.*"))


def _trim_line(line: str) -> str:
    return f"btrim({line}, ' \\t\\r')"


def _build_blocking_keys(max_edits: int) -> str:
    """Build a SQL array of blocking keys such that any two lines within ``max_edits`` share a key.

    The shared key is a hashed segment of the longer line. For each possible length of that line,
    the corresponding segments are hashed at every shift allowed by the edits before and after them.
    """
    keys, num_segments = [], max_edits + 1
    for length_diff in range(num_segments):
        longer_length = f"(size + {length_diff})"
        for segment in range(num_segments):
            start, end = (
                f"int({longer_length} * {n}L DIV {num_segments})"
                for n in (segment, segment + 1)
            )
            edits_after = max_edits - segment
            for shift in range(
                max(-segment, -length_diff - edits_after),
                min(segment, edits_after - length_diff) + 1,
            ):
                substring_expr = (
                    f"substring(line, {start} + {shift + 1}, {end} - {start})"
                )
                keys.append(f"xxhash64({longer_length}, {segment}, {substring_expr})")
    return f"array({comma_join(keys)}) AS segments"


def _find_candidate_lines(
    scratch: Scratch, distinct_lines: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return ``id, place, line`` for distinct lines sharing a blocking key. Ids increase with ``place``."""
    line_segments = distinct_lines.selectExpr(
        "first AS place", "explode(segments) AS segment"
    )
    shared_segments = line_segments.groupBy("segment").count().filter("count > 1")
    positions = scratch.store(
        skew_join(line_segments, shared_segments, "segment", "semi")
        .select("place")
        .distinct()
        .orderBy("place")
        .selectExpr("place", "monotonically_increasing_id() AS id"),
        distinct_lines,
    )
    positions_by_doc = positions.groupBy("place.key").agg(
        *to_aliased_columns(wanted="collect_list(struct(id, place))")
    )
    line_expr = f"struct(w.id, w.place, {_trim_line('lines[w.place.line_no]')} AS line)"
    candidates_expr = (
        f"transform(array({_LINES}), lines -> transform(wanted, w -> {line_expr}))"
    )
    candidates = with_texts(positions_by_doc, documents).selectExpr(
        f"inline({candidates_expr}[0])"
    )
    return scratch.store(candidates, positions)


def _find_near_duplicate_lines(
    scratch: Scratch, candidates: DataFrame, max_edits: int
) -> DataFrame:
    """Return the ``place`` of each candidate within ``max_edits`` of an earlier one.

    Two lines with the same variant match if enough of their deletions share a gap, since each
    shared gap is a single substitution. For each possible deletion count of the other line, a line
    therefore emits join keys with the gaps they must have in ``common``. All lines matching a join
    key are equally valid matches, so the line is paired only with the earliest.
    """
    gap_cols = [f"gap_{n}" for n in range(max_edits)]
    schema = comma_join(
        ["id bigint", "variant bigint", *(f"{gap_col} int" for gap_col in gap_cols)]
    )
    variants = candidates.select("id", "line").mapInArrow(
        partial(_generate_variant_batches, gap_cols), schema
    )
    is_singleton = (
        "min(id) OVER (PARTITION BY variant) = max(id) OVER (PARTITION BY variant)"
    )
    common_gaps_expr = "filter(gaps, (gap, n) -> bit_get(subset, n) = 1) AS common"
    probes = (
        scratch.store(
            variants.selectExpr("*", f"{is_singleton} AS alone").filter("NOT alone")
        )
        .selectExpr(
            "id",
            "variant",
            f"array_remove(array({comma_join(gap_cols)}), {_NO_GAP}) AS gaps",
        )
        .selectExpr(
            "*", "size(gaps) AS own", f"explode(sequence(0, {max_edits})) AS partner"
        )
        .selectExpr("*", "explode(sequence(0, shiftleft(1, own) - 1)) AS subset")
        .filter(f"bit_count(subset) = greatest(own + partner - {max_edits}, 0)")
        .selectExpr("id", "variant", common_gaps_expr, "own", "partner")
    )
    match_groups = probes.groupBy(
        "variant", "common", *to_aliased_columns(own="partner", partner="own")
    )
    earliest_per_key = match_groups.agg(*to_aliased_columns(earlier="min(id)"))
    matches = skew_join(
        probes, earliest_per_key, ["variant", "common", "own", "partner"]
    )
    pairs = matches.filter("earlier < id").select("id", "earlier").distinct()

    def verify_pairs(lines: pa.Array, originals: pa.Array) -> pa.Array:
        code_points = (
            map(_to_code_points, column.to_pylist()) for column in (lines, originals)
        )
        return pa.array(
            [is_within_edit_distance(a, b, max_edits) for a, b in zip(*code_points)],
            pa.bool_(),
        )

    originals = candidates.selectExpr("id AS earlier", "line AS original")
    line_pairs = skew_join(skew_join(pairs, candidates, "id"), originals, "earlier")
    return line_pairs.filter(
        arrow_udf(verify_pairs, "boolean")("line", "original")
    ).select("place")


def _generate_variant_batches(
    gap_cols: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        estimated_counts = pc.utf8_length(batch["line"]).to_numpy().astype(
            np.int64
        ) ** len(gap_cols)
        for batch_slice in iter_batch_slices(estimated_counts, _VARIANT_BATCH_SIZE):
            ids = batch["id"][batch_slice].to_numpy()
            lines = batch["line"][batch_slice].to_pylist()
            for line_idx, hashes, gaps in generate_deletion_variants(
                lines, len(gap_cols)
            ):
                padding = [np.full(len(line_idx), _NO_GAP, np.int32)] * (
                    len(gap_cols) - len(gaps)
                )
                columns = [ids[line_idx], hashes.view(np.int64), *gaps, *padding]
                yield pa.record_batch(columns, names=["id", "variant", *gap_cols])


def generate_deletion_variants(
    lines: list[str], max_edits: int
) -> Iterator[tuple[np.ndarray, np.ndarray, list[np.ndarray]]]:
    """Yield the variants' line indices, hashes and gaps for each deletion count from 0 to ``max_edits``.

    A hash is a sum over (character, position) pairs, so variant hashes are derived from prefix sums
    without building the variant strings. A gap encodes its position in the variant and the number
    of preceding deletions at that position.
    """
    lengths = np.array([len(line) for line in lines])
    offsets = lengths_to_offsets(lengths)
    code_points = _to_code_points("".join(lines))
    packed_chars = code_points.astype(np.uint64) << 32 | concat_ranges(
        0 * lengths, lengths
    ).view(np.uint64)

    def compute_prefix_sums(shift: int) -> np.ndarray:
        return np.append(
            np.uint64(0), np.cumsum(mix64(packed_chars - np.uint64(shift)))
        )

    line_idx, sums, gaps = np.arange(len(lines)), compute_prefix_sums(0), []
    suffix_start = offsets[:-1]
    hashes = np.diff(sums[offsets])
    yield line_idx, hashes, gaps
    for num_deleted in range(max_edits):
        suffix_len = offsets[line_idx + 1] - suffix_start
        parent_idx, pos = np.repeat(
            np.arange(len(line_idx)), suffix_len
        ), concat_ranges(suffix_start, suffix_len)
        line_idx = line_idx[parent_idx]
        shifted_sums = compute_prefix_sums(num_deleted + 1)
        end = offsets[line_idx + 1]
        hashes = (
            hashes[parent_idx]
            - (sums[end] - sums[pos])
            + (shifted_sums[end] - shifted_sums[pos + 1])
        )
        gaps = [gap[parent_idx] for gap in gaps]
        gap = ((pos - offsets[line_idx] - num_deleted) * max_edits).astype(np.int32)
        gaps.append(
            np.where(pos == suffix_start[parent_idx], gaps[-1] + 1, gap)
            if gaps
            else gap
        )
        suffix_start, sums = pos + 1, shifted_sums
        yield line_idx, hashes, gaps


def is_within_edit_distance(a: np.ndarray, b: np.ndarray, max_edits: int) -> bool:
    """Return whether the edit distance is at most ``max_edits``, in time linear in the input length."""
    min_length = min(len(a), len(b))
    mismatches = np.flatnonzero(a[:min_length] != b[:min_length])
    if not len(mismatches):
        return abs(len(a) - len(b)) <= max_edits
    a, b = a[mismatches[0] :], b[mismatches[0] :]
    suffix_pairs = (a[1:], b[1:]), (a[1:], b), (a, b[1:])
    return max_edits > 0 and any(
        is_within_edit_distance(*pair, max_edits - 1) for pair in suffix_pairs
    )


def _to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")

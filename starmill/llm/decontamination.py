"""Detect and remove benchmark contamination in training documents using n-gram overlap.

Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased. Each benchmark
item is split into n-grams of ``window`` words, and a shorter item forms a single n-gram. A word
in a document is contaminated if it falls within a match of one of these n-grams.
"""

from __future__ import annotations

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    col,
    expr,
    lit,
    regexp_extract_all,
    sort_array,
    translate,
)

from starmill.llm.arrays import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    make_translation_table,
    make_list_array,
    concat_ranges,
    make_struct_array,
    to_utf8_bytes,
    window_hashes,
)
from starmill.llm.documents import (
    apply_text_udf,
    share,
    make_temp_column_name,
    with_struct_fields,
)
from starmill.session import Scratch

NGRAM_SIZE = 10
MAX_BROADCAST_BYTES = 128 << 20
# Placeholder for a removed span. It counts as a word, so its neighbours cannot form a new match.
ELLIPSIS = "\N{HORIZONTAL ELLIPSIS}"

# A run of digits, lower-case letters and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_TRANSLATION_TABLE = make_translation_table(NON_ALPHANUMERIC)
# Index overhead per n-gram (hash, offsets and filter slots), excluding its text and item ID.
_BYTES_PER_NGRAM = 56
_SPANS_SCHEMA = "array<struct<first: bigint, end: bigint>>"


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with the ``item_id, text`` rows of ``benchmark``.

    ``n_words`` and ``n_hit`` are the total and contaminated word counts. ``hit_spans`` holds the
    contaminated word ranges as ``[first, end)``. ``item_ids`` lists the distinct matching items,
    sorted. ``clean_text`` is the text with each span replaced by an ellipsis.

    The n-grams are broadcast as a hash index, so documents are never shuffled. If they exceed
    ``max_broadcast_bytes``, they are hash-partitioned into shards, with one pass per shard.

    Null and empty texts have no words. Duplicate items count once. Items with a null ID still
    match but are omitted from ``item_ids``. Each row is scanned independently and in full.
    """
    scanned_df, findings_col = _scan_documents(
        documents, benchmark, window, max_broadcast_bytes
    )
    findings = col(findings_col)
    filled_findings = findings.withField(
        "clean_text", coalesce(findings["clean_text"], "text")
    )
    return with_struct_fields(scanned_df, filled_findings).drop(findings_col)


def decontaminate(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = NGRAM_SIZE,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Remove contaminated ``"documents"`` or only their ``"spans"``, keeping the input columns."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    scanned_df, findings_col = _scan_documents(
        documents, benchmark, window, max_broadcast_bytes
    )
    if remove == "documents":
        return scanned_df.filter(f"{findings_col}.n_hit = 0").drop(findings_col)
    return scanned_df.withColumn(
        "text", coalesce(f"{findings_col}.clean_text", "text")
    ).drop(findings_col)


def extract_benchmark_ngrams(benchmark: DataFrame, window: int) -> DataFrame:
    """Return distinct ``window, item_id`` rows, where ``window`` is a space-separated n-gram."""
    lowercased = translate("text", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0).alias("words")
    return (
        benchmark.select("item_id", words)
        .filter("size(words) > 0")
        .selectExpr(
            "*",
            f"explode(sequence(1, greatest(size(words) - {window - 1}, 1))) AS first",
        )
        .selectExpr(
            f"array_join(slice(words, first, {window}), ' ') AS window", "item_id"
        )
        .distinct()
    )


@dataclass(frozen=True)
class _NgramIndex:
    """Distinct n-grams sorted by hash, with a bitmap prefilter that rejects most non-matches."""

    hashes: np.ndarray
    occupied: np.ndarray
    lengths: list[int]
    windows: pa.Array
    items: pa.Array

    @classmethod
    def of(cls, ngram_table: pa.Table) -> _NgramIndex:
        grouped = ngram_table.group_by("window").aggregate([("item_id", "distinct")])
        ngrams = grouped["window"].combine_chunks().cast(pa.large_string())
        words = TokenizedTexts.split(ngrams, _TRANSLATION_TABLE)
        word_hashes = words.hashes()
        hashes = np.empty(len(ngrams), np.uint64)
        lengths = np.unique(words.counts).tolist()
        for length in lengths:
            mask = words.counts == length
            hashes[mask] = window_hashes(word_hashes, length)[words.offsets[:-1][mask]]
        occupied = np.zeros(max(16 << len(hashes).bit_length(), 1 << 18), bool)
        occupied[hashes.view(np.int64) & (len(occupied) - 1)] = True
        order = np.argsort(hashes)
        item_ids = grouped["item_id_distinct"].combine_chunks()
        return cls(
            hashes[order], occupied, lengths, ngrams.take(order), item_ids.take(order)
        )

    def occurrences(self, words: TokenizedTexts) -> np.ndarray:
        """Return a (3, n) array of the start word, end word and n-gram index of verified matches."""
        word_hashes = words.hashes()
        word_rows = words.owners
        matches = [np.empty((3, 0), np.int64)]
        for length in self.lengths:
            hashes = window_hashes(word_hashes, length)
            starts = np.flatnonzero(
                self.occupied[hashes.view(np.int64) & (len(self.occupied) - 1)]
            )
            starts = starts[word_rows[starts] == word_rows[starts + length - 1]]
            low, high = (
                np.searchsorted(self.hashes, hashes[starts], side)
                for side in ("left", "right")
            )
            starts, ngram_indices = np.repeat(starts, high - low), concat_ranges(
                low, high - low
            )
            if len(starts):
                is_match = pc.equal(
                    _build_ngram_strings(words, starts, length),
                    self.windows.take(ngram_indices),
                )
                matches.append(
                    np.stack([starts, starts + length, ngram_indices])[
                        :, np.asarray(is_match)
                    ]
                )
        return np.concatenate(matches, axis=1)


def _scan_documents(
    documents: DataFrame, benchmark: DataFrame, window: int, max_broadcast_bytes: int
) -> tuple[DataFrame, str]:
    """Return the documents with an added struct column of findings, and that column's name."""
    if window < 1:
        raise ValueError("A window needs at least one word.")
    spark = documents.sparkSession
    findings_col = make_temp_column_name()
    pass_col = make_temp_column_name()
    ids_type = f"array<{benchmark.schema['item_id'].dataType.simpleString()}>"
    return_schema = f"n_words bigint, n_hit bigint, hit_spans {_SPANS_SCHEMA}, item_ids {ids_type}, clean_text string"
    empty_findings = f"struct(CAST(array() AS {_SPANS_SCHEMA}) AS hit_spans, CAST(array() AS {ids_type}) AS item_ids)"
    all_item_ids = sort_array(
        array_union(f"{findings_col}.item_ids", f"{pass_col}.item_ids")
    )
    scanned_df = checkpoint_df = documents.withColumn(
        findings_col, expr(empty_findings)
    )
    checkpoint_storage = Scratch(spark)
    with Scratch(spark) as scratch:
        ngrams_df = scratch.store(extract_benchmark_ngrams(benchmark, window))
        size_expr = f"octet_length(concat_ws('', window, item_id)) + {_BYTES_PER_NGRAM}"
        num_shards = (
            ngrams_df.selectExpr(f"ifnull(sum({size_expr}), 0)").first()[0]
            // max_broadcast_bytes
            + 1
        )
        for shard_id in range(num_shards):
            if shard_id:
                scanned_df = checkpoint_df = checkpoint_storage.store(
                    scanned_df, checkpoint_df
                )
            shard_df = ngrams_df.filter(
                f"pmod(xxhash64(window, item_id), {num_shards}) = {shard_id}"
            )
            broadcast_index = share(spark, _NgramIndex.of(shard_df.toArrow()))
            pass_findings = apply_text_udf(
                partial(_scan_batch, broadcast_index),
                return_schema,
                col(f"{findings_col}.hit_spans"),
            )
            merged = col(pass_col).withField("item_ids", all_item_ids)
            scanned_df = (
                scanned_df.withColumn(pass_col, pass_findings)
                .withColumn(findings_col, merged)
                .drop(pass_col)
            )
    return scanned_df, findings_col


def _scan_batch(
    broadcast_index: Broadcast, texts: pa.Array, previous_spans: pa.Array
) -> pa.Array:
    """Return one pass's findings, merged with the spans (but not item IDs) of previous passes."""
    words = TokenizedTexts.split(texts, _TRANSLATION_TABLE)
    word_rows = words.owners
    starts, ends, ngram_indices = broadcast_index.value.occurrences(words)
    matched_rows, matched_ngrams = np.unique(
        np.stack([word_rows[starts], ngram_indices]), axis=1
    )
    item_ids = broadcast_index.value.items.take(matched_ngrams)

    base_offsets = words.offsets[pc.list_parent_indices(previous_spans).to_numpy()]
    previous_starts, previous_ends = (
        field.to_numpy() + base_offsets for field in previous_spans.flatten().flatten()
    )
    starts, ends = _merge_spans(
        np.append(starts, previous_starts), np.append(ends, previous_ends), word_rows
    )
    span_rows = word_rows[starts]
    row_indices = np.arange(len(texts) + 1)
    span_offsets, base_offsets = (
        np.searchsorted(span_rows, row_indices),
        words.offsets[span_rows],
    )

    byte_spans = (
        np.stack([words.starts[starts], words.ends[ends - 1]])
        - words.text_starts[span_rows]
    )
    clean_texts = [None] * len(texts)
    for row in np.unique(span_rows).tolist():
        (text,) = to_utf8_bytes(texts[row : row + 1])
        clean_bounds = [
            0,
            *byte_spans.T[span_offsets[row] : span_offsets[row + 1]].ravel(),
            len(text),
        ]
        clean_texts[row] = ELLIPSIS.encode().join(
            text[start:end] for start, end in zip(clean_bounds[::2], clean_bounds[1::2])
        )
    return make_struct_array(
        n_words=words.counts,
        n_hit=np.bincount(span_rows, ends - starts, len(texts)).astype(np.int64),
        hit_spans=make_list_array(
            span_offsets,
            make_struct_array(first=starts - base_offsets, end=ends - base_offsets),
        ),
        item_ids=make_list_array(
            item_ids.offsets.take(np.searchsorted(matched_rows, row_indices)),
            item_ids.values,
        ),
        clean_text=pa.array(clean_texts, pa.string()),
    )


def _merge_spans(
    starts: np.ndarray, ends: np.ndarray, word_rows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent word spans within each text."""
    order = np.argsort(starts)
    starts = starts[order]
    max_ends = np.maximum.accumulate(ends[order])
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        word_rows[starts[1:]] != word_rows[starts[:-1]]
    )
    return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]


def _build_ngram_strings(
    words: TokenizedTexts, starts: np.ndarray, length: int
) -> pa.Array:
    ngram_words = words.strings().take((starts[:, None] + np.arange(length)).ravel())
    separator = pa.scalar(" ", ngram_words.type)
    return pc.binary_join(
        make_list_array(np.arange(len(starts) + 1) * length, ngram_words), separator
    )

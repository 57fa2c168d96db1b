"""Vectorised executor-side helpers for ragged ranges, tokenization and hashing."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

SPACE = ord(" ")
_LOAD_BYTES = 8
_LOW_BYTE_MASKS = np.array(
    [(1 << 8 * n) - 1 for n in range(_LOAD_BYTES + 1)], np.uint64
)
# The constants of the SplitMix64 generator (Steele, Lea and Flood, 2014).
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def make_translation_table(separators: bytes, fold_case: bool = True) -> bytes:
    """Build a byte table that maps ASCII ``separators`` to spaces and optionally A-Z to a-z."""
    table = bytes.maketrans(separators, b" " * len(separators))
    return table.lower() if fold_case else table


WHITESPACE = b" \t\n\v\f\r"
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())


def lengths_to_offsets(lengths) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``lengths`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - step * offsets[:-1], lengths) + np.arange(
        0, step * offsets[-1], step
    )


def iter_batch_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield batch slices whose total size may exceed ``limit`` by less than their last item."""
    split_indices = np.flatnonzero(np.diff(lengths_to_offsets(sizes)[:-1] // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *split_indices.tolist(), len(sizes)])
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit integers."""
    values = values + _GOLDEN_GAMMA
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        values ^= values >> shift
        values *= multiplier
    values ^= values >> 31
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of each non-empty span of ``data``, reading eight bytes at a time."""
    if not len(starts):
        return np.empty(0, np.uint64)
    padded = np.concatenate([data, np.zeros(_LOAD_BYTES, np.uint8)])
    uint64_view = np.ndarray(len(data), "<u8", padded, strides=(1,))
    block_counts = (ends - starts + _LOAD_BYTES - 1) // _LOAD_BYTES
    block_starts = concat_ranges(starts, block_counts, _LOAD_BYTES)
    bytes_left = np.repeat(ends, block_counts) - block_starts
    blocks = (
        uint64_view[block_starts] & _LOW_BYTE_MASKS[np.minimum(bytes_left, _LOAD_BYTES)]
    )
    prefix_sums = np.cumsum(mix64(mix64(blocks) + bytes_left.view(np.uint64)))
    return np.diff(prefix_sums[np.cumsum(block_counts) - 1], prepend=np.uint64(0))


def string_hashes(strings: pa.Array) -> np.ndarray:
    """Hash an array of non-empty strings with ``hash_spans``."""
    strings = strings.cast(pa.large_binary())
    if not len(strings):
        return np.empty(0, np.uint64)
    _, offsets, data = strings.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return hash_spans(np.frombuffer(data, np.uint8), bounds[:-1], bounds[1:])


def window_hashes(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``window_size`` hashes."""
    num_windows = max(len(hashes) - window_size + 1, 0)
    combined = np.zeros(num_windows, np.uint64)
    for offset in range(window_size):
        combined *= _GOLDEN_GAMMA
        combined += hashes[offset : offset + num_windows]
    return mix64(combined)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    return texts.cast(pa.large_binary()).to_pylist()


def make_list_array(offsets: np.ndarray, values) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts, stored as spans of one space-delimited, space-padded buffer.

    Text ``i`` begins at byte ``text_starts[i]`` and has the words ``offsets[i]:offsets[i + 1]``.
    """

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
        """Split non-null texts into words using a table from ``make_translation_table``."""
        encoded = to_utf8_bytes(texts)
        data = np.frombuffer(
            b" ".join([b"", *encoded, b""]).translate(translation_table), np.uint8
        )
        in_word = data != SPACE
        word_boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
        starts, ends = word_boundaries.reshape(-1, 2).T.copy()
        text_starts = lengths_to_offsets([len(text) + 1 for text in encoded]) + 1
        return cls(
            data, starts, ends, text_starts, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text containing each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        buffers = (
            lengths_to_offsets(self.ends - self.starts),
            self.data[self.data != SPACE],
        )
        return pa.LargeStringArray.from_buffers(
            len(self.starts), *map(pa.py_buffer, buffers)
        )

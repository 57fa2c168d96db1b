"""Text tokenization using a Hugging Face ``tokenizers`` file."""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from starmill.llm.arrays import (
    WHITESPACE,
    TokenizedTexts,
    make_translation_table,
    make_list_array,
    iter_batch_slices,
    string_hashes,
)
from starmill.llm.documents import SUB_BATCH_BYTES

# Size limit for each Python worker's cache of pieces and their token ids.
MAX_REMEMBERED_BYTES = 48 << 20

_IDS = pa.list_(pa.int32())
_ALPHABET = make_translation_table(WHITESPACE, fold_case=False)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_CLAUSE_PUNCTUATION = np.isin(np.arange(256), list(b".,;:!?"))
# Tokenizer call overhead costs as much as encoding a word, so batch uncached pieces into strings.
_PIECES_PER_STRING = 500
_PIECE_SEPARATOR = " ~ "
_PROBE_TEXT = " Two  words,\tit's 1,024...\r\nÉcole é ́x ΟΔΟΣ. 語!? \v\fend "


@dataclass
class Encoder:
    """Encodes texts as lists of token ids, appending ``end_id`` and no other special tokens.

    ``definition`` is the content of a tokenizer file. Enable ``by_piece`` for a tokenizer that
    drops whitespace and never merges a letter with a following punctuation mark. Texts are then
    pre-tokenized at those boundaries, and each distinct piece is encoded once per worker and
    cached. This produces the same ids several times faster, since most words in a corpus repeat.
    """

    definition: str
    end_id: int
    by_piece: bool = False
    _memory: _PieceCache | None = None

    @classmethod
    def from_file(
        cls, path: str | os.PathLike, end_id: int, by_piece: bool = False
    ) -> Encoder:
        """Load a local tokenizer file. Its content is sent to tasks, so executors need no copy."""
        with open(path, encoding="utf-8") as file:
            definition = file.read()
        if by_piece:
            encoder = cls(definition, end_id, by_piece)
            probe = pa.array([_PROBE_TEXT])
            if encoder._by_pieces(probe) != encoder._whole(probe):
                raise ValueError(
                    f"{path} does not encode the pieces of a text independently."
                )
        return cls(definition, end_id, by_piece)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text. Texts must be non-null."""
        ids = self._by_pieces(texts) if self.by_piece else self._whole(texts)
        offsets = ids.offsets.to_numpy()
        terminated_ids = np.insert(ids.values.to_numpy(), offsets[1:], self.end_id)
        return make_list_array(offsets + np.arange(len(offsets)), terminated_ids)

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def _ids(self, texts: list[str]) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def _whole(self, texts: pa.Array) -> pa.Array:
        slices = iter_batch_slices(pc.binary_length(texts).to_numpy(), SUB_BATCH_BYTES)
        return pa.concat_arrays(
            [pa.array(self._ids(texts[s].to_pylist()), _IDS) for s in slices]
        )

    def _by_pieces(self, texts: pa.Array) -> pa.Array:
        slices = iter_batch_slices(pc.binary_length(texts).to_numpy(), SUB_BATCH_BYTES)
        pieces = pa.concat_arrays([_pre_tokenize(texts[s]) for s in slices])
        dict_encoded = pieces.values.dictionary_encode()
        self._memory = self._memory or _PieceCache()
        ids = self._memory.ids_of(dict_encoded.dictionary, self._in_strings).take(
            dict_encoded.indices
        )
        return make_list_array(ids.offsets.take(pieces.offsets), ids.values)

    def _in_strings(self, pieces: pa.Array) -> pa.Array:
        """Encode pieces joined by a separator, or individually if the separator is ambiguous."""
        (sep_ids,), encoded = self._ids([_PIECE_SEPARATOR]), [pa.array([], _IDS)]
        for batch in batched(pieces.to_pylist(), _PIECES_PER_STRING):
            ids = np.array(
                self._ids([_PIECE_SEPARATOR.join(["", *batch, ""])])[0], np.int32
            )
            sep_positions = np.flatnonzero(np.isin(ids, sep_ids))
            if len(sep_ids) == 1 and len(sep_positions) == len(batch) + 1:
                encoded.append(
                    make_list_array(
                        sep_positions - np.arange(len(sep_positions)),
                        np.delete(ids, sep_positions),
                    )
                )
            else:
                encoded.append(pa.array(self._ids(list(batch)), _IDS))
        return pa.concat_arrays(encoded)


class _PieceCache:
    """Caches pieces and their token ids in insertion order, with an index sorted by hash."""

    def __init__(self):
        # The empty piece is a sentinel with the maximum hash, which keeps lookups in bounds.
        self.pieces = pa.array([""])
        self.ids = pa.array([[]], _IDS)
        self.hashes = np.array([2**64 - 1], np.uint64)
        self.numbers = np.zeros(1, np.int32)

    def ids_of(
        self, pieces: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the token ids for distinct ``pieces``, encoding and storing any cache misses."""
        while (
            len(self.pieces) > 1
            and self.pieces.nbytes + self.ids.nbytes > MAX_REMEMBERED_BYTES
        ):
            self._forget_newer_half()
        hashes = string_hashes(pieces)
        order = np.argsort(hashes)
        slots = np.searchsorted(self.hashes, hashes[order])
        cache_idx = np.empty(len(order), np.int32)
        cache_idx[order] = self.numbers[slots]
        is_miss = np.asarray(pc.not_equal(self.pieces.take(cache_idx), pieces))[order]
        miss_idx = order[is_miss]
        cache_idx[miss_idx] = len(self.pieces) + np.arange(len(miss_idx))
        self.ids = pa.concat_arrays([self.ids, encode(pieces.take(miss_idx))])
        self.pieces = pa.concat_arrays([self.pieces, pieces.take(miss_idx)])
        self.hashes = np.insert(self.hashes, slots[is_miss], hashes[miss_idx])
        self.numbers = np.insert(self.numbers, slots[is_miss], cache_idx[miss_idx])
        return self.ids.take(cache_idx)

    def _forget_newer_half(self) -> None:
        """Evict the newer half of the cache, since frequent pieces tend to be inserted early."""
        cutoff = len(self.pieces) // 2
        self.pieces, self.ids, keep_mask = (
            self.pieces[:cutoff],
            self.ids[:cutoff],
            self.numbers < cutoff,
        )
        self.hashes, self.numbers = self.hashes[keep_mask], self.numbers[keep_mask]


def _pre_tokenize(texts: pa.Array) -> pa.Array:
    """Split each text on whitespace and between a letter and a following punctuation mark."""
    words = TokenizedTexts.split(texts, _ALPHABET)
    punct_positions = np.flatnonzero(_IS_CLAUSE_PUNCTUATION.take(words.data))
    split_points = punct_positions[_IS_LETTER[words.data[punct_positions - 1]]]
    starts, ends = (
        np.sort(np.append(bounds, split_points))
        for bounds in (words.starts, words.ends)
    )
    offsets = np.searchsorted(starts, words.text_starts)
    pieces = TokenizedTexts(words.data, starts, ends, words.text_starts, offsets)
    return make_list_array(offsets, pieces.strings().cast(pa.string()))

"""Word-based language identification with character n-gram backoff (Jauhiainen et al., 2016).

An in-vocabulary word is scored by its log frequency in each language. An out-of-vocabulary word
gets the mean score of its known character n-grams, using the largest n with any match. A text's
score is the mean over its words. Words are lowercased runs of letters and combining marks in any
script.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import concat, lit

from starmill.functions.columns import to_aliased_columns
from starmill.llm.arrays import (
    NON_ALPHANUMERIC,
    TokenizedTexts,
    make_translation_table,
    make_list_array,
    lengths_to_offsets,
    concat_ranges,
    hash_spans,
    string_hashes,
    make_struct_array,
)
from starmill.llm.documents import (
    sample_balanced,
    apply_text_udf,
    share,
    with_struct_fields,
)
from starmill.session import materialize

UNDETERMINED = "und"

_TRANSLATION_TABLE = make_translation_table(NON_ALPHANUMERIC + string.digits.encode())
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}]"
_WORD_FEATURE_LENGTH = 0
# Smoothing count for features unseen in a language, relative to the largest language's sample.
_UNSEEN_PSEUDOCOUNT = 0.1


@dataclass(frozen=True)
class Lexicon:
    """Sparse feature scores keyed by hash. Feature ``i`` has entries ``offsets[i]:offsets[i + 1]``.

    Each entry holds a language and the feature's log frequency in it, relative to that of an unseen
    feature. Only observed pairs are stored, so the lexicon's size is bounded by the sample size.
    """

    hashes: pd.Index
    offsets: np.ndarray
    languages: np.ndarray
    gains: np.ndarray

    @classmethod
    def of(cls, counts: pa.Table, languages: list[str]) -> Lexicon:
        hashes = string_hashes(counts["feature"].combine_chunks())
        language_ids = pc.index_in(
            counts["lang"], pa.array(languages, pa.string())
        ).to_numpy()
        occurrences = counts["n"].to_numpy()
        totals = np.bincount(language_ids, occurrences)
        gains = np.log(
            occurrences
            / totals[language_ids]
            * totals.max(initial=0)
            / _UNSEEN_PSEUDOCOUNT
        )
        order = np.lexsort([language_ids, hashes])
        unique_hashes, entry_counts = np.unique(hashes, return_counts=True)
        return cls(
            pd.Index(unique_hashes),
            lengths_to_offsets(entry_counts),
            language_ids[order],
            gains[order],
        )

    def add(
        self,
        scores: np.ndarray,
        row_ids: np.ndarray,
        feature_ids: np.ndarray,
        weights=1.0,
    ) -> None:
        """Add the weighted gains of ``feature_ids`` to ``scores[row, language]`` in place."""
        starts = self.offsets[feature_ids]
        counts = self.offsets[feature_ids + 1] - starts
        entry_ids = concat_ranges(starts, counts)
        flat_indices = (
            np.repeat(row_ids, counts) * scores.shape[1] + self.languages[entry_ids]
        )
        gains = self.gains[entry_ids] * np.repeat(
            np.broadcast_to(weights, row_ids.shape), counts
        )
        scores += np.bincount(flat_indices, gains, scores.size).reshape(scores.shape)


@dataclass(frozen=True)
class LanguageModel:
    """Sorted language names, a word lexicon, and n-gram lexicons keyed by length, longest first."""

    languages: list[str]
    words: Lexicon
    ngrams: dict[int, Lexicon]

    @classmethod
    def of(cls, features_df: DataFrame) -> LanguageModel:
        """Build a model from ``count_features`` output, computed in this job or an earlier one."""
        counts = features_df.toArrow()
        languages = sorted(pc.unique(counts["lang"]).to_pylist())
        lengths = sorted(
            {_WORD_FEATURE_LENGTH, *pc.unique(counts["length"]).to_pylist()},
            reverse=True,
        )
        lexicons = {
            length: Lexicon.of(counts.filter(pc.field("length") == length), languages)
            for length in lengths
        }
        return cls(languages, lexicons.pop(_WORD_FEATURE_LENGTH), lexicons)

    def predict(self, texts: pa.Array) -> pa.Array:
        words = _words(texts)
        row_ids = words.owners
        feature_ids = self.words.hashes.get_indexer(words.hashes())
        scores = np.zeros((len(texts), max(len(self.languages), 1)))
        in_vocab = feature_ids >= 0
        self.words.add(scores, row_ids[in_vocab], feature_ids[in_vocab])
        self._back_off(
            scores,
            row_ids[~in_vocab],
            words.data,
            words.starts[~in_vocab],
            words.ends[~in_vocab],
        )
        mean_scores = scores / np.maximum(words.counts, 1)[:, None]
        confidence = 1 / np.exp(
            mean_scores - mean_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        can_predict = np.asarray(pc.match_substring_regex(texts, r"\p{L}")) & bool(
            self.languages
        )
        predicted_ids = np.where(
            can_predict, scores.argmax(axis=1), len(self.languages)
        )
        labels = pa.array([*self.languages, UNDETERMINED])
        return make_struct_array(
            lang_pred=labels.take(predicted_ids), score=confidence * can_predict
        )

    def _back_off(self, scores, row_ids, data, starts, ends) -> None:
        """Score space-padded out-of-vocabulary words using successively shorter n-grams."""
        for length, lexicon in self.ngrams.items():
            if not len(row_ids):
                return
            padded_sizes = ends - starts + 2
            padded_bytes = data[concat_ranges(starts - 1, padded_sizes)]
            char_starts = np.flatnonzero(padded_bytes & 0xC0 != 0x80)
            char_word_ids = np.repeat(np.arange(len(row_ids)), padded_sizes)[
                char_starts
            ]
            end_word_ids = char_word_ids[length - 1 :]
            ngram_starts = np.flatnonzero(
                char_word_ids[: len(end_word_ids)] == end_word_ids
            )
            char_offsets = np.append(char_starts, len(padded_bytes))
            hashes = hash_spans(
                padded_bytes,
                char_offsets[ngram_starts],
                char_offsets[ngram_starts + length],
            )
            feature_ids = lexicon.hashes.get_indexer(hashes)
            matched_word_ids = char_word_ids[ngram_starts[feature_ids >= 0]]
            match_counts = np.bincount(matched_word_ids, minlength=len(row_ids))
            lexicon.add(
                scores,
                row_ids[matched_word_ids],
                feature_ids[feature_ids >= 0],
                1 / match_counts[matched_word_ids],
            )
            row_ids, starts, ends = (
                values[match_counts == 0] for values in (row_ids, starts, ends)
            )


def fit_language_model(documents: DataFrame, **options: int) -> LanguageModel:
    """Fit a model on a bounded sample of each non-null ``lang``; see ``count_features``."""
    return LanguageModel.of(count_features(documents, **options))


def count_features(
    documents: DataFrame,
    max_bytes: int = 16 << 20,
    longest_ngram: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Return word and n-gram counts as ``lang, length, feature, n``, with length 0 for words.

    Counts come from a random sample of whole documents with at most ``max_bytes`` of text, split
    evenly across languages, which also bounds the model size. N-grams are counted over distinct
    words, because out-of-vocabulary words resemble rare words more than frequent ones.
    """
    labelled_df = documents.selectExpr("doc_id", "text", "string(lang) AS lang")
    sample_df = sample_balanced(labelled_df, "lang", max_bytes, seed)
    tokens_df = sample_df.select(
        "lang", apply_text_udf(_tokenize, "array<string>").alias("words")
    )
    words_df = tokens_df.selectExpr(
        "lang", f"{_WORD_FEATURE_LENGTH} AS length", "explode(words) AS feature"
    )
    word_counts_df = materialize(
        words_df.groupBy(*words_df.columns).agg(*to_aliased_columns(n="count(*)"))
    )
    ngram_counts_df = (
        word_counts_df.select(
            "lang", concat(lit(" "), "feature", lit(" ")).alias("word")
        )
        .selectExpr(
            "*", f"explode(sequence(1, least({longest_ngram}, len(word)))) AS length"
        )
        .selectExpr("*", "explode(sequence(1, len(word) - length + 1)) AS first")
        .groupBy(
            "lang",
            "length",
            *to_aliased_columns(feature="substring(word, first, length)"),
        )
        .agg(*to_aliased_columns(n="count(*)"))
        .where("feature != ' '")
    )
    return word_counts_df.unionByName(ngram_counts_df)


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred`` and ``score`` using only each document's full text, without a shuffle.

    ``score`` is the predicted language's softmax probability over the mean word scores, so
    mixed-language texts score lower. Ties go to the language whose name sorts first. Null texts and
    texts without letters get ``und`` with score 0, as does every text if the model has no languages.
    """
    broadcast_model = share(documents.sparkSession, model)
    prediction = apply_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )
    return with_struct_fields(documents, prediction)


def _words(texts: pa.Array) -> TokenizedTexts:
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _NON_ASCII_SEPARATORS, " "
    )
    return TokenizedTexts.split(normalized, _TRANSLATION_TABLE)


def _tokenize(texts: pa.Array) -> pa.Array:
    words = _words(texts)
    return make_list_array(words.offsets, words.strings().cast(pa.string()))

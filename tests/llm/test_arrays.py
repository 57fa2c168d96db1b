import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from starmill.llm.arrays import (
    NON_ALPHANUMERIC,
    WHITESPACE,
    TokenizedTexts,
    make_translation_table,
    iter_batch_slices,
)
from starmill.llm.documents import sample_balanced, in_fold
from tests.llm.corpus import alphanumeric_words, documents, prose, spaced_words

TEXTS = st.lists(st.text() | st.text("aAb \n\0é,K"), min_size=1, max_size=5)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokens_and_hashes_match_regex_tokenization(texts):
    for separators, tokenize in (
        (WHITESPACE, spaced_words),
        (NON_ALPHANUMERIC, alphanumeric_words),
    ):
        tokens = TokenizedTexts.split(
            pa.array(texts), make_translation_table(separators)
        )
        expected = [word for text in texts for word in tokenize(text)]
        assert tokens.counts.tolist() == [len(tokenize(text)) for text in texts]
        assert tokens.strings().to_pylist() == expected
        hashes = tokens.hashes().tolist()
        assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


def test_batch_slices_cover_input_without_overlap():
    slices = list(iter_batch_slices(np.array([3, 3, 50, 0, 0, 4, 9]), 10))
    assert [(batch.start, batch.stop) for batch in slices] == [(0, 3), (3, 6), (6, 7)]


def test_balanced_sample_respects_byte_limit_and_includes_rare_labels(spark):
    rows = [(n, prose(n, 20), "common") for n in range(3000)]
    rows += [
        (5000, prose(1, 20), "rare"),
        (5001, "x" * 50_000, "rare"),
        (5002, "text", None),
    ]
    rows += [(6000, prose(2, 20), "common")] * 1000
    corpus = documents(spark, rows, "doc_id bigint, text string, kind string")
    sample = sample_balanced(corpus, "kind", max_bytes=40_000).collect()
    assert [row.text for row in sample if row.kind != "common"] == [prose(1, 20)]
    assert (
        16_000 < sum(len(row.text) for row in sample if row.kind == "common") <= 20_000
    )


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    # The CRC-32 of "1", "2" and "-3" is 2212294583, 450215437 and 3726841862.
    corpus = documents(spark, [(1, ""), (2, ""), (-3, ""), (None, "")])
    assert dict(corpus.select("doc_id", in_fold(2, 4)).collect()) == {
        1: False,
        2: False,
        -3: True,
        None: False,
    }

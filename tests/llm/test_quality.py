import numpy as np
import pytest

from starmill.llm import convnet, queries
from starmill.llm.convnet import ByteConvNet, Chunks
from starmill.llm.documents import read_corpus_table
from starmill.llm.quality import fit_quality_model, filter_by_quality, score_quality
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    generate_words,
    prose,
    with_clashing_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def shouting(seed: int, count: int) -> str:
    """Generate synthetic low-quality text: uppercase words with exclamation marks."""
    return " ".join(f"{word.upper()}!!" for word in generate_words(seed, count))


@pytest.fixture(scope="module")
def model():
    negatives, positives = (
        [generate(n, 60).encode() for n in range(30)] for generate in (shouting, prose)
    )
    return convnet.train(negatives, positives, steps=40, seed=0)


@pytest.mark.parametrize("length", [0, 1, 255, 256, 257, 480, 481, 5000])
def test_chunks_cover_every_convolution_window(length):
    text = np.random.default_rng(length).integers(0, 250, length, np.uint8).tobytes()
    chunks = Chunks([b"before", text, b"after"])
    text_chunks = [
        row.tobytes() for row in chunks[chunks.offsets[1] : chunks.offsets[2]]
    ]
    windows = (text[start : start + convnet.FILTER_WIDTH] for start in range(length))
    assert all(any(window in chunk for chunk in text_chunks) for window in windows)
    assert text_chunks and all(chunk.rstrip(b"\xff") in text for chunk in text_chunks)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteConvNet(
        *(rng.normal(0, 0.3, w.shape) for w in ByteConvNet.untrained())
    )
    chunks = rng.integers(0, 256, (8, 30), np.uint8)
    labels = np.array([0, 1, 1, 0])
    gradients = network.loss_gradients(chunks, labels)[1]
    for name, weight, gradient in zip(network._fields, network, gradients):
        step = rng.normal(0, 1e-7, weight.shape)
        loss_plus, loss_minus = (
            network._replace(**{name: weight + sign * step}).loss_gradients(
                chunks, labels
            )[0]
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=1e-4
        ), name


def test_held_out_recall_meets_per_class_thresholds(spark, medium_shop):
    labels_df = read_corpus_table(spark, medium_shop, "labels")
    scored_df = (
        queries.quality_scores(spark, medium_shop)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    rows = scored_df.collect()
    for label, min_recall in ((0, 0.85), (1, 0.97)):
        assert (
            np.mean([row.predicted == label for row in rows if row.quality == label])
            >= min_recall
        )


def test_scores_all_edge_case_rows(spark, model):
    mostly_low_quality = f"{prose(1, 500)} {shouting(2, 100_000)}"
    rows = [
        (1, None),
        (2, ""),
        (None, prose(99, 50)),
        (3, mostly_low_quality),
        (3, mostly_low_quality),
    ]
    corpus_df = with_clashing_columns(documents(spark, rows), "score")
    scored_rows = score_quality(corpus_df, model).collect()
    scores = {row.doc_id: row.score for row in scored_rows}
    assert len(scored_rows) == 5 and 0 <= scores[1] == scores[2] <= 1
    assert scores[3] < 0.1 and scores[None] > 0.9
    assert_clashing_columns_preserved(scored_rows)
    filtered_rows = filter_by_quality(corpus_df.filter("text != ''"), model).collect()
    assert [(row.doc_id, row.score) for row in filtered_rows] == [(None, "mine")]
    assert score_quality(corpus_df.limit(0), model).collect() == []


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        ([], 1),
        ([(1, 0), (1, 0), (None, 1), (9, 1), (2, None), (2, 7)], 0),
        ([(1, 1), (2, 0), (3, 0), (3, 1)], 0.5),
    ],
)
def test_score_falls_back_to_prior_when_a_class_has_no_text(spark, labels, expected):
    corpus_df = documents(spark, [(1, "some text"), (2, None), (3, ""), (None, "more")])
    fitted_model = fit_quality_model(corpus_df, documents(spark, labels, LABEL_SCHEMA))
    assert fitted_model.probabilities([b"anything", b""]).tolist() == [expected] * 2


def test_fitting_does_not_depend_on_row_order_or_extra_columns(spark):
    rows = [(n, (prose if n % 3 else shouting)(n, 40)) for n in range(60)]
    labels = [(n, int(n % 3 > 0)) for n in range(60)]
    baseline = documents(spark, rows), documents(spark, labels, LABEL_SCHEMA)
    reordered = (
        with_clashing_columns(documents(spark, rows[::-1]), "quality"),
        with_clashing_columns(documents(spark, labels[::-1], LABEL_SCHEMA), "text"),
    )
    expected, actual = (
        fit_quality_model(*inputs, max_examples=20, steps=5)
        for inputs in (baseline, reordered)
    )
    assert all(map(np.array_equal, expected, actual))

import math
import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from starmill.llm import queries
from starmill.llm.documents import read_corpus_table
from starmill.llm.language import fit_language_model, identify_languages
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    documents,
    prose,
    with_clashing_columns,
)

SCHEMA = "doc_id bigint, text string, lang string"
LETTERS = {"aa": "abcde", "bb": "cdeéf", "cc": "абвгд"}
TRAINING_ROWS = [
    (n, prose(n, 40 + 30 * n, letters=LETTERS[lang]), lang)
    for n, lang in enumerate(LETTERS)
]


@pytest.fixture(scope="module")
def model(spark):
    invalid_rows = [(7, None, "dd"), (8, "123", "ee"), (None, "unlabelled words", None)]
    corpus = with_clashing_columns(
        documents(spark, TRAINING_ROWS + invalid_rows, SCHEMA)
    )
    return fit_language_model(corpus, longest_ngram=3)


def ngrams(word: str, length: int) -> list[str]:
    grams = [
        f" {word} "[start : start + length] for start in range(len(word) + 3 - length)
    ]
    return [gram for gram in grams if gram != " "] if length else [word]


def brute_force(text: str) -> dict:
    counts = defaultdict(dict)
    for _, sample, language in TRAINING_ROWS:
        counts[0][language] = Counter(sample.split())
        for length in (3, 2, 1):
            grams = (
                gram for word in set(sample.split()) for gram in ngrams(word, length)
            )
            counts[length][language] = Counter(grams)
    words = re.findall(r"[^\W\d_]+", text.lower())
    scores = dict.fromkeys(LETTERS, 0.0)
    for word in words:
        for length, counters in counts.items():
            known_grams = [
                g
                for g in ngrams(word, length)
                if any(g in c for c in counters.values())
            ]
            unseen_frequency = 0.1 / max(
                counter.total() for counter in counters.values()
            )
            for language, counter in counters.items():
                for gram in known_grams:
                    frequency = counter[gram] / counter.total() or unseen_frequency
                    scores[language] += (
                        math.log(frequency) / len(known_grams) / len(words)
                    )
            if known_grams:
                break
    best_language = max(scores, key=scores.get)
    probability = math.exp(scores[best_language]) / sum(map(math.exp, scores.values()))
    return {"lang_pred": best_language, "score": pytest.approx(probability)}


def test_scores_match_brute_force(model):
    rng = random.Random(1)
    known_words = [word for _, text, _ in TRAINING_ROWS for word in text.split()]
    unseen_words = prose(9, 60, letters="abcdeéfабxyz").split() + [
        "xyz",
        "É",
        "xbx",
        "«a»",
        "b_2",
    ]
    texts = [
        " ".join(rng.choices(known_words + unseen_words * 3, k=rng.randint(1, 6)))
        for _ in range(80)
    ]
    assert model.predict(pa.array(texts)).to_pylist() == list(map(brute_force, texts))


def test_identify_languages_handles_edge_cases(spark, model):
    mixed_language_text = (
        f"{prose(1, 2000, letters='abcde')} {prose(2, 100_000, letters='абвгд')}"
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "12 – 😀 ́"),
        (4, "语"),
        *[(None, mixed_language_text)] * 2,
    ]
    corpus = with_clashing_columns(documents(spark, rows), "score")
    predictions = identify_languages(corpus, model).sort("doc_id").collect()
    assert [row.lang_pred for row in predictions] == [
        "cc",
        "cc",
        "und",
        "und",
        "und",
        "aa",
    ]
    assert [row.score for row in predictions[2:]] == [0, 0, 0, pytest.approx(1 / 3)]
    assert_clashing_columns_preserved(predictions)
    assert identify_languages(corpus.limit(0), model).collect() == []


def test_model_fit_on_empty_corpus_predicts_undetermined(spark):
    empty_model = fit_language_model(documents(spark, [], SCHEMA))
    assert empty_model.predict(pa.array(["words"])).to_pylist() == [
        {"lang_pred": "und", "score": 0}
    ]


def test_accuracy_on_held_out_documents(spark, medium_shop):
    ground_truth = read_corpus_table(spark, medium_shop, "documents")
    predictions = (
        queries.document_languages(spark, medium_shop)
        .filter("held_out")
        .join(ground_truth, "doc_id")
    )
    count, accuracy = predictions.selectExpr(
        "count(*)", "avg(int(lang_pred = lang))"
    ).first()
    assert count > 250 and accuracy > 0.99

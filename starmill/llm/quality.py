"""A byte-level quality classifier that scores entire documents."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, xxhash64

from starmill.llm import convnet
from starmill.llm.arrays import to_utf8_bytes
from starmill.llm.convnet import ByteConvNet
from starmill.llm.documents import sample_balanced, apply_text_udf
from starmill.operators.joins import semi_join
from starmill.operators.sets import union_all
from starmill.session import Scratch

THRESHOLD = 0.7
_CLASSES = (0, 1)
_WEIGHTS_SCHEMA = "name string, shape array<int>, weights array<float>"


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    max_bytes: int = 32 << 20,
    steps: int = 600,
    seed: int = 0,
) -> ByteConvNet:
    """Train a binary classifier on ``labels`` (``doc_id, quality``), where 1 is good and 0 is bad.

    The network is trained on a class-balanced random sample of at most ``max_examples`` labels and
    ``max_bytes`` of text. Training runs in a single task that returns only the weights. The log
    odds are then adjusted to match the class priors of the full label set.

    Labels that are null, not 0 or 1, or have no matching document are ignored. Duplicate labels
    count once, and conflicting labels both count. Training is skipped unless both classes have
    texts: every text then scores the fraction of good labels, or 1 if there are no labels.
    """
    valid_labels = labels.filter("quality IN (0, 1)").selectExpr(
        "doc_id", "int(quality) AS quality"
    )
    with Scratch(documents.sparkSession) as scratch:
        matched_labels = scratch.store(
            semi_join(valid_labels.distinct(), documents.select("doc_id"))
        )
        class_counts = dict(matched_labels.groupBy("quality").count().collect())
        sampled_labels = union_all(
            matched_labels.filter(f"quality = {label}")
            .orderBy(xxhash64(lit(seed), "doc_id"), "doc_id")
            .limit(max_examples // len(_CLASSES))
            for label in _CLASSES
        )
        texts = scratch.store(
            documents.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
        )
        sample = sample_balanced(texts, "quality", max_bytes, seed).coalesce(1)
        model = model_from_rows(
            sample.mapInArrow(partial(_train, steps, seed), _WEIGHTS_SCHEMA)
        )
    return model.shifted(
        _log_odds(good=class_counts.get(1, 0), bad=class_counts.get(0, 0))
    )


def model_to_rows(spark: SparkSession, model: ByteConvNet) -> DataFrame:
    """Serialize a model as one row per weight array, so it can be stored as a table."""
    return spark.createDataFrame(
        pa.table(_weights_to_record_batch(model)), _WEIGHTS_SCHEMA
    )


def model_from_rows(weights_df: DataFrame) -> ByteConvNet:
    """Deserialize the output of ``model_to_rows``. Empty input returns an untrained model."""
    arrays = {
        row.name: np.float32(row.weights).reshape(row.shape)
        for row in weights_df.collect()
    }
    return ByteConvNet(**arrays) if arrays else ByteConvNet.untrained()


def score_quality(documents: DataFrame, model: ByteConvNet) -> DataFrame:
    """Add ``score``, the probability that a document is good, in one pass without a shuffle.

    The score depends only on the text, which is never truncated. Null or empty text is scored as
    one chunk of padding. Identical texts get identical scores. An existing ``score`` column is
    replaced.
    """
    return documents.withColumn("score", _make_score_udf(model))


def filter_by_quality(
    documents: DataFrame, model: ByteConvNet, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score at least ``threshold``, with their columns unchanged."""
    return documents.filter(_make_score_udf(model) >= threshold)


def _train(
    steps: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    bad_texts, good_texts = texts_by_class = [], []
    for batch in batches:
        for label, text in zip(
            batch["quality"].to_pylist(), to_utf8_bytes(batch["text"])
        ):
            texts_by_class[label].append(text)
    if bad_texts and good_texts:
        yield _weights_to_record_batch(
            convnet.train(sorted(bad_texts), sorted(good_texts), steps, seed)
        )


def _weights_to_record_batch(model: ByteConvNet) -> pa.RecordBatch:
    shapes = pa.array([array.shape for array in model], pa.list_(pa.int32()))
    weights = [array.ravel() for array in model]
    return pa.record_batch(dict(name=model._fields, shape=shapes, weights=weights))


def _make_score_udf(model: ByteConvNet):
    return apply_text_udf(
        lambda texts: pa.array(model.probabilities(to_utf8_bytes(texts)).round(6)),
        "double",
    )


def _log_odds(good: int, bad: int) -> float:
    if good and bad:
        return math.log(good / bad)
    return -math.inf if bad else math.inf

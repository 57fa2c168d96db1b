"""Predict a product's category from its name and price."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max

from starmill.functions.text import lower_case
from starmill.session import materialize

NUM_HASH_FEATURES = 1 << 16
SMOOTHING = 0.02

_NAME = lower_case("ifnull(product_name, '')")
_WORDS = rf"regexp_extract_all({_NAME}, r'\pL+', 0)"
_PRICE_BAND = "concat('price ', ifnull(floor(log2(price)), -1))"


def predict_categories(products_df: DataFrame, held_out: str) -> DataFrame:
    """Return a ``predicted_category`` and ``confidence`` for each unlabelled or held-out product.

    ``held_out`` is a SQL predicate selecting the labelled products to exclude from training, so
    that predictions can be evaluated. The model is naive Bayes over hashed words and a price band;
    its size depends on the number of categories, not the number of products.
    """
    tokenized_df = materialize(
        products_df.filter("product_id IS NOT NULL").selectExpr(
            "product_id",
            "category",
            f"ifnull(category != '' AND NOT ({held_out}), false) AS is_training",
            f"array_append(array_distinct({_WORDS}), {_PRICE_BAND}) AS words",
        )
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    features_df = hashing_tf.transform(tokenized_df)
    training_df = features_df.filter("is_training")
    scoring_df = features_df.filter("NOT is_training")
    if training_df.isEmpty():
        null_prediction_exprs = [
            "string(NULL) AS predicted_category",
            "double(NULL) AS confidence",
        ]
        return scoring_df.selectExpr("product_id", "category", *null_prediction_exprs)
    label_indexer = StringIndexer(inputCol="category", outputCol="label").fit(
        training_df
    )
    model = NaiveBayes(smoothing=SMOOTHING).fit(label_indexer.transform(training_df))
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_category",
        labels=label_indexer.labelsArray[0],
    )
    confidence = array_max(vector_to_array("probability")).alias("confidence")
    predictions_df = label_converter.transform(model.transform(scoring_df))
    return predictions_df.select(
        "product_id", "category", "predicted_category", confidence
    )

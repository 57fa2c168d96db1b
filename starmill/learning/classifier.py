"""Binary classification with logistic regression."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from starmill.functions.columns import comma_join


def with_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add a ``features`` vector column assembled from numeric or boolean SQL expressions."""
    feature_array = expr(f"array({comma_join(map(_to_numeric_feature, features))})")
    return df.withColumn("features", array_to_vector(feature_array))


def predict_probability(
    training_df: DataFrame, scoring_df: DataFrame, features: Sequence[str], label: str
) -> DataFrame:
    """Fit a logistic regression and add the boolean ``label``'s ``probability`` to ``scoring_df``.

    The fitted model is applied as a SQL expression, so scoring stays in whole-stage codegen. If the
    training data lacks either class, no model is fitted and all rows get the smoothed base rate.
    """
    total_count, positive_count = training_df.selectExpr(
        "count(*)", f"count_if({label})"
    ).first()
    if positive_count in (0, total_count):
        return scoring_df.withColumn(
            "probability", lit((positive_count + 1) / (total_count + 2))
        )
    labelled_df = with_features(training_df, features).withColumn(
        "label", expr(f"double({label})")
    )
    model = LogisticRegression(regParam=1e-3, maxIter=50, tol=1e-4).fit(labelled_df)
    weights = model.coefficients.toArray().tolist()
    terms = [
        f"{weight!r}D * {_to_numeric_feature(feature)}"
        for weight, feature in zip(weights, features)
    ]
    log_odds = " + ".join([f"{model.intercept!r}D", *terms])
    return scoring_df.selectExpr("*", f"1 / (1 + exp(-({log_odds}))) AS probability")


def _to_numeric_feature(feature: str) -> str:
    return f"ifnull(double({feature}), 0)"

"""Customer segmentation using k-means."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.sql import DataFrame

from starmill.learning.classifier import with_features
from starmill.session import materialize

# Log-transform the features so that a few outlier customers do not form their own clusters.
FEATURES = ("log1p(recency_days)", "log1p(frequency)", "log1p(greatest(monetary, 0))")


def with_segments(
    rfm_measures: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Add a zero-based ``segment`` by clustering standardised recency, frequency and spend."""
    measures = materialize(rfm_measures)
    if measures.isEmpty():
        return measures.selectExpr("*", "0 AS segment")
    features_df = with_features(measures, FEATURES)
    scaler = StandardScaler(inputCol="features", outputCol="point", withMean=True)
    features_df = scaler.fit(features_df).transform(features_df)
    # Spark's default solver fails when there are fewer distinct points than segments.
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, solver="row")
    kmeans.setFeaturesCol("point").setPredictionCol("segment")
    return (
        kmeans.fit(features_df)
        .transform(features_df)
        .select(*measures.columns, "segment")
    )

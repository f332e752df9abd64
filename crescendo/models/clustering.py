"""K-means clustering."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, count, count_distinct, lit

from crescendo.models.base import SEED, NotConvergedError
from crescendo.operators.moments import compute_feature_moments
from crescendo.operators.scaling import Scaling
from crescendo.operators.training import repartition_deterministically
from crescendo.operators.vectors import VECTOR_COLUMN, pack_features
from crescendo.sources.storage import checkpoint

MAX_ITERATIONS = 300
MAX_STARTS = 5


def with_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    output_col: str,
    seed: int = SEED,
) -> DataFrame:
    """Run k-means on the standardised ``feature_cols`` and add each row's cluster ID as ``output_col``.

    ``k`` is capped at the number of distinct points. Clusters are numbered from 1 by descending mean of the first
    feature.
    """
    df = checkpoint(df)
    n_rows, n_distinct = df.agg(count("*"), count_distinct(*feature_cols)).first()
    k = min(k, n_distinct)
    if k < 2:
        return df.withColumn(output_col, lit(1))

    df = repartition_deterministically(df, n_rows)
    scaling = Scaling.standard(feature_cols, compute_feature_moments(df, feature_cols))
    features_df = (
        pack_features(df, feature_cols)
        .withColumn("_point", array_to_vector(scaling.vector()))
        .drop(VECTOR_COLUMN)
    )
    estimator = KMeans(
        k=k, maxIter=MAX_ITERATIONS, featuresCol="_point", predictionCol="_cluster"
    )
    # With many duplicate points, initialisation can find fewer than k centres, so retry with more init steps.
    for attempt in range(MAX_STARTS):
        clustered_df = (
            estimator.setParams(seed=seed + attempt, initSteps=2 + k * attempt)
            .fit(features_df)
            .transform(features_df)
        )
        cluster_means = dict(
            clustered_df.groupBy("_cluster").avg(feature_cols[0]).collect()
        )
        if len(cluster_means) == k:
            break
    else:
        raise NotConvergedError(
            f"After {MAX_STARTS} starts only {len(cluster_means)} of {k} clusters have members"
        )
    cluster_order = lit(
        sorted(cluster_means, key=lambda cluster: (-cluster_means[cluster], cluster))
    )
    cluster_id = array_position(cluster_order, col("_cluster")).cast("int")
    return clustered_df.withColumn(output_col, cluster_id).drop("_point", "_cluster")

"""Clustering of GPUs into usage profiles, such as idle, bursty and busy, for right-sizing."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.payloads import is_finite
from fleetgauge.session import materialize

FEATURES = ("util_mean", "util_sd", "memory_share")

# k-means can converge to a poor local optimum, so it is reinitialized while the best fit leaves
# more than this fraction of the variance unexplained.
_TARGET_RESIDUAL_RATIO = 0.2
_MAX_INITIALIZATIONS = 5
_MAX_ITERATIONS = 1000


def usage_features(snapshots: DataFrame) -> DataFrame:
    """Return each GPU's utilization mean and stddev and mean memory usage ratio, all in [0, 1]."""
    is_valid = is_finite("util") & is_finite("fb_used") & is_finite("fb_total")
    return (
        snapshots.filter(is_valid & F.expr("gpu_uuid IS NOT NULL AND fb_total > 0"))
        .groupBy("gpu_uuid")
        .agg(
            F.expr("avg(util / 100) AS util_mean"),
            F.expr("stddev_pop(util / 100) AS util_sd"),
            F.expr("avg(fb_used / fb_total) AS memory_share"),
        )
    )


def gpu_usage_clusters(snapshots: DataFrame, k: int = 4) -> DataFrame:
    """Return GPU features and k-means `cluster`, numbered from 1 by ascending mean utilization."""
    features_df = materialize(usage_features(snapshots))
    distinct_count, total_sum_of_squares = features_df.agg(
        F.count_distinct(*FEATURES), F.count("*") * sum(map(F.var_pop, FEATURES))
    ).first()
    k = min(k, distinct_count)
    if k < 2:
        return features_df.withColumn("cluster", F.lit(1))

    vectors_df = features_df.withColumn("features", array_to_vector(F.array(*FEATURES)))
    model = _fit_best_kmeans(
        vectors_df, k, _TARGET_RESIDUAL_RATIO * total_sum_of_squares
    )
    centers = [tuple(center) for center in model.clusterCenters()]
    cluster_ranks = [sorted(centers).index(center) + 1 for center in centers]
    cluster = F.get(F.lit(cluster_ranks), "prediction").alias("cluster")
    return model.transform(vectors_df).select(*features_df.columns, cluster)


def _fit_best_kmeans(vectors_df: DataFrame, k: int, target_cost: float) -> KMeansModel:
    """Return the model with the fewest empty clusters, breaking ties by lowest training cost."""
    candidates = []
    for seed in range(_MAX_INITIALIZATIONS):
        model = KMeans(
            k=k, seed=seed, initSteps=2 + seed, maxIter=_MAX_ITERATIONS, tol=1e-5
        ).fit(vectors_df)
        non_empty_count = sum(size > 0 for size in model.summary.clusterSizes)
        sort_key = (k - non_empty_count, model.summary.trainingCost)
        candidates.append((sort_key, model))
        if sort_key <= (0, target_cost):
            break
    best_model = min(candidates, key=lambda candidate: candidate[0])[1]
    if best_model.summary.numIter >= _MAX_ITERATIONS:
        raise RuntimeError(f"The clusters still moved after {_MAX_ITERATIONS} steps.")
    return best_model

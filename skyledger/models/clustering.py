"""Deterministic k-means clustering of sightings."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, lit

from skyledger.models import training
from skyledger.operators.sessions import SESSION_KEY
from skyledger.scratch import cached


def with_cluster(
    sightings: DataFrame,
    feature_cols: Sequence[str],
    n_clusters: int,
    n_init: int = 1,
    max_iter: int = 100,
) -> DataFrame:
    """Add each sighting's `cluster` id, using the lowest-cost model from `n_init` k-means runs.

    Clusters are numbered in descending order of size.
    """
    features = array(*feature_cols)
    row_count, has_distinct_points = sightings.agg(
        count("*"), F.min(features) != F.max(features)
    ).first()
    if n_clusters < 2 or not has_distinct_points:
        return sightings.withColumn("cluster", lit(0))

    features_df = sightings.withColumn("features", array_to_vector(features))
    kmeans = KMeans(k=n_clusters, maxIter=max_iter, tol=0.1, predictionCol="cluster")
    with cached(
        training.repartition_deterministically(features_df, row_count, SESSION_KEY)
    ) as partitioned_df:
        models = [
            kmeans.fit(partitioned_df, {kmeans.seed: training.SEED + i})
            for i in range(n_init)
        ]
        best_model = min(models, key=lambda model: model.summary.trainingCost)
        size_ranks = _rank_clusters_by_size(best_model)
    clustered = best_model.transform(features_df).drop("features")
    return clustered.withColumn("cluster", lit(size_ranks)[col("cluster")])


def _rank_clusters_by_size(model: KMeansModel) -> list[int]:
    cluster_ids = range(len(model.clusterCenters()))
    sizes = model.summary.clusterSizes
    ids_by_size = sorted(cluster_ids, key=lambda cluster_id: -sizes[cluster_id])
    return [ids_by_size.index(cluster_id) for cluster_id in cluster_ids]

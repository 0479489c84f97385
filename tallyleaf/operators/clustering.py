"""K-means clustering on a numeric array column, using MLlib."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tallyleaf.runtime import checkpoint_by_key, create_small_df


def cluster_rows(
    df: DataFrame, key: str, features_col: str, k: int, seed: int = 1
) -> DataFrame:
    """Cluster rows and return ``key``, ``cluster_no`` and ``sq_distance`` to the centroid.

    Produces ``k`` non-empty clusters unless there are fewer distinct points. Clusters are
    numbered from 1 by descending size, with ties broken by smallest key.
    """
    points = checkpoint_by_key(df.select(key, F.col(features_col).alias("point")), key)
    if points.isEmpty():
        return points.select(
            key, F.lit(1).alias("cluster_no"), F.lit(0.0).alias("sq_distance")
        )
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    kmeans = KMeans(k=k, seed=seed, maxIter=50, tol=1e-3, predictionCol="cluster")
    assigned = kmeans.fit(vectors).transform(vectors).drop("features")

    summary = _summarise_clusters(assigned)
    while empty_clusters := set(range(k)) - {row.cluster for row in summary}:
        # K-means may leave a cluster empty. Fill it by bisecting the cluster with the widest range.
        widest = max(summary, key=lambda row: row.high - row.low)
        if widest.high == widest.low:
            break
        upper_half = (
            F.get("point", widest.axis) - widest.low > (widest.high - widest.low) / 2
        )
        new_cluster = F.when(
            (F.col("cluster") == widest.cluster) & upper_half, min(empty_clusters)
        )
        assigned = assigned.withColumn("cluster", F.coalesce(new_cluster, "cluster"))
        summary = _summarise_clusters(assigned)

    sizes = assigned.groupBy("cluster").agg(-F.count("*"), F.min(key)).collect()
    clusters = [
        (cluster, cluster_no, [row.mean for row in summary if row.cluster == cluster])
        for cluster_no, (cluster, _, _) in enumerate(
            sorted(sizes, key=lambda row: row[1:]), 1
        )
    ]
    centroids = create_small_df(
        df.sparkSession, clusters, "cluster int, cluster_no int, mean array<double>"
    )
    sq_diffs = F.zip_with("point", "mean", lambda value, mean: (value - mean) ** 2)
    sq_distance = F.aggregate(sq_diffs, F.lit(0.0), lambda acc, x: acc + x)
    joined = assigned.join(F.broadcast(centroids), "cluster")
    return joined.select(key, "cluster_no", sq_distance.alias("sq_distance"))


def _summarise_clusters(assigned: DataFrame) -> list[Row]:
    """Collect the mean, min and max per cluster and axis, sorted by cluster and then axis."""
    coordinates = assigned.select(
        "cluster", F.posexplode("point").alias("axis", "value")
    )
    summary = coordinates.groupBy("cluster", "axis").agg(
        F.avg("value").alias("mean"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return sorted(summary.collect())

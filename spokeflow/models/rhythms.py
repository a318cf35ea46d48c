"""Station clustering and similarity search on daily profiles (mean fill by hour of day)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spokeflow.operators.readings import compute_daily_profiles
from spokeflow.operators.similarity import find_similar_vectors
from spokeflow.session import checkpointed, new_scratch_path, stored
from spokeflow.sources.tables import dock_readings

_SEEDS = range(10)


def cluster_profiles(
    profiles: DataFrame, path: str, num_clusters: int = 5
) -> DataFrame:
    """Group ``station_id, profile`` rows into ``num_clusters`` clusters with k-means.

    There are fewer clusters if there are not enough distinct profiles. Each cluster's number, size
    and centroid are written to ``path``. Clusters are numbered in order of their smallest station id.
    """
    labeled_df = _assign_clusters(checkpointed(profiles), num_clusters)
    mean_profile = F.array(*(F.avg(F.col("profile")[hour]) for hour in range(24)))
    clusters_df = labeled_df.groupBy("label").agg(
        F.min("station_id").alias("least_station"),
        F.count("*").alias("size"),
        mean_profile.alias("mean_profile"),
    )
    # With at most ``num_clusters`` rows, the unpartitioned window and the broadcast are safe.
    numbered_df = clusters_df.withColumn(
        "cluster_no", F.row_number().over(Window.orderBy("least_station"))
    )
    squared_diffs = F.zip_with(
        "profile", "mean_profile", lambda value, mean: F.pow(value - mean, 2)
    )
    return labeled_df.join(F.broadcast(stored(numbered_df, path)), "label").select(
        "station_id",
        "cluster_no",
        (_array_sum(F.col("profile")) / 24).alias("mean_fill"),
        F.sqrt(_array_sum(squared_diffs)).alias("centre_distance"),
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    if profiles.select("profile").distinct().count() <= num_clusters:
        return profiles.withColumn("label", F.xxhash64("profile"))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    for seed in _SEEDS:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="label"
        )
        model = kmeans.fit(features_df)
        cluster_sizes = model.summary.clusterSizes
        if len(cluster_sizes) == num_clusters and all(cluster_sizes):
            return model.transform(features_df).drop("features")
    raise RuntimeError(f"No start of k-means filled all {num_clusters} clusters.")


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's five nearest neighbors by daily profile, across all networks."""
    profiles = compute_daily_profiles(dock_readings(spark, data_dir)).toDF(
        "id", "vector"
    )
    return find_similar_vectors(profiles, 5).selectExpr(
        "id AS station_id",
        "place",
        "other_id AS similar_id",
        "distance AS profile_distance",
    )


def usage_pattern_clusters(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> DataFrame:
    """Cluster stations into five usage patterns, such as emptying or filling in the morning."""
    profiles = compute_daily_profiles(dock_readings(spark, data_dir))
    return cluster_profiles(profiles, path or new_scratch_path(spark, "usage-patterns"))

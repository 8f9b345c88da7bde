"""Clustering of zones by their hourly pickup distribution."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.times import local_hour
from cabflow.schemas import PICKUP_TIME, PICKUP_ZONE
from cabflow.sources.filesystem import materialize


def build_hourly_profiles(rides: DataFrame, min_pickups: int) -> DataFrame:
    """Return each zone's pickup count, peak local hour and ``profile`` of 24 hourly shares."""
    hourly_counts = F.array(*(F.count_if(F.col("hour") == hour) for hour in range(24)))
    return (
        rides.dropna(subset=[PICKUP_TIME, PICKUP_ZONE])
        .select(PICKUP_ZONE, local_hour(PICKUP_TIME).alias("hour"))
        .groupBy(PICKUP_ZONE)
        .agg(F.count("*").alias("pickup_count"), hourly_counts.alias("counts"))
        .filter(F.col("pickup_count") >= min_pickups)
        .select(
            PICKUP_ZONE,
            "pickup_count",
            (F.array_position("counts", F.array_max("counts")) - 1)
            .cast("int")
            .alias("peak_hour"),
            F.transform("counts", lambda count: count / F.col("pickup_count")).alias(
                "profile"
            ),
        )
    )


def cluster_zones(
    rides: DataFrame, num_clusters: int = 4, min_pickups: int = 50, num_runs: int = 4
) -> DataFrame:
    """Assign a ``cluster_no`` to each zone with at least ``min_pickups``, by k-means on its profile.

    K-means can converge to a poor local optimum, so several seeds are fitted in parallel. The model
    with the fewest empty clusters is selected, with ties broken by training cost.
    """
    profiles = materialize(build_hourly_profiles(rides, min_pickups))
    columns = profiles.drop("profile").columns
    if profiles.isEmpty():
        return profiles.select(*columns, F.lit(0).alias("cluster_no"))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))

    @inheritable_thread_target(rides.sparkSession)
    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(
            k=num_clusters, seed=seed, solver="row", initSteps=4, maxIter=500, tol=1e-9
        )
        return kmeans.setPredictionCol("cluster_no").fit(features_df)

    def score_model(model: KMeansModel) -> tuple[int, float]:
        num_non_empty = sum(size > 0 for size in model.summary.clusterSizes)
        return num_clusters - num_non_empty, model.summary.trainingCost

    with ThreadPoolExecutor(num_runs) as pool:
        best_model = min(pool.map(fit, range(num_runs)), key=score_model)
    return best_model.transform(features_df).select(*columns, "cluster_no")

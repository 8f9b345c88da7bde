"""Predict a ride's dropoff zone from its pickup zone."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.rides import has_route
from cabflow.operators.sizing import join_lookup
from cabflow.schemas import DROPOFF_ZONE, PICKUP_TIME, PICKUP_ZONE, ROUTE
from cabflow.sources.filesystem import materialize

PREDICTION_COLUMNS = ("guess_1", "guess_2", "guess_3")

# Weight of the citywide prior, as a pseudocount of rides per pickup zone.
_PRIOR_RIDES = 30


def filter_routed_rides(rides: DataFrame) -> DataFrame:
    """Return rides that have a pickup time, pickup zone and dropoff zone."""
    return rides.filter(F.col(PICKUP_TIME).isNotNull() & has_route())


def predict_destinations(training: DataFrame, rides: DataFrame) -> DataFrame:
    """Add the three most likely dropoff zones to ``rides`` as ``PREDICTION_COLUMNS``.

    Each pickup zone's counts are smoothed toward the citywide distribution. Low-volume zones rely
    more on this prior, and unseen zones fall back to the most popular destinations overall.
    """
    routes = materialize(
        filter_routed_rides(training).groupBy(*ROUTE).agg(F.count("*").alias("rides"))
    )
    total_rides = routes.select(F.sum("rides")).scalar()
    priors = materialize(
        routes.groupBy(DROPOFF_ZONE)
        .agg(F.sum("rides").alias("arrivals"))
        .select(
            DROPOFF_ZONE,
            (_PRIOR_RIDES * F.col("arrivals") / total_rides).alias("prior"),
        )
    )
    top_priors = priors.orderBy(F.desc("prior"), DROPOFF_ZONE).take(
        len(PREDICTION_COLUMNS)
    )
    global_top_k = F.lit([row[DROPOFF_ZONE] for row in top_priors]).cast("array<int>")

    # A destination with no rides from a pickup zone can only qualify if it is in the global top k.
    fallbacks = routes.select(
        PICKUP_ZONE, F.explode(global_top_k).alias(DROPOFF_ZONE), F.lit(0)
    )
    candidates = (
        routes.union(fallbacks).groupBy(*ROUTE).agg(F.sum("rides").alias("rides"))
    )
    rank_window = Window.partitionBy(PICKUP_ZONE).orderBy(
        (F.col("rides") + F.col("prior")).desc(), DROPOFF_ZONE
    )
    top_k_by_zone = materialize(
        join_lookup(candidates, priors, [DROPOFF_ZONE])
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= len(PREDICTION_COLUMNS))
        .groupBy(PICKUP_ZONE)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", DROPOFF_ZONE))).alias(
                "_shortlist"
            )
        )
    )
    top_k = F.coalesce(F.col("_shortlist")[DROPOFF_ZONE], global_top_k)
    return join_lookup(rides, top_k_by_zone, [PICKUP_ZONE], "left").select(
        *rides.columns,
        *(F.get(top_k, i).alias(name) for i, name in enumerate(PREDICTION_COLUMNS))
    )

"""Approximate aggregations using mergeable, bounded-size sketches.

Sketches are built map-side, so even a hot key shuffles only one sketch per task.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.rides import duration_seconds, has_route
from cabflow.functions.times import local_day
from cabflow.schemas import DROPOFF_TIME, DROPOFF_ZONE, PICKUP_TIME, PICKUP_ZONE, ROUTE

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000

# 2**14 registers: 16 kB per sketch and a standard error of 0.8%.
_HLL_REGISTER_BITS = 14

# A frequent-items sketch of this many routes overcounts by at most 0.043% of its rides.
_TRACKED_ROUTES = 6144


def _encode_route() -> Column:
    """Pack a route into a long: pickup zone in the high 32 bits, dropoff zone in the low 32."""
    low_bits = F.col(DROPOFF_ZONE).cast("long").bitwiseAND(0xFFFFFFFF)
    return F.shiftleft(F.col(PICKUP_ZONE).cast("long"), 32).bitwiseOR(low_bits)


def _decode_route(encoded_route: Column) -> tuple[Column, Column]:
    return (
        F.shiftright(encoded_route, 32).cast("int").alias(PICKUP_ZONE),
        F.shiftright(F.shiftleft(encoded_route, 32), 32)
        .cast("int")
        .alias(DROPOFF_ZONE),
    )


def estimate_route_percentiles(rides: DataFrame) -> DataFrame:
    """Compute the exact ride count and approximate p50, p90 and p99 duration per route."""
    percentiles = (50, 90, 99)
    estimates = F.percentile_approx(
        duration_seconds(),
        [percent / 100 for percent in percentiles],
        _PERCENTILE_ACCURACY,
    )
    return (
        rides.dropna(subset=[PICKUP_TIME, DROPOFF_TIME])
        .groupBy(*ROUTE)
        .agg(
            F.count("*").alias("trip_count"),
            *(
                estimates[i].alias(f"p{percent}_sec")
                for i, percent in enumerate(percentiles)
            ),
        )
    )


def build_daily_route_sketches(rides: DataFrame) -> DataFrame:
    """Count rides and build a HyperLogLog sketch of routes per dropoff day and vendor."""
    return (
        rides.filter(has_route() & F.col(DROPOFF_TIME).isNotNull())
        .groupBy(local_day(DROPOFF_TIME).alias("local_day"), "vendor_id")
        .agg(
            F.count("*").alias("trip_count"),
            F.hll_sketch_agg(_encode_route(), _HLL_REGISTER_BITS).alias("routes"),
        )
    )


def estimate_distinct_routes(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling 7-day distinct routes per vendor from the daily sketches."""
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("local_day", F.col("age")).alias("local_day"), "vendor_id")
        .agg(
            F.sum(F.when(is_same_day, F.col("trip_count"))).alias("trip_count"),
            F.hll_sketch_estimate(
                F.hll_union_agg(F.when(is_same_day, F.col("routes")))
            ).alias("routes_day"),
            F.hll_sketch_estimate(F.hll_union_agg("routes")).alias("routes_week"),
        )
        .filter(F.col("trip_count").isNotNull())
    )


def find_heavy_hitter_routes(rides: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Return each received day's ride count and the ``routes`` with at least ``min_share`` of it.

    Supports streaming, with one sketch of state per day. Counts are never underestimated, so there
    are no false negatives.
    """
    top_k = F.call_function(
        "approx_top_k",
        _encode_route(),
        F.lit(math.ceil(2 / min_share)),
        F.lit(_TRACKED_ROUTES),
    )
    daily_counts = (
        rides.filter(has_route())
        .groupBy(local_day("received_at").alias("received_day"))
        .agg(F.count("*").alias("day_count"), top_k.alias("tracked"))
    )
    heavy_hitters = F.filter(
        "tracked", lambda x: x["count"] >= min_share * F.col("day_count")
    )
    routes = F.transform(
        heavy_hitters,
        lambda x: F.struct(
            *_decode_route(x["item"]), x["count"].alias("estimated_count")
        ),
    )
    return daily_counts.select("received_day", routes.alias("routes"), "day_count")

"""Travel time analytics: hourly route statistics, slowdown detection and point-in-time ETAs."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.rides import duration_seconds, has_plausible_duration, has_route
from cabflow.functions.times import (
    WATERMARK_SECONDS,
    add_seconds,
    half_hour_index,
    half_hour_start,
    is_weekend,
    local_day,
    local_hour,
)
from cabflow.operators.skew import KeySalter, drop_placeholder_rows
from cabflow.schemas import DROPOFF_TIME, PICKUP_TIME, ROUTE


def filter_valid_durations(rides: DataFrame) -> DataFrame:
    """Keep rides with a route and a plausible duration, and add a ``duration`` column."""
    valid_rides = rides.filter(has_route() & has_plausible_duration())
    return valid_rides.withColumn("duration", duration_seconds())


def build_travel_time_matrix(rides: DataFrame) -> DataFrame:
    """Compute mean, exact median and exact p90 duration per route, weekend flag and pickup hour.

    Percentiles are computed from a duration histogram. There are 10,800 plausible durations, which
    bounds the number of rows sorted per group.
    """
    group_keys = (*ROUTE, "is_weekend", "pickup_hour")
    group_window = Window.partitionBy(*group_keys)
    histogram = (
        filter_valid_durations(rides)
        .withColumn("is_weekend", is_weekend(local_day(PICKUP_TIME)))
        .withColumn("pickup_hour", local_hour(PICKUP_TIME))
        .groupBy(*group_keys, "duration")
        .agg(F.count("*").alias("rides"))
        .withColumn("up_to_here", F.sum("rides").over(group_window.orderBy("duration")))
        .withColumn("in_cell", F.sum("rides").over(group_window))
    )

    def compute_percentile(percent: int) -> Column:
        reaches_percentile = 100 * F.col("up_to_here") >= percent * F.col("in_cell")
        return F.min(F.when(reaches_percentile, F.col("duration")))

    return histogram.groupBy(*group_keys).agg(
        F.sum("rides").alias("trip_count"),
        (F.sum(F.col("duration") * F.col("rides")) / F.sum("rides")).alias("avg_sec"),
        compute_percentile(50).alias("median_sec"),
        compute_percentile(90).alias("p90_sec"),
    )


def find_slowdowns(
    rides: DataFrame,
    min_percent: int = 150,
    min_route_rides: int = 20,
    min_window_rides: int = 2,
) -> DataFrame:
    """Find half hours where a route's mean duration exceeds ``min_percent`` of its overall mean."""
    route_window = Window.partitionBy(*ROUTE)
    half_hour_totals = (
        filter_valid_durations(rides)
        .groupBy(*ROUTE, half_hour_index(DROPOFF_TIME).alias("half_hour"))
        .agg(F.count("*").alias("rides"), F.sum("duration").alias("seconds"))
        .withColumns(
            {
                "route_rides": F.sum("rides").over(route_window),
                "route_seconds": F.sum("seconds").over(route_window),
            }
        )
        .filter(
            (F.col("route_rides") >= min_route_rides)
            & (F.col("rides") >= min_window_rides)
        )
    )

    # Cross-multiply and compare integers to avoid rounding errors at the threshold.
    def multiply(seconds_col: str, count_col: str, percent: int) -> Column:
        return F.col(seconds_col).cast("decimal(38,0)") * F.col(count_col) * percent

    is_slow = multiply("seconds", "route_rides", 100) > multiply(
        "route_seconds", "rides", min_percent
    )
    window_mean = F.col("seconds") / F.col("rides")
    route_mean = F.col("route_seconds") / F.col("route_rides")
    return half_hour_totals.filter(is_slow).select(
        half_hour_start(F.col("half_hour")).alias("window_start"),
        *ROUTE,
        F.col("rides").alias("window_trip_count"),
        window_mean.alias("window_avg_sec"),
        route_mean.alias("route_avg_sec"),
        (window_mean / route_mean).alias("slowdown"),
    )


def compute_eta_as_of(
    rides: DataFrame, delay_seconds: int = WATERMARK_SECONDS
) -> DataFrame:
    """Return each ride's duration with its route's latest half-hour mean available at pickup.

    A window's mean is published ``delay_seconds`` after it ends, using the rides received by then.
    The as-of join unions rides with estimates, sorts each route by time and forward-fills.
    """
    valid_rides = filter_valid_durations(rides)
    published_at = add_seconds(
        half_hour_start(half_hour_index(DROPOFF_TIME) + 1), delay_seconds
    )
    estimates = (
        valid_rides.filter(F.col("received_at") <= published_at)
        .groupBy(*ROUTE, half_hour_index(DROPOFF_TIME).alias("half_hour"))
        .agg(F.avg("duration").alias("estimate_sec"))
        .withColumn("basis_window_start", half_hour_start(F.col("half_hour")))
    )
    last_published = half_hour_index(add_seconds(PICKUP_TIME, -delay_seconds)) - 1
    salter = KeySalter(
        valid_rides.withColumn("half_hour", last_published),
        ROUTE,
        identity=["record_id"],
    )
    as_of_window = salter.window.orderBy("half_hour")
    forward_fill_cols = {
        name: F.last(name, ignorenulls=True).over(as_of_window)
        for name in ("basis_window_start", "estimate_sec")
    }
    return drop_placeholder_rows(
        salter.fill(estimates).withColumns(forward_fill_cols)
    ).select("record_id", *forward_fill_cols, F.col("duration").alias("actual_sec"))

"""Core ride aggregations. Each supports both batch and streaming DataFrames.

All are built on sums and counts, which Spark partially aggregates before a single shuffle, so hot
zones or routes cause no skew. Null zones form their own groups. Timestamps that are null, or whose
window bounds would overflow, are excluded from windowed aggregations.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from cabflow.functions.rides import duration_seconds
from cabflow.functions.times import HALF_HOURS, Windows, fits_in_windows
from cabflow.schemas import DROPOFF_TIME, DROPOFF_ZONE, PICKUP_TIME, PICKUP_ZONE, ROUTE

_TOTAL_COLUMNS = (
    "duration_sum",
    "duration_count",
    "amount_sum",
    "amount_count",
    "trip_count",
)


def route_stats(rides: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute mean duration, mean total amount, ride count and any ``extra_aggs`` per route."""
    return rides.groupBy(*ROUTE).agg(
        F.avg(duration_seconds()).cast("float").alias("avg_trip_duration_in_sec"),
        F.avg("total_amount").cast("float").alias("avg_total_amount"),
        F.count("*").alias("trip_count"),
        *extra_aggs,
    )


def count_pickups(rides: DataFrame, windows: Windows = HALF_HOURS) -> DataFrame:
    """Count rides per pickup time window and pickup zone."""
    grouped = _group_by_window(rides, windows, PICKUP_TIME, [PICKUP_ZONE])
    return grouped.agg(F.count("*").alias("trip_pickup_count"))


def count_dropoffs(rides: DataFrame, windows: Windows = HALF_HOURS) -> DataFrame:
    """Count rides per dropoff time window and dropoff zone."""
    grouped = _group_by_window(rides, windows, DROPOFF_TIME, [DROPOFF_ZONE])
    return grouped.agg(F.count("*").alias("trip_dropoff_count"))


def _group_by_window(
    rides: DataFrame, windows: Windows, time_col: str, keys: Sequence[str]
) -> GroupedData:
    return rides.filter(fits_in_windows(time_col)).groupBy(
        windows.over(time_col), *keys
    )


def compute_window_stats(
    rides: DataFrame, windows: Windows = HALF_HOURS, keys: Sequence[str] = ROUTE
) -> DataFrame:
    """Compute ride statistics per dropoff window and ``keys``.

    Returns the mean duration, mean total amount (rounded to cents) and ride count.
    """
    return _group_by_window(rides, windows, DROPOFF_TIME, keys).agg(
        F.avg(duration_seconds())
        .cast("float")
        .alias("avg_window_trip_duration_in_sec"),
        F.round(F.avg("total_amount"), 2)
        .cast("float")
        .alias("avg_window_total_amount"),
        F.count("*").alias("window_trip_count"),
    )


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with ``window_start`` and ``window_end`` at its position."""
    index = df.columns.index("window")
    bounds = (
        F.col(f"window.{bound}").alias(f"window_{bound}") for bound in ("start", "end")
    )
    return df.select(*df.columns[:index], *bounds, *df.columns[index + 1 :])


def compute_route_totals(rides: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Compute the sums and counts underlying ``compute_route_stats``.

    Unlike means, these partial aggregates can be merged exactly.
    """
    return rides.groupBy(*ROUTE).agg(
        F.sum(duration_seconds().cast("double")).alias("duration_sum"),
        F.count(duration_seconds()).alias("duration_count"),
        F.sum("total_amount").alias("amount_sum"),
        F.count("total_amount").alias("amount_count"),
        F.count("*").alias("trip_count"),
        *extra_aggs,
    )


def merge_route_totals(
    left: DataFrame, right: DataFrame, *extra_aggs: Column
) -> DataFrame:
    """Merge two sets of route totals by summing them per route."""
    sums = (F.sum(name).alias(name) for name in _TOTAL_COLUMNS)
    return left.unionByName(right).groupBy(*ROUTE).agg(*sums, *extra_aggs)


def route_stats_from_totals(totals: DataFrame) -> DataFrame:
    """Convert route totals to the ``compute_route_stats`` schema, preserving extra columns."""
    return totals.select(
        *ROUTE,
        F.try_divide("duration_sum", "duration_count")
        .cast("float")
        .alias("avg_trip_duration_in_sec"),
        F.try_divide("amount_sum", "amount_count")
        .cast("float")
        .alias("avg_total_amount"),
        "trip_count",
        *(name for name in totals.columns if name not in (*ROUTE, *_TOTAL_COLUMNS)),
    )

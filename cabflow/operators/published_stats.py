"""Deduplication and aggregation of a statistics topic with many updates per window and route."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.times import half_hour_index, local_day
from cabflow.schemas import ROUTE, WINDOW_BOUNDS, WINDOW_METRICS

STAT_KEY = (*WINDOW_BOUNDS, *ROUTE)

# Sort key that orders messages for the same window and route from oldest to newest.
PUBLICATION_ORDER = ("msg_timestamp", "partition_id", "msg_offset")


def get_latest_stats(stats: DataFrame) -> DataFrame:
    """Return the latest full record per window and route. Can be reapplied to merge its own results."""
    latest = F.max(F.struct(*PUBLICATION_ORDER, *WINDOW_METRICS)).alias("newest")
    return (
        stats.groupBy(*STAT_KEY)
        .agg(latest)
        .select(local_day("window_start").alias("local_day"), *STAT_KEY, "newest.*")
    )


def rollup_daily_stats(latest_stats: DataFrame) -> DataFrame:
    """Roll up half-hour windows per day and route, weighting the averages by trip count."""
    trip_count = F.coalesce("window_trip_count", F.lit(0))

    def weighted_avg(avg_col: str) -> Column:
        weight = F.when(F.col(avg_col).isNotNull(), trip_count)
        return F.try_divide(
            F.sum(F.col(avg_col).cast("double") * weight), F.sum(weight)
        )

    return latest_stats.groupBy("local_day", *ROUTE).agg(
        F.count("*").alias("window_count"),
        F.sum(trip_count).alias("trip_count"),
        weighted_avg("avg_window_trip_duration_in_sec").alias("avg_duration_sec"),
        weighted_avg("avg_window_total_amount").alias("avg_total_amount"),
    )


def count_revisions(stats: DataFrame) -> DataFrame:
    """Count the revisions and unchanged repeats per window, and find when its metrics last changed.

    ``stats`` must already be deduplicated. A route's messages are first compared within each half
    hour of publish time, so a continually republished route is still spread over many tasks.
    """
    metrics = F.struct(*WINDOW_METRICS)
    runs = stats.select(
        *STAT_KEY,
        half_hour_index("msg_timestamp").alias("block"),
        F.struct(*PUBLICATION_ORDER).alias("position"),
        metrics.alias("opening"),
        metrics.alias("closing"),
        F.lit(1).alias("message_count"),
        F.lit(0).alias("revision_count"),
        F.lit(None).cast("timestamp").alias("revised_at"),
    )
    routes = _merge_adjacent_runs(
        _merge_adjacent_runs(runs, (*STAT_KEY, "block")), STAT_KEY
    )
    return routes.groupBy(*WINDOW_BOUNDS).agg(
        F.sum("message_count").alias("message_count"),
        F.count("*").alias("route_count"),
        F.sum("revision_count").alias("revision_count"),
        F.sum(F.col("message_count") - F.col("revision_count") - 1).alias(
            "repeat_count"
        ),
        F.max(F.coalesce("revised_at", "position.msg_timestamp")).alias("settled_at"),
    )


def _merge_adjacent_runs(runs: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Merge adjacent runs of messages, counting a revision where metrics change at a run boundary."""
    previous_metrics = F.lag("closing").over(
        Window.partitionBy(*keys).orderBy("position")
    )
    boundary_revised_at = F.when(
        F.col("opening") != previous_metrics, F.col("position.msg_timestamp")
    )
    return (
        runs.withColumn("seam_revised_at", boundary_revised_at)
        .groupBy(*keys)
        .agg(
            F.min("position").alias("position"),
            F.min_by("opening", "position").alias("opening"),
            F.max_by("closing", "position").alias("closing"),
            F.sum("message_count").alias("message_count"),
            (F.sum("revision_count") + F.count("seam_revised_at")).alias(
                "revision_count"
            ),
            F.max(F.greatest("revised_at", "seam_revised_at")).alias("revised_at"),
        )
    )

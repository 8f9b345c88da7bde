"""Batch plans over the full history of landed rides."""

from pyspark.sql import DataFrame, SparkSession

from cabflow.functions.times import LOCAL_DAYS, SLIDING_HALF_HOURS
from cabflow.jobs.curate import curate
from cabflow.jobs.stats_tables import RouteStatsTable, backfill_window_stats
from cabflow.operators import (
    communities,
    demand,
    fleet,
    lateness,
    quality,
    ride_stats,
    sketches,
    travel_times,
    zone_graph,
)
from cabflow.operators.history import collect_local_days
from cabflow.operators.ride_stats import flatten_window
from cabflow.plans.workspace import Workspace
from cabflow.sources.tables import read_table


def route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute average duration, average total amount and ride count per route."""
    return ride_stats.route_stats(_read_rides(spark, data_dir))


def route_stats_local_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route statistics in one-day windows that start at local midnight."""
    return flatten_window(
        ride_stats.compute_window_stats(_read_rides(spark, data_dir), LOCAL_DAYS)
    )


def route_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route statistics per 30-minute window, matching the streaming output."""
    return flatten_window(ride_stats.compute_window_stats(_read_rides(spark, data_dir)))


def route_window_stats_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute route statistics in 30-minute windows that slide by 15 minutes."""
    return flatten_window(
        ride_stats.compute_window_stats(
            _read_rides(spark, data_dir), SLIDING_HALF_HOURS
        )
    )


def pickup_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone and 30-minute window."""
    return flatten_window(ride_stats.count_pickups(_read_rides(spark, data_dir)))


def pickup_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pickups per zone in 30-minute windows that slide by 15 minutes."""
    return flatten_window(
        ride_stats.count_pickups(_read_rides(spark, data_dir), SLIDING_HALF_HOURS)
    )


def dropoff_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropoffs per zone and 30-minute window."""
    return flatten_window(ride_stats.count_dropoffs(_read_rides(spark, data_dir)))


def dropoff_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count dropoffs per zone in 30-minute windows that slide by 15 minutes."""
    return flatten_window(
        ride_stats.count_dropoffs(_read_rides(spark, data_dir), SLIDING_HALF_HOURS)
    )


def backfill_route_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill 30-minute route statistics into a table partitioned by day for per-day reloads."""
    workspace = Workspace(spark, data_dir, "backfill_route_window_stats")
    table = workspace.day_table("window_stats")
    backfill_window_stats(workspace.table("rides"), table)
    return table.read()


def merge_route_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge route statistics incrementally: earlier days, the last day, then a retry of that day."""
    workspace = Workspace(spark, data_dir, "merge_route_stats")
    rides = workspace.table("rides")
    table = RouteStatsTable(spark, workspace.path("route_stats"))
    days = collect_local_days(rides, "received_at")
    for batch_days in (days[:-1], days[-1:], days[-1:]):
        table.merge(rides, batch_days)
    return table.read()


def watermark_delay_sizing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rides per vendor that watermark delays of one minute and longer could drop."""
    return lateness.watermark_losses(_read_rides(spark, data_dir))


def ride_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per day and vendor, the invalid rides that silently distort the statistics."""
    return quality.build_quality_report(
        _read_rides(spark, data_dir), _read_zones(spark, data_dir)
    )


def curate_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a curated ride table and return the validation result for every input row."""
    workspace = Workspace(spark, data_dir, "curate_rides")
    curated_log = workspace.log("kept")
    curate(workspace.table("rides"), curated_log, workspace.quarantine)
    all_rides = curated_log.read().unionByName(workspace.quarantine.read())
    return all_rides.select("record_id", "trip_duration_in_sec", "verdict")


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rides whose total amount is an outlier for their route."""
    return quality.fare_outliers(_read_rides(spark, data_dir))


def zone_demand_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a gap-filled 30-minute series per zone, with a moving average and a running balance."""
    return demand.demand_series(
        _read_rides(spark, data_dir), _read_zones(spark, data_dir)
    )


def demand_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 30-minute windows where a zone's pickups reach three times its time-of-day baseline."""
    return demand.demand_spikes(_read_rides(spark, data_dir))


def route_slowdowns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect congestion: 30-minute windows where a route takes 1.5 times its baseline duration."""
    return travel_times.find_slowdowns(_read_rides(spark, data_dir))


def ride_eta_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest ETAs using the 30-minute statistics available as of each pickup."""
    return travel_times.compute_eta_as_of(_read_rides(spark, data_dir))


def route_travel_time_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute typical and tail travel times by route, hour and day type."""
    return travel_times.build_travel_time_matrix(_read_rides(spark, data_dir))


def rides_in_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure fleet load per 30-minute window: active rides, ride time and peak concurrency."""
    return fleet.rides_in_progress(_read_rides(spark, data_dir))


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up revenue by day, vendor and payment type, with subtotals and a grand total."""
    return fleet.revenue_rollup(_read_rides(spark, data_dir))


def approx_route_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail durations per route, which are more robust to meter errors than means."""
    return sketches.estimate_route_percentiles(_read_rides(spark, data_dir))


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each vendor's distinct route count per day and week from stored daily sketches."""
    workspace = Workspace(spark, data_dir, "approx_distinct_routes")
    sketch_table = workspace.keyed_table("route_sketches", ("local_day", "vendor_id"))
    sketch_table.write(sketches.build_daily_route_sketches(workspace.table("rides")))
    return sketches.estimate_distinct_routes(sketch_table.read())


def zone_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank zones by PageRank over the pickup-to-dropoff graph."""
    return zone_graph.zone_rank(_read_rides(spark, data_dir))


def fastest_zone_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all-pairs shortest paths by mean route duration, including pairs with no direct rides."""
    return zone_graph.find_fastest_paths(_read_rides(spark, data_dir))


def balance_route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily origin-destination flows from daily zone totals and historical flows."""
    return zone_graph.estimate_zone_flows(_read_rides(spark, data_dir))


def zone_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect zone communities: service areas within which rides tend to stay."""
    return communities.detect_zone_communities(
        _read_rides(spark, data_dir), _read_zones(spark, data_dir)
    )


def _read_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "rides")


def _read_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "taxi_zones")

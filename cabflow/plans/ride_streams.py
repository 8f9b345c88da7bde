"""Plans that read the landed rides as a stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.times import SLIDING_HALF_HOURS
from cabflow.operators import demand, sketches
from cabflow.operators.ride_stats import count_dropoffs, flatten_window
from cabflow.plans.workspace import Workspace
from cabflow.schemas import (
    DROPOFF_TIME,
    DROPOFF_ZONE,
    PICKUP_TIME,
    PICKUP_ZONE,
    ROUTE,
    STATS_FIELDS,
)
from cabflow.streaming import closing_windows, feed_watch, ingest, route_updates
from cabflow.streaming.replay import Replay
from cabflow.streaming.runner import Output

_EMPTY_BATCH = ()

# Batch size in days for replays whose results don't depend on batch boundaries.
_DAYS_PER_WEEK = 7


def stream_dropoff_counts_sliding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain dropoff counts per zone in 30-minute windows that slide by 15 minutes."""
    workspace = Workspace(spark, data_dir, "stream_dropoff_counts_sliding")
    counts = flatten_window(
        count_dropoffs(workspace.stream("rides"), SLIDING_HALF_HOURS)
    )
    return workspace.keep_current(
        "dropoff_counts", counts, ("window_start", DROPOFF_ZONE)
    )


def stream_zone_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare pickups and dropoffs per zone and 30-minute window to show where cabs accumulate."""
    workspace = Workspace(spark, data_dir, "stream_zone_balance")
    balance = flatten_window(demand.zone_balance(workspace.stream("rides")))
    return workspace.keep_current(
        "zone_balance", balance, ("window_start", "location_id")
    )


def stream_district_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the stream with the zone lookup and maintain 30-minute statistics per district pair."""
    workspace = Workspace(spark, data_dir, "stream_district_flows")
    flows = flatten_window(
        demand.district_flows(workspace.stream("rides"), workspace.table("taxi_zones"))
    )
    return workspace.keep_current(
        "district_flows", flows, ("window_start", *demand.DISTRICTS)
    )


def stream_daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each zone's daily pickup count and peak 30-minute window."""
    workspace = Workspace(spark, data_dir, "stream_daily_peaks")
    peaks = demand.daily_peaks(workspace.stream("rides"))
    return workspace.keep_current("daily_peaks", peaks, ("local_day", PICKUP_ZONE))


def stream_approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track heavy-hitter routes (about 0.5% or more of a day's rides) in bounded memory."""
    workspace = Workspace(spark, data_dir, "stream_approx_heavy_routes")
    heavy_hitters = sketches.find_heavy_hitter_routes(workspace.stream("rides"))
    daily_routes = workspace.keep_current(
        "heavy_routes", heavy_hitters, ("received_day",)
    )
    return daily_routes.select("received_day", F.inline("routes"), "day_count")


def stream_zone_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize demand per zone. A late ride can merge two sessions."""
    workspace = Workspace(spark, data_dir, "stream_zone_sessions")
    table = workspace.snapshot("sessions")
    workspace.drain(
        [
            Output(
                "sessions",
                demand.zone_sessions(workspace.stream("rides")),
                "complete",
                table,
            )
        ]
    )
    return table.read()


def stream_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a leaderboard of the five busiest routes per 30-minute window."""
    workspace = Workspace(spark, data_dir, "stream_top_routes")
    leaderboard = workspace.keyed_table("board", route_updates.BOARD_KEY)
    workspace.drain(route_updates.top_routes(workspace.stream("rides"), leaderboard))
    return leaderboard.read()


def stream_dedup_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the ride stream, regardless of how far apart duplicates arrive."""
    workspace = Workspace(spark, data_dir, "stream_dedup_rides")
    sink = workspace.log("rides")
    workspace.drain(ingest.deduplicate_rides(workspace.stream("rides"), sink))
    return sink.read()


def stream_dropoff_counts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay daily batches, emitting 30-minute dropoff counts as the watermark closes each window."""
    workspace = Workspace(spark, data_dir, "stream_dropoff_counts_append")
    replay = _create_replay(workspace, DROPOFF_TIME, DROPOFF_ZONE)
    sink = workspace.log("dropoff_counts")
    outputs = closing_windows.closed_dropoff_counts(
        replay.stream, sink, workspace.quarantine
    )
    replay.play(outputs, [*replay.batches(), _EMPTY_BATCH], workspace.checkpoints)
    return sink.read()


def stream_pickup_counts_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay daily batches, emitting 30-minute pickup counts as each window closes."""
    workspace = Workspace(spark, data_dir, "stream_pickup_counts_append")
    replay = _create_replay(workspace, PICKUP_TIME, PICKUP_ZONE)
    sink = workspace.log("pickup_counts")
    outputs = closing_windows.closed_pickup_counts(
        replay.stream, sink, workspace.quarantine
    )
    replay.play(outputs, [*replay.batches(), _EMPTY_BATCH], workspace.checkpoints)
    return sink.read()


def stream_window_stats_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay daily batches with a watermark, upserting changed statistics into a keyed table."""
    workspace = Workspace(spark, data_dir, "stream_window_stats_upsert")
    replay = _create_replay(workspace, *STATS_FIELDS)
    table = workspace.keyed_table("window_stats", ("window_start", *ROUTE))
    outputs = closing_windows.upserted_window_stats(
        replay.stream, table, workspace.quarantine
    )
    replay.play(outputs, replay.batches(), workspace.checkpoints)
    return table.read()


def stream_route_stats_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay daily batches, appending the running statistics of updated routes to a changelog."""
    workspace = Workspace(spark, data_dir, "stream_route_stats_changelog")
    replay = _create_replay(workspace, *STATS_FIELDS)
    changelog = workspace.log("route_changes")
    outputs = route_updates.route_changelog(replay.stream, changelog)
    replay.play(outputs, replay.batches(), workspace.checkpoints)
    return changelog.read()


def stream_late_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Divert and return rides that arrive over a minute behind their vendor's latest event time."""
    workspace = Workspace(spark, data_dir, "stream_late_rides")
    replay = workspace.replay(workspace.table("rides"))
    late_sink = workspace.log("late")
    outputs = feed_watch.divert_late_rides(
        replay.stream,
        workspace.snapshot("fronts"),
        workspace.log("on_time"),
        late_sink,
        workspace.quarantine,
    )
    replay.play(outputs, replay.batches(_DAYS_PER_WEEK), workspace.checkpoints)
    return late_sink.read().select(
        "record_id", "vendor_id", DROPOFF_TIME, "vendor_front", "behind_sec"
    )


def stream_vendor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise an alert whenever a vendor's feed is inactive for more than ten minutes."""
    workspace = Workspace(spark, data_dir, "stream_vendor_silences")
    replay = _create_replay(workspace, "vendor_id")
    alerts = workspace.snapshot("alerts")
    outputs = feed_watch.detect_vendor_inactivity(replay.stream, alerts)
    replay.play(outputs, replay.batches(_DAYS_PER_WEEK), workspace.checkpoints)
    return alerts.read()


def stream_match_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each reversal to the charges it cancels, and report unmatched reversals."""
    workspace = Workspace(spark, data_dir, "stream_match_reversals")
    replay = _create_replay(workspace, "vendor_id", *STATS_FIELDS)
    sink = workspace.log("reversals")
    outputs = feed_watch.match_reversals(
        replay.stream, sink, memory=workspace.path("memory")
    )
    replay.play(outputs, replay.batches(_DAYS_PER_WEEK), workspace.checkpoints)
    return feed_watch.resolve_reversals(sink.read())


def _create_replay(workspace: Workspace, *fields: str) -> Replay:
    """Create a ride replay with only ``record_id``, ``received_at`` and the given fields."""
    return workspace.replay(
        workspace.table("rides").select("record_id", "received_at", *fields)
    )

"""Test that streaming jobs match a single uninterrupted batch however their input is split.

Each job receives the edge cases in three batches and is restarted for each one. The second run
fails after the sink write, forcing Spark to replay that batch.
"""

from collections.abc import Callable
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cabflow.functions.times import SLIDING_HALF_HOURS
from cabflow.jobs.stats_tables import StatsCompactor
from cabflow.operators import sketches
from cabflow.operators.messages import read_window_stats
from cabflow.operators.ride_stats import count_dropoffs, flatten_window
from cabflow.plans import load_plan_sql, topic_readers
from cabflow.plans.workspace import Workspace
from cabflow.schemas import DROPOFF_ZONE, PICKUP_ZONE, WINDOW_STATS_TOPIC
from cabflow.sources.tables import read_table
from cabflow.streaming import feed_watch, ingest, retractions
from cabflow.streaming.runner import Output
from tests import builders, edge_cases
from tests.builders import timestamp_at, encode_framed, make_message, ride
from tests.checks import FailingSink, Rows, assert_same_rows, collect_rows, run_sql

RIDES = edge_cases.rides()
RIDES_IN_ORDER = sorted(RIDES, key=lambda row: row["received_at"])


def run_incrementally(
    work: Workspace, table: str, rows: Rows, build_outputs: Callable[[], list[Output]]
) -> None:
    for batch_index in range(3):
        batch = rows[batch_index * len(rows) // 3 : (batch_index + 1) * len(rows) // 3]
        builders.add_parquet_file(Path(work.data_dir), table, batch)
        if batch_index == 1:
            with pytest.raises(StreamingQueryException, match=FailingSink.MESSAGE):
                work.drain(
                    [
                        replace(output, sink=FailingSink(output.sink))
                        for output in build_outputs()[:1]
                    ]
                )
        work.drain(build_outputs())


def test_batch_boundary_splits_rides_with_same_arrival_time():
    boundaries = (batch_index * len(RIDES) // 3 for batch_index in (1, 2))
    arrival_times = [row["received_at"] for row in RIDES_IN_ORDER]
    assert any(
        arrival_times[boundary - 1] == arrival_times[boundary]
        for boundary in boundaries
    )


@pytest.mark.parametrize(
    ("name", "aggregate", "keys"),
    [
        (
            "stream_dropoff_counts_sliding",
            lambda rides: flatten_window(count_dropoffs(rides, SLIDING_HALF_HOURS)),
            ("window_start", DROPOFF_ZONE),
        ),
    ],
)
def test_upserted_aggregates(work, edge_dir, name, aggregate, keys):
    table = work.keyed_table(name, keys)
    aggregated_df = aggregate(work.stream("rides"))
    run_incrementally(
        work, "rides", RIDES, lambda: [Output(name, aggregated_df, "update", table)]
    )
    assert_same_rows(table.read(), run_sql(load_plan_sql(name), edge_dir))


def test_heavy_hitter_routes(work):
    def explode_routes(daily_df):
        return daily_df.selectExpr("received_day", "day_count", "inline(routes)")

    table = work.keyed_table("days", ["received_day"])
    heavy_hitters_df = sketches.find_heavy_hitter_routes(work.stream("rides"))
    run_incrementally(
        work,
        "rides",
        RIDES,
        lambda: [Output("days", heavy_hitters_df, "update", table)],
    )
    assert_same_rows(
        explode_routes(table.read()),
        collect_rows(
            explode_routes(sketches.find_heavy_hitter_routes(work.table("rides")))
        ),
    )


def test_ride_deduplication(work, edge_dir):
    log = work.log("rides")
    rides = work.stream("rides")
    run_incrementally(
        work, "rides", RIDES, lambda: ingest.deduplicate_rides(rides, log)
    )
    assert_same_rows(log.read(), run_sql(load_plan_sql("stream_dedup_rides"), edge_dir))


def test_late_rides(work, edge_dir):
    logs = on_time_log, late_log, _ = (
        work.log("on_time"),
        work.log("late"),
        work.quarantine,
    )
    outputs = feed_watch.divert_late_rides(
        work.stream("rides"), work.snapshot("fronts"), *logs
    )
    run_incrementally(work, "rides", RIDES_IN_ORDER, lambda: outputs)
    expected = run_sql(load_plan_sql("stream_late_rides"), edge_dir)
    assert_same_rows(late_log.read().select(*expected[0]), expected)
    assert on_time_log.read().columns == work.table("rides").columns
    written_ids = [
        row.record_id
        for log in logs
        for row in log.read().select("record_id").collect()
    ]
    assert sorted(written_ids) == list(range(len(RIDES)))


def test_vendor_inactivity(work, edge_dir):
    alerts = work.snapshot("alerts")
    rides = work.stream("rides")
    outputs = feed_watch.detect_vendor_inactivity(rides, alerts)
    run_incrementally(work, "rides", RIDES_IN_ORDER, lambda: outputs)
    assert_same_rows(
        alerts.read(), run_sql(load_plan_sql("stream_vendor_silences"), edge_dir)
    )


def test_reversal_matching(work, edge_dir):
    log = work.log("reversals")
    rides = work.stream("rides")
    run_incrementally(
        work, "rides", RIDES_IN_ORDER, lambda: feed_watch.match_reversals(rides, log)
    )
    expected = run_sql(load_plan_sql("stream_match_reversals"), edge_dir)
    assert_same_rows(feed_watch.resolve_reversals(log.read()), expected)


def test_reversals_update_and_retract_published_stats(work):
    def make_fare_message(zone: int, amount: float) -> dict:
        return make_message(
            0, encode_framed(ride(route=(zone, 9), total_amount=amount))
        )

    batches = [
        [
            make_fare_message(1, 10),
            make_fare_message(1, 20),
            make_fare_message(2, 10),
            make_fare_message(3, -10),
        ],
        [
            make_fare_message(1, -20),
            make_fare_message(2, -10),
            make_fare_message(3, 10),
            make_fare_message(4, 10),
        ],
        [
            make_fare_message(1, 20),
            make_fare_message(2, -10),
            make_fare_message(4, 10),
            make_fare_message(4, -11),
        ],
    ]
    topic = work.new_topic(WINDOW_STATS_TOPIC)
    outputs = retractions.retract_reversed_rides(
        work.ride_topic.read_stream(),
        work.ride_topic.name,
        topic,
        work.registry,
        work.path("memory"),
        work.quarantine,
    )
    run_incrementally(work, "ride_messages", sum(batches, []), lambda: outputs)
    published_df = read_window_stats(topic.read(), work.registry, topic.name).accepted
    means_df = published_df.orderBy(PICKUP_ZONE, "msg_offset").select(
        PICKUP_ZONE, "avg_window_total_amount"
    )
    assert means_df.collect() == [(1, 15), (1, 10), (2, 10), (4, 10)]
    tombstones_df = topic.read().filter("msg_value IS NULL").select("msg_key")
    assert (
        tombstones_df.collect()
        == published_df.filter(f"{PICKUP_ZONE} = 2").select("msg_key").collect()
    )


def test_dead_letter_routing(work):
    valid_log = work.log("passed")
    dead_letter_log = work.log("dead")
    messages = edge_cases.ride_messages()
    outputs = ingest.route_dead_letters(
        work.ride_topic, work.registry, valid_log, dead_letter_log
    )
    run_incrementally(work, "ride_messages", messages, lambda: outputs)
    assert_same_rows(
        valid_log.read().union(dead_letter_log.read().drop("schema_id", "reason")),
        messages,
    )


def test_published_stats_rollup(spark, work, edge_dir):
    half_hourly_table = work.day_table("half_hours")
    daily_table = work.day_table("days")
    compactor = StatsCompactor(
        work.registry,
        WINDOW_STATS_TOPIC,
        half_hourly_table,
        work.quarantine,
        daily_table,
    )
    outputs = [Output("rollup", work.stats_topic.read_stream(), "append", compactor)]
    run_incrementally(
        work, "window_stat_messages", edge_cases.stat_messages(), lambda: outputs
    )
    expected_df = topic_readers.stream_rollup_published_stats(spark, edge_dir)
    assert_same_rows(daily_table.read(), collect_rows(expected_df))

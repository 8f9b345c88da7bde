"""Tests that approximate plans stay within their error bounds relative to exact results."""

import datetime
from collections import Counter

from pyspark.sql import functions as F

from cabflow.operators import sketches
from cabflow.plans import ride_history, ride_streams
from cabflow.schemas import DROPOFF_TIME, DROPOFF_ZONE, PICKUP_TIME, PICKUP_ZONE
from tests.brute_force import duration, local_day, route, window
from tests.builders import timestamp_at
from tests.checks import group_rows, collect_rows, read_table_rows

MINUTE = datetime.timedelta(minutes=1)


def test_route_percentiles_are_within_one_percent_rank_error(spark, data_dir):
    valid_rides = (
        ride
        for ride in read_table_rows(data_dir, "rides")
        if duration(ride) is not None
    )
    rides_by_route = group_rows(valid_rides, route)
    result = collect_rows(ride_history.approx_route_percentiles(spark, data_dir))
    assert Counter(map(route, result)) == Counter(rides_by_route.keys())
    for row in result:
        durations = list(map(duration, rides_by_route[route(row)]))
        assert row["trip_count"] == len(durations)
        assert row["p50_sec"] <= row["p90_sec"] <= row["p99_sec"]
        for percentile in (50, 90, 99):
            estimate = row[f"p{percentile}_sec"]
            assert estimate in durations
            assert 100 * sum(d <= estimate for d in durations) >= (
                percentile - 1
            ) * len(durations)
            assert 100 * sum(d < estimate for d in durations) <= (percentile + 1) * len(
                durations
            )


def test_distinct_route_counts_are_within_five_percent(spark, data_dir):
    valid_rides = (
        r
        for r in read_table_rows(data_dir, "rides")
        if None not in (r[DROPOFF_TIME], *route(r))
    )
    by_day_vendor = group_rows(
        valid_rides, lambda ride: (local_day(ride[DROPOFF_TIME]), ride["vendor_id"])
    )
    result = collect_rows(ride_history.approx_distinct_routes(spark, data_dir))
    assert Counter((row["local_day"], row["vendor_id"]) for row in result) == Counter(
        by_day_vendor.keys()
    )
    for row in result:
        assert row["trip_count"] == len(
            by_day_vendor[row["local_day"], row["vendor_id"]]
        )
        for column, num_days in (("routes_day", 1), ("routes_week", 7)):
            dates = (
                row["local_day"] - datetime.timedelta(days=offset)
                for offset in range(num_days)
            )
            exact_count = len(
                {
                    route(r)
                    for date in dates
                    for r in by_day_vendor.get((date, row["vendor_id"]), ())
                }
            )
            assert row[column] >= 1
            assert abs(row[column] - exact_count) <= max(2, 0.05 * exact_count)


def assert_heavy_hitter_routes(actual: list[dict], exact_counts: Counter) -> None:
    estimates = {route(row): row["estimated_count"] for row in actual}
    total = exact_counts.total()
    assert len(estimates) == len(actual)
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total
    } <= estimates.keys()
    for key, estimate in estimates.items():
        assert exact_counts[key] >= 0.004 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


def test_daily_heavy_hitter_routes(spark, data_dir):
    valid_rides = (
        ride for ride in read_table_rows(data_dir, "rides") if None not in route(ride)
    )
    result = collect_rows(ride_streams.stream_approx_heavy_routes(spark, data_dir))
    for day, rides in group_rows(
        valid_rides, lambda ride: local_day(ride["received_at"])
    ).items():
        actual = [row for row in result if row["received_day"] == day]
        assert all(row["day_count"] == len(rides) for row in actual)
        assert_heavy_hitter_routes(actual, Counter(map(route, rides)))


def test_heavy_hitter_routes_when_cardinality_exceeds_sketch_capacity(spark):
    # Every other ride has a unique route; the rest share routes of increasing frequency.
    ride_id = F.col("id").cast("int")
    zone = F.when(ride_id % 2 == 0, (F.sqrt(ride_id) / 3).cast("int")).otherwise(
        -ride_id
    )
    rides_df = spark.range(300_000, numPartitions=6).select(
        F.lit(timestamp_at()).alias("received_at"),
        zone.alias(PICKUP_ZONE),
        F.lit(-1).alias(DROPOFF_ZONE),
    )
    (summary,) = collect_rows(sketches.find_heavy_hitter_routes(rides_df))
    assert summary["routes"]
    assert_heavy_hitter_routes(
        summary["routes"],
        Counter(map(route, collect_rows(rides_df.drop("received_at")))),
    )


def test_finalized_pickup_counts_drop_only_late_rides(spark, data_dir):
    valid_rides = [
        r
        for r in read_table_rows(data_dir, "rides")
        if r[PICKUP_TIME] and r[PICKUP_TIME] <= r["received_at"]
    ]
    on_time_counts, total_counts, max_event_time = (
        Counter(),
        Counter(),
        min(ride[PICKUP_TIME] for ride in valid_rides),
    )
    for _, batch in sorted(
        group_rows(valid_rides, lambda ride: ride["received_at"]).items()
    ):
        max_event_time = max(max_event_time, *(ride[PICKUP_TIME] for ride in batch))
        for ride in batch:
            key = window(ride[PICKUP_TIME])["end"], ride[PICKUP_ZONE]
            total_counts[key] += 1
            on_time_counts[key] += max_event_time < key[0] + MINUTE
    finalized_keys = {key for key in total_counts if key[0] + MINUTE <= max_event_time}

    result = collect_rows(ride_streams.stream_pickup_counts_append(spark, data_dir))
    counts = {
        (row["window_end"], row[PICKUP_ZONE]): row["trip_pickup_count"]
        for row in result
    }
    assert len(counts) == len(result)
    assert counts.keys() <= finalized_keys
    assert all(
        on_time_counts[key] <= counts.get(key, 0) <= total_counts[key]
        for key in finalized_keys
    )
    assert 0 < sum(counts.values()) < sum(total_counts[key] for key in finalized_keys)

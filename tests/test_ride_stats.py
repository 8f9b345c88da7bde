"""Test the core aggregations against hand-computed results and check their physical plans."""

import re

import pytest

from cabflow.functions.times import LOCAL_DAYS, SLIDING_HALF_HOURS
from cabflow.operators import ride_stats
from cabflow.plans import ride_history
from cabflow.schemas import (
    DROPOFF_TIME,
    DROPOFF_ZONE,
    PICKUP_TIME,
    PICKUP_ZONE,
    RIDE_FIELDS,
    STATS_FIELDS,
)
from tests.brute_force import float32
from tests.builders import MINUTES_PER_DAY, timestamp_at, ride
from tests.checks import get_physical_plan, collect_rows


def index_by_window_start(df, column: str) -> dict:
    return {row["window"]["start"]: row[column] for row in collect_rows(df)}


def test_durations_are_truncated_toward_zero_before_averaging(rides_of):
    rides = rides_of([ride(minutes=seconds / 60) for seconds in (1.9, -1.9, 0.9, 10.9)])
    assert ride_stats.route_stats(rides).first().avg_trip_duration_in_sec == 2.5


def test_nulls_are_counted_but_not_averaged(rides_of):
    all_null_ride = ride(**dict.fromkeys(RIDE_FIELDS))
    rides = rides_of(
        [ride(), ride(total_amount=None, **{PICKUP_TIME: None}), all_null_ride]
    )
    stats = set(map(tuple, ride_stats.route_stats(rides).collect()))
    assert stats == {(1, 2, 600.0, 14.75, 2), (None, None, None, None, 1)}
    assert index_by_window_start(
        ride_stats.count_pickups(rides), "trip_pickup_count"
    ) == {timestamp_at(0): 1}
    assert index_by_window_start(
        ride_stats.count_dropoffs(rides), "trip_dropoff_count"
    ) == {timestamp_at(0): 2}


def test_window_start_is_inclusive_and_end_is_exclusive(rides_of):
    rides = rides_of([ride(**{DROPOFF_TIME: timestamp_at(0, -1e-6)}), ride(0), ride(0)])

    def count_by_window(*windows) -> dict:
        return index_by_window_start(
            ride_stats.count_dropoffs(rides, *windows), "trip_dropoff_count"
        )

    assert count_by_window() == {timestamp_at(-30): 1, timestamp_at(0): 2}
    assert count_by_window(SLIDING_HALF_HOURS) == {
        timestamp_at(-30): 1,
        timestamp_at(-15): 3,
        timestamp_at(0): 2,
    }
    assert count_by_window(LOCAL_DAYS) == {
        timestamp_at(-MINUTES_PER_DAY): 1,
        timestamp_at(0): 2,
    }


def test_half_cent_rounds_away_from_zero(rides_of):
    # The nearest float32 to 2.675 is slightly smaller, so it rounds down.
    amounts = {0: 0.125, 30: -0.125, 60: 2.675}
    rides = rides_of(
        [ride(end, total_amount=amount) for end, amount in amounts.items()]
    )
    means = index_by_window_start(
        ride_stats.compute_window_stats(rides), "avg_window_total_amount"
    )
    assert means == {
        timestamp_at(0): float32(0.13),
        timestamp_at(30): float32(-0.13),
        timestamp_at(60): float32(2.67),
    }


@pytest.mark.parametrize(
    ("plan", "columns"),
    [
        (ride_history.route_stats, STATS_FIELDS),
        (ride_history.route_window_stats, STATS_FIELDS),
        (ride_history.pickup_counts_sliding, (PICKUP_TIME, PICKUP_ZONE)),
        (ride_history.dropoff_counts, (DROPOFF_TIME, DROPOFF_ZONE)),
    ],
)
def test_aggregates_prune_columns_and_shuffle_once(spark, small_dir, plan, columns):
    physical_plan = get_physical_plan(plan(spark, small_dir))
    (read_schema,) = re.findall(r"ReadSchema: struct<(.*)>", physical_plan)
    assert set(re.findall(r"(\w+):", read_schema)) == set(columns)
    assert len(re.findall(r"\) Exchange", physical_plan)) == 1
    assert "partial_count" in physical_plan
    assert "Python" not in physical_plan

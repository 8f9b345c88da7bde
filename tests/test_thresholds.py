"""Test boundary values at and around each job's thresholds against hand-computed results."""

import pytest

from cabflow.plans import ride_history, ride_streams, topic_readers
from cabflow.schemas import PICKUP_TIME, RIDE_TOPIC
from tests import builders
from tests.builders import MINUTES_PER_DAY, timestamp_at, make_message, ride
from tests.checks import collect_rows

MINUTES_PER_WEEK = 7 * MINUTES_PER_DAY


@pytest.fixture
def result_of(spark, work, tmp_path):
    """Return a function that runs a plan on the given tables and collects sorted row tuples."""

    def run_plan(plan, rides=(), **tables) -> list[tuple]:
        for name, rows in {"rides": builders.with_record_ids(rides), **tables}.items():
            builders.add_parquet_file(tmp_path, name, rows)
        return sorted(
            tuple(row.values()) for row in collect_rows(plan(spark, work.data_dir))
        )

    return run_plan


def make_ride_with_duration(seconds: float, end: float = 20, **overrides) -> dict:
    return ride(end, **{PICKUP_TIME: timestamp_at(end, -seconds)}, **overrides)


def test_spike_requires_three_pickups_and_triple_the_prior_week_average(result_of):
    def make_pickups(count: int, minute: float, zone: int) -> list[dict]:
        return [ride(minute, minutes=0, route=(zone, 9))] * count

    rides = [
        *make_pickups(6, 0, zone=1)
        + make_pickups(1, MINUTES_PER_WEEK - MINUTES_PER_DAY, zone=1)
        + make_pickups(3, MINUTES_PER_WEEK, zone=1),
        *make_pickups(8, MINUTES_PER_DAY, zone=2)
        + make_pickups(3, MINUTES_PER_WEEK, zone=2),
        *make_pickups(2, MINUTES_PER_WEEK, zone=3),
        # Zone 4: less than a week of history. Zone 5: the previous pickups are eight days old.
        *make_pickups(3, MINUTES_PER_WEEK - 30, zone=4),
        *make_pickups(9, 0, zone=5)
        + make_pickups(3, MINUTES_PER_WEEK + MINUTES_PER_DAY, zone=5),
    ]
    assert result_of(ride_history.demand_spikes, rides) == [
        (timestamp_at(MINUTES_PER_WEEK), 1, 3, 7, 3.0),
        (timestamp_at(MINUTES_PER_WEEK + MINUTES_PER_DAY), 5, 3, 0, None),
    ]


def test_slowdown_must_exceed_150_percent_of_route_mean(result_of):
    def make_route_rides(
        zone: int, baseline_count: int, slow_durations: list[int]
    ) -> list[dict]:
        trips = [(170, 20)] * baseline_count + [
            (seconds, 200) for seconds in slow_durations
        ]
        return [
            make_ride_with_duration(seconds, end, route=(zone, 9))
            for seconds, end in trips
        ]

    rides = [
        # The route's mean duration is 180 seconds, so 270 is exactly at the threshold.
        *make_route_rides(1, 18, [270, 270]),
        *make_route_rides(2, 18, [270, 280]),
        *make_route_rides(3, 17, [900, 900]),
        *make_route_rides(4, 19, [900]),
        *make_route_rides(5, 18, [1, 10_800, 10_801, 0]),
    ]
    assert result_of(ride_history.route_slowdowns, rides) == [
        (timestamp_at(180), 2, 9, 2, 275.0, 180.5, pytest.approx(275 / 180.5)),
        (timestamp_at(180), 5, 9, 2, 5400.5, 693.05, pytest.approx(5400.5 / 693.05)),
    ]


def test_fare_outlier_must_exceed_five_deviations(result_of):
    def make_route_rides(zone: int, totals: list[float]) -> list[dict]:
        return [ride(route=(zone, 9), total_amount=float(total)) for total in totals]

    rides = [
        *make_route_rides(1, [20] * 16 + [15, 25, 14.75, 25.25]),
        *make_route_rides(2, [18] * 9 + [20] + [22] * 8 + [30, 30.5]),
        *make_route_rides(3, [20] * 18 + [900, 0]),
    ]
    assert result_of(ride_history.fare_outliers, rides) == [
        (18, 1, 9, 14.75, 20.0, 0.0),
        (19, 1, 9, 25.25, 20.0, 0.0),
        (39, 2, 9, 30.5, 20.0, 2.0),
    ]


def test_eta_as_of_join_includes_exact_publication_time(result_of):
    rides = [
        make_ride_with_duration(600),
        make_ride_with_duration(300, received_at=timestamp_at(31)),
        make_ride_with_duration(60, received_at=timestamp_at(31, 0.001)),
        make_ride_with_duration(1740, end=60),
        make_ride_with_duration(1740.5, end=60),
        make_ride_with_duration(60, end=62),
    ]
    assert result_of(ride_history.ride_eta_as_of, rides) == [
        (0, None, None, 600),
        (1, None, None, 300),
        (2, None, None, 60),
        (3, timestamp_at(0), 450.0, 1740),
        (4, None, None, 1740),
        (5, timestamp_at(0), 450.0, 60),
    ]


def test_back_to_back_rides_do_not_overlap(result_of):
    rides = [
        ride(10, 10),
        ride(30, 20),
        ride(70, 35),
        make_ride_with_duration(1.5, end=60),
        make_ride_with_duration(0.5, end=5),
    ]
    assert result_of(ride_history.rides_in_progress, rides) == [
        (timestamp_at(0), 2, 1800.0, 1),
        (timestamp_at(30), 2, 1501.5, 2),
        (timestamp_at(60), 1, 600.0, 1),
    ]


def test_late_ride_is_dropped_once_watermark_reaches_window_end(result_of):
    rides = [
        ride(35, vendor_id=1),
        ride(29, vendor_id=1, received_at=timestamp_at(35)),
        ride(29, vendor_id=2, received_at=timestamp_at(35, 0.001)),
        ride(30, vendor_id=2, received_at=timestamp_at(36)),
    ]
    delays = (60, 300, 1800, 7200, 86_400)
    assert result_of(ride_history.watermark_delay_sizing, rides) == [
        *((1, delay, 2, 0, 0.0) for delay in delays),
        *(
            (2, delay, 2, dropped, dropped / 2)
            for delay, dropped in zip(delays, (1, 1, 0, 0, 0))
        ),
    ]


def test_vendor_inactivity_must_exceed_ten_minutes(result_of):
    arrivals_by_vendor = {1: [0, 600, 1200.001, 1400], 2: [1399.5], None: [2000]}
    rides = [
        ride(vendor_id=vendor, received_at=timestamp_at(0, second))
        for vendor, seconds in arrivals_by_vendor.items()
        for second in seconds
    ]
    assert result_of(ride_streams.stream_vendor_silences, rides) == [
        (1, timestamp_at(0, 600), timestamp_at(0, 1200.001), 600),
        (2, timestamp_at(0, 1399.5), None, 600),
    ]


def test_top_routes_keeps_five_and_breaks_ties_by_zone(result_of):
    counts = {
        (9, 9): 3,
        (2, 1): 2,
        (1, 3): 2,
        (1, 2): 1,
        (3, 1): 1,
        (3, 2): 1,
        (None, 1): 7,
    }
    rides = [
        ride(29, route=route) for route, count in counts.items() for _ in range(count)
    ]
    assert result_of(ride_streams.stream_top_routes, [*rides, ride(30)]) == [
        (timestamp_at(0), timestamp_at(30), 1, 9, 9, 3, 0.3),
        (timestamp_at(0), timestamp_at(30), 2, 1, 3, 2, 0.2),
        (timestamp_at(0), timestamp_at(30), 3, 2, 1, 2, 0.2),
        (timestamp_at(0), timestamp_at(30), 4, 1, 2, 1, 0.1),
        (timestamp_at(0), timestamp_at(30), 5, 3, 1, 1, 0.1),
        (timestamp_at(30), timestamp_at(60), 1, 1, 2, 1, 1.0),
    ]


# Offset 11 is duplicated, 12 and 14-16 are missing, and only 17 has an out-of-order timestamp.
MESSAGES = [
    *(
        make_message(offset, None, msg_timestamp=timestamp_at(minute))
        for offset, minute in [(10, 1), (11, 5), (11, 5), (13, 5), (17, 4)]
    ),
    make_message(7, None, partition_id=1),
]


def test_offset_audit_counts_gaps_redeliveries_and_timestamp_regressions(result_of):
    tables = {"ride_messages": MESSAGES, "window_stat_messages": []}
    assert result_of(topic_readers.topic_offset_audit, **tables) == [
        (RIDE_TOPIC, 0, 10, 17, 4, 1, 2, 4, 3, 1),
        (RIDE_TOPIC, 1, 7, 7, 1, 0, 0, 0, 0, 0),
    ]


def test_consumer_lag_includes_message_at_committed_offset(result_of):
    topic_partition = {"topic": RIDE_TOPIC, "partition_id": 0}
    commits = [
        topic_partition
        | {
            "group_name": group,
            "next_offset": offset,
            "committed_at": timestamp_at(minute),
        }
        for group, offset, minute in [
            ("a", 18, 0),
            ("a", 10, 1),
            ("a", 11, 1),
            ("b", 18, 0),
        ]
    ]
    tables = {
        "ride_messages": MESSAGES,
        "window_stat_messages": [],
        "consumer_commits": commits,
    }
    assert result_of(topic_readers.consumer_lag, **tables) == [
        ("a", RIDE_TOPIC, 0, 11, 18, 3, timestamp_at(4)),
        ("a", RIDE_TOPIC, 1, None, 8, 1, timestamp_at(0)),
        ("b", RIDE_TOPIC, 0, 18, 18, 0, None),
        ("b", RIDE_TOPIC, 1, None, 8, 1, timestamp_at(0)),
    ]

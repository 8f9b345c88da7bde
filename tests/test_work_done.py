"""Test that jobs read input once and that per-batch work is independent of data size and job age."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from cabflow.jobs.migrate import upgrade_topic
from cabflow.operators import messages
from cabflow.operators.history import time_pruning_filter
from cabflow.plans import ride_streams
from cabflow.sources import tables
from cabflow.streaming import feed_watch
from cabflow.streaming.runner import StreamOptions, running
from tests import builders
from tests.builders import (
    MINUTES_PER_DAY,
    timestamp_at,
    encode_framed,
    make_message,
    ride,
)
from tests.checks import collect_rows


@pytest.fixture
def meter(spark):
    """Count evaluations of columns wrapped by ``meter.passing(column, type)`` in ``meter.rows``."""
    row_counter = spark.sparkContext.accumulator(0)

    def count_row(value):
        row_counter.add(1)
        return value

    def instrument_column(column, data_type: str):
        return F.udf(count_row, data_type).asNondeterministic()(column)

    return SimpleNamespace(rows=row_counter, passing=instrument_column)


def upgrade(work):
    upgrade_topic(
        work.ride_topic, work.new_topic("new"), work.registry, work.quarantine
    )


@pytest.mark.parametrize("job", [upgrade])
def test_each_message_is_decoded_once(work, tmp_path, meter, monkeypatch, job):
    values = [encode_framed(ride()), b"", encode_framed(ride(), builders.OLD_ID)]
    builders.add_parquet_file(
        tmp_path, "ride_messages", [make_message(*args) for args in enumerate(values)]
    )
    original_frame_body = messages.frame_body
    monkeypatch.setattr(
        messages,
        "frame_body",
        lambda frame: meter.passing(original_frame_body(frame), "binary"),
    )
    job(work)
    assert meter.rows.value == len(values)


def test_late_ride_router_reads_each_batch_once(work, tmp_path):
    builders.add_parquet_file(
        tmp_path, "rides", builders.with_record_ids(map(ride, range(10)))
    )
    sinks = work.log("on_time"), work.log("late"), work.quarantine
    outputs = feed_watch.divert_late_rides(
        work.stream("rides"), work.snapshot("fronts"), *sinks
    )
    with running(outputs, StreamOptions(work.checkpoints, trigger=None)) as (query,):
        query.awaitTermination()
        assert sum(progress.numInputRows for progress in query.recentProgress) == 10


def test_time_pruning_filter_covers_all_days_with_bounded_range_count(rides_of):
    rides_df = rides_of([ride(n * n * MINUTES_PER_DAY) for n in range(100)])
    predicate = time_pruning_filter(
        rides_df, "received_at", "received_at", "received_at"
    )
    assert (
        rides_df.filter(predicate).count() == 100
        and str(predicate).count("BETWEEN") == 32
    )
    assert rides_of([ride((99 * 99 - 1) * MINUTES_PER_DAY)]).filter(predicate).isEmpty()


@pytest.mark.parametrize(("flooded", "side"), [(-14.75, "left"), (14.75, "right")])
def test_skewed_reversals_or_charges_are_split_across_join_keys(
    spark, work, tmp_path, set_conf, flooded, side
):
    # Set the default provider explicitly so the job and the state reader below use the same one.
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    set_conf(provider_key, spark.conf.get(provider_key))
    rides = [ride(total_amount=-flooded), *[ride(total_amount=flooded)] * 400]
    builders.add_parquet_file(tmp_path, "rides", builders.with_record_ids(rides))
    work.drain(feed_watch.match_reversals(work.stream("rides"), work.log("reversals")))
    matches_df = feed_watch.resolve_reversals(work.log("reversals").read())
    assert matches_df.count() == matches_df.dropna().distinct().count() == 400

    state_df = spark.read.load(
        f"{work.checkpoints}/reversals", "statestore", joinSide=side
    )
    assert state_df.groupBy("key").count().agg(F.max("count")).first()[0] < 400 / 3


def test_late_pickups_are_dropped_consistently_across_batch_sizes(
    spark, work, tmp_path, monkeypatch
):
    on_time_rides = [ride(day * MINUTES_PER_DAY + 20) for day in range(5)]
    late_rides = [
        ride(20, received_at=timestamp_at(day * MINUTES_PER_DAY)) for day in range(1, 5)
    ]
    builders.add_parquet_file(
        tmp_path, "rides", builders.with_record_ids(on_time_rides + late_rides)
    )
    for bytes_per_core in (1, 1 << 40):
        monkeypatch.setattr(tables, "_BATCH_BYTES_PER_CORE", bytes_per_core)
        rows = collect_rows(
            ride_streams.stream_pickup_counts_append(spark, work.data_dir)
        )
        counts = {row["window_start"]: row["trip_pickup_count"] for row in rows}
        assert counts == {
            timestamp_at(0): 3,
            timestamp_at(MINUTES_PER_DAY): 1,
            timestamp_at(2 * MINUTES_PER_DAY): 1,
            timestamp_at(3 * MINUTES_PER_DAY): 1,
        }

"""Test that pending charges are stored outside the join state until a matching reversal arrives."""

import pytest

from cabflow.operators import sizing
from cabflow.plans import load_plan_sql, ride_streams
from cabflow.streaming import feed_watch
from tests import builders
from tests.builders import MINUTES_PER_DAY, timestamp_at, ride
from tests.checks import assert_same_rows, run_sql
from tests.test_restarts import RIDES_IN_ORDER, run_incrementally


def build_reversal_job(work):
    rides = work.stream("rides")
    log = work.log("reversals")
    return feed_watch.match_reversals(rides, log, memory=work.path("memory"))


def test_join_state_contains_only_reversed_charges(
    spark, work, tmp_path, set_conf, monkeypatch
):
    # Set the default provider explicitly so the job and the state reader below use the same one.
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    set_conf(provider_key, spark.conf.get(provider_key))
    monkeypatch.setattr(ride_streams, "Workspace", lambda *_: work)
    rides = [
        *map(ride, range(500)),
        ride(7, total_amount=-14.75, received_at=timestamp_at(600)),
    ]
    builders.add_parquet_file(tmp_path, "rides", builders.with_record_ids(rides))
    matches_df = ride_streams.stream_match_reversals(spark, work.data_dir)
    assert matches_df.collect() == [(500, 7, 14.75, 593 * 60)]

    state_df = spark.read.load(
        f"{work.checkpoints}/reversals", "statestore", joinSide="right"
    )
    assert state_df.select("value.charge_id").distinct().collect() == [(7,)]


def test_charge_is_retained_for_full_day_and_matches_each_reversal_once(work, tmp_path):
    def make_payment(
        dropoff_minute: int, amount: float, *arrival_offset: float
    ) -> dict:
        return ride(
            dropoff_minute,
            total_amount=amount,
            received_at=timestamp_at(*arrival_offset),
        )

    first_batch = [
        make_payment(1, 5, 0),
        make_payment(2, 5, 0),
        make_payment(3, 5, 1),
        make_payment(3, -5, 2),
    ]
    first_batch += [
        make_payment(4, 5, MINUTES_PER_DAY),
        make_payment(4, -5, MINUTES_PER_DAY),
        make_payment(5, -5, MINUTES_PER_DAY),
    ]
    second_batch = [make_payment(5, 5, MINUTES_PER_DAY)]
    third_batch = [
        make_payment(1, -5, MINUTES_PER_DAY),
        make_payment(2, -5, MINUTES_PER_DAY, 1),
        make_payment(3, -5, MINUTES_PER_DAY + 1),
    ]
    third_batch += [make_payment(6, 5, 3 * MINUTES_PER_DAY)]
    rides = iter(builders.with_record_ids(first_batch + second_batch + third_batch))
    for batch in (first_batch, second_batch, third_batch):
        builders.add_parquet_file(tmp_path, "rides", [next(rides) for _ in batch])
        work.drain(build_reversal_job(work))
    matches_df = feed_watch.resolve_reversals(work.log("reversals").read())
    pairs = sorted(matches_df.select("reversal_id", "charge_id").collect())
    assert pairs == [(3, 2), (5, 4), (6, 7), (8, 0), (9, None), (10, 2)]
    assert work.snapshot("memory/waiting").read().select("record_id").collect() == [
        (11,)
    ]


@pytest.mark.parametrize("broadcast_limit", [sizing.BROADCAST_LIMIT_BYTES, 0])
def test_pending_charges_are_recovered_after_crash(
    work, edge_dir, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", broadcast_limit)
    run_incrementally(work, "rides", RIDES_IN_ORDER, lambda: build_reversal_job(work))
    expected = run_sql(load_plan_sql("stream_match_reversals"), edge_dir)
    assert_same_rows(
        feed_watch.resolve_reversals(work.log("reversals").read()), expected
    )

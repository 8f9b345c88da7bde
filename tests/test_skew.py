"""Test the code paths for large or skewed data by forcing them on small tables."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabflow.operators import sizing, skew
from cabflow.operators.quality import with_quality_verdict
from cabflow.plans.catalog import discover_plans
from cabflow.sources.filesystem import materialize
from tests.builders import timestamp_at, ride
from tests.checks import assert_same_rows, get_physical_plan, collect_rows


def test_salting_targets_hot_key(spark):
    df = spark.range(600_000).selectExpr("id", "if(id % 3 = 0, NULL, id % 1000) AS key")
    salter = skew.KeySalter(df, ["key"], identity=["id"])
    hot_key_totals_df = salter.crowded.groupBy("key").agg(F.count("*").alias("total"))
    bucket_size = F.count("id").over(salter.window)
    counts_df = salter.fill(hot_key_totals_df).withColumns(
        {
            "in_lane": bucket_size,
            "total": F.coalesce(F.max("total").over(salter.window), bucket_size),
        }
    )
    key_stats = (
        skew.drop_placeholder_rows(counts_df)
        .groupBy("key", "total")
        .max("in_lane")
        .collect()
    )
    assert len(key_stats) == 1001
    assert {total for key, total, _ in key_stats if key is not None} == {400}
    assert sum(max_bucket_size < total for _, total, max_bucket_size in key_stats) < 20
    ((total, max_bucket_size),) = [sizes for key, *sizes in key_stats if key is None]
    assert total == 200_000
    assert max_bucket_size < 600_000 / 8


@pytest.mark.parametrize(
    "name",
    [
        "curate_rides",
        "ride_eta_as_of",
        "watermark_delay_sizing",
        "stream_late_rides",
        "reconcile_csv_with_topic",
    ],
)
def test_salting_hot_keys_preserves_results(spark, edge_dir, monkeypatch, name):
    unsalted_rows = collect_rows(discover_plans()[name](spark, edge_dir))
    monkeypatch.setattr(skew, "LANES_PER_TASK", 10_000)
    monkeypatch.setattr(skew, "LEAST_LANE_ROWS", 1)
    assert_same_rows(discover_plans()[name](spark, edge_dir), unsalted_rows)


@pytest.mark.parametrize(
    "name",
    [
        "ride_quality_report",
        "stream_district_flows",
        "fare_outliers",
        "consumer_lag",
        "csv_strict_load",
        "resume_ride_read_back",
        "predict_dropoff_zone",
        "zone_rank",
        "balance_route_matrix",
    ],
)
def test_large_table_code_paths_preserve_results(
    spark, edge_dir, monkeypatch, set_conf, name
):
    expected = collect_rows(discover_plans()[name](spark, edge_dir))
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    monkeypatch.setattr(sizing, "stored_bytes", lambda _: 1 << 50)
    monkeypatch.setattr(skew, "LEAST_LANE_ROWS", 1)
    assert_same_rows(discover_plans()[name](spark, edge_dir), expected, tolerance=1e-9)


def test_lookup_is_broadcast_only_when_size_is_known(spark, set_conf):
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = spark.range(10)
    unknown_size_df = spark.createDataFrame([(1,)], "id long")
    assert "Broadcast" not in get_physical_plan(
        sizing.join_lookup(df, unknown_size_df, ["id"])
    )
    materialized_df = materialize(unknown_size_df)
    assert "BroadcastHashJoin" in get_physical_plan(
        sizing.join_lookup(df, materialized_df, ["id"])
    )


@pytest.fixture
def flooded(spark, monkeypatch, set_conf):
    """Disable broadcast joins and return skewed rows: a third identical, some with null keys."""
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(skew, "LEAST_LANE_ROWS", 1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")
    numbers_df = spark.range(60_000, numPartitions=100).selectExpr(
        "if(id % 3 = 0, 0, id) AS n"
    )
    return numbers_df.selectExpr("int(nullif(n % 20000, 7)) AS key", "n")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_join_matches_unsalted_join(spark, flooded, how):
    # The lookup's join key is a long while the left side's is an int; one value exceeds int range.
    join_key = F.when(F.col("id") == 1, 1 << 40).otherwise(F.col("id"))
    lookup_df = materialize(spark.range(15_000).withColumn("key", join_key))
    joined_df = sizing.join_lookup(flooded, lookup_df, ["key"], how)
    assert Counter(joined_df.collect()) == Counter(
        flooded.join(lookup_df, "key", how).collect()
    )


def test_hot_key_spreads_across_partitions_with_limited_lookup_replication(
    spark, flooded, set_conf
):
    set_conf("spark.sql.adaptive.enabled", "false")
    set_conf("spark.sql.shuffle.partitions", "100")
    lookup_df = materialize(spark.range(20_000).selectExpr("int(id) AS key"))
    joined_df = sizing.join_lookup(flooded, lookup_df, ["key"]).select(
        "n", F.spark_partition_id()
    )
    hot_key_counts = Counter(
        partition_id for n, partition_id in joined_df.collect() if n == 0
    ).values()
    assert (
        sum(hot_key_counts) == 20_000
        and len(hot_key_counts) > 32
        and max(hot_key_counts) <= 20_000 / 10
    )
    assert (
        skew.KeySalter(flooded, ["key"], ["n"]).copied(lookup_df).count()
        < 1.125 * 20_000
    )


def test_duplicate_detection_handles_signed_zero_and_nan(rides_of):
    nan = float("nan")
    pairs = [{"extra": 0.0}, {"extra": -0.0}, {"extra": nan}, {"extra": nan}]
    pairs += [
        {"total_amount": -0.0},
        {"total_amount": 0.0},
        {"extra": None},
        {"extra": None},
    ]
    rides = rides_of(
        [ride(received_at=timestamp_at(30), **overrides) for overrides in pairs]
    )
    verdicts = [
        row.verdict
        for row in with_quality_verdict(rides).orderBy("record_id").collect()
    ]
    assert verdicts == ["kept", "copy"] * 4

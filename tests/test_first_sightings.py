"""Tests for ride stream deduplication: duplicate detection, task memory and shuffle volume."""

import math

from cabflow.streaming import ingest
from cabflow.streaming.runner import StreamOptions, running
from tests import builders
from tests.builders import ride
from tests.checks import collect_rows


def collect_operator_metrics(work) -> list[dict[str, int]]:
    """Deduplicate into the ``rides`` log and return per-operator metrics for the last micro-batch."""
    outputs = ingest.deduplicate_rides(work.stream("rides"), work.log("rides"))
    with running(outputs, StreamOptions(work.checkpoints, trigger=None)) as (query,):
        query.awaitTermination()
        nodes = [query._jsq.streamingQuery().lastExecution().executedPlan()]
    as_java = work.spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava
    for node in nodes:
        nodes.extend(as_java(node.children()))
    return [
        {name: m.value() for name, m in as_java(node.metrics()).items()}
        for node in nodes
    ]


def test_task_memory_does_not_grow_with_batch_size(work, tmp_path):
    peak_memory = []
    for num_rides in (100, 50_000):
        builders.add_parquet_file(
            tmp_path, "rides", builders.with_record_ids(map(ride, range(num_rides)))
        )
        peak_memory.append(
            sum(
                metrics.get("peakMemory", 0)
                for metrics in collect_operator_metrics(work)
            )
        )
        assert work.log("rides").read().count() == num_rides
    assert peak_memory[1] <= peak_memory[0]


def test_duplicates_are_dropped_before_shuffle(work, tmp_path):
    builders.add_parquet_file(
        tmp_path, "rides", builders.with_record_ids([ride(1), ride(2)] * 10_000)
    )
    shuffle_records = sum(
        metrics.get("shuffleRecordsWritten", 0)
        for metrics in collect_operator_metrics(work)
    )
    assert work.log("rides").read().count() == 2
    assert 2 <= shuffle_records <= 4


def test_deduplicates_signed_zeros_and_nans_preserving_original_values(work, tmp_path):
    for extras in ([-0.0, math.nan, None], [0.0, -math.nan, None]):
        builders.add_parquet_file(
            tmp_path, "rides", builders.with_record_ids(ride(extra=x) for x in extras)
        )
        work.drain(ingest.deduplicate_rides(work.stream("rides"), work.log("rides")))
    actual = sorted(str(row["extra"]) for row in collect_rows(work.log("rides").read()))
    assert actual == ["-0.0", "None", "nan"]

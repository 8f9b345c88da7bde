"""Read a topic for multiple consumer groups, each resuming from its own committed offsets."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.operators.messages import (
    drop_redeliveries,
    inspect_values,
    key_vendor,
    result_fields,
)
from cabflow.operators.topic_health import get_latest_commits
from cabflow.schemas import COMMIT_SCHEMA, MESSAGE_POSITION, RIDE_FIELDS, RIDE_SCHEMA
from cabflow.sources.filesystem import materialize
from cabflow.sources.registry import SchemaRegistry, value_subject
from cabflow.sources.stores import Sink
from cabflow.sources.topics import Topic

# Adds the decoded ``record`` to each message, plus a rejection ``reason`` for invalid ones.
DecodeFn = Callable[[DataFrame], DataFrame]


def ride_decoding(registry: SchemaRegistry, topic: str) -> DecodeFn:
    """Build a decoder for the ride fields and ``key_vendor_id``.

    Writer schemas must contain all the ride fields.
    """

    def decode(messages: DataFrame) -> DataFrame:
        layouts = registry.layouts(value_subject(topic))
        rides = inspect_values(messages, layouts, RIDE_SCHEMA, required=RIDE_FIELDS)
        keyed_rides = rides.withColumn("key_vendor_id", key_vendor(registry, topic))
        record = F.col("record").withField("key_vendor_id", F.col("key_vendor_id"))
        return keyed_rides.withColumn("record", record).drop("key_vendor_id")

    return decode


def result_decoding(registry: SchemaRegistry, topic: str) -> DecodeFn:
    """Build a decoder for the fields of the topic's latest schema."""
    layouts = registry.layouts(value_subject(topic))
    fields = result_fields(registry, topic)
    return lambda messages: inspect_values(messages, layouts, fields)


def consume_as_groups(
    topic: Topic,
    decode: DecodeFn,
    group_sinks: Mapping[str, Sink],
    commits: DataFrame,
    quarantine: Sink,
    new_commits: Sink,
) -> DataFrame:
    """Write each consumer group's unread records to its sink, then commit the new offsets.

    The topic is read and decoded once for all groups. A partition without a commit is read from
    its earliest offset, and null values are skipped. ``new_commits`` receives each group's offset
    for every partition, even if unchanged, so the next run needs no other state. It is written
    last for at-least-once delivery: a failed run may cause duplicates but no data loss.

    Returns each group's pending messages, with their ``record`` and ``outcome`` columns.
    """
    group_commits = commits.filter(
        F.col("group_name").isin(*group_sinks) & (F.col("topic") == topic.name)
    )
    latest_commits = materialize(get_latest_commits(group_commits))
    start_offsets = defaultdict(dict)
    for commit in latest_commits.drop("committed_at").collect():
        start_offsets[commit.group_name][commit.partition_id] = commit.next_offset

    group_offsets = [start_offsets[group] for group in group_sinks]
    common_partitions = (
        set.intersection(*map(set, group_offsets)) if group_offsets else ()
    )
    min_offsets = {
        partition: min(offsets[partition] for offsets in group_offsets)
        for partition in common_partitions
    }
    pending_groups = F.array(
        *(
            F.when(at_or_after_offsets(start_offsets[group]), group)
            for group in group_sinks
        )
    )
    outcome = (
        F.when(F.col("msg_value").isNull(), "skipped")
        .when(F.col("reason").isNull(), "delivered")
        .otherwise("rejected")
    )
    # Materialize because the topic may grow mid-run and commits must match what was delivered.
    pending = materialize(
        decode(
            drop_redeliveries(topic.read().filter(at_or_after_offsets(min_offsets)))
        ).withColumns(
            {
                "readers": F.array_compact(pending_groups.cast("array<string>")),
                "outcome": outcome,
            }
        )
    )

    for group, sink in group_sinks.items():
        delivered = pending.filter("outcome = 'delivered'").filter(
            F.array_contains("readers", group)
        )
        sink.write(delivered.select(*MESSAGE_POSITION, "record.*"))
    group_messages = pending.withColumn("group_name", F.explode("readers")).drop(
        "readers"
    )
    quarantine.write(
        group_messages.filter("outcome = 'rejected'").drop("record", "outcome")
    )

    next_offsets = group_messages.selectExpr(
        "group_name", "partition_id", "msg_offset + 1 AS next_offset"
    )
    new_commits.write(
        next_offsets.unionByName(latest_commits, allowMissingColumns=True)
        .groupBy("group_name", F.lit(topic.name).alias("topic"), "partition_id")
        .agg(
            F.max("next_offset").alias("next_offset"),
            # Keep commit timestamps monotonic despite clock skew.
            F.greatest(F.max("committed_at"), F.current_timestamp()).alias(
                "committed_at"
            ),
        )
        .select(COMMIT_SCHEMA.names)
    )
    return group_messages


def get_next_offsets(messages: DataFrame) -> dict[int, int]:
    """Return the next offset (maximum offset + 1) for each partition in ``messages``."""
    return dict(messages.groupBy("partition_id").agg(F.max("msg_offset") + 1).collect())


def at_or_after_offsets(start_offsets: Mapping[int, int]) -> Column:
    """Check whether a message is at or after its partition's start offset.

    Partitions without a start offset always match. Supports predicate pushdown.
    """

    def build_conjunction(predicates: Sequence[str]) -> str:
        """Build a balanced AND tree, keeping the expression shallow for thousands of partitions."""
        mid = len(predicates) // 2
        return (
            f"({build_conjunction(predicates[:mid])} AND {build_conjunction(predicates[mid:])})"
            if mid
            else predicates[0]
        )

    predicates = (
        f"(partition_id != {partition} OR msg_offset >= {offset})"
        for partition, offset in start_offsets.items()
    )
    return F.expr(build_conjunction(["true", *predicates]))

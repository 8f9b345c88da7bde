"""Health reports for captured topics: schema ID usage, offset gaps, consumer lag and key skew.

One partition may hold most of a topic, so no report sorts a whole partition in a single task.
Offsets are bucketed into blocks, and only the per-block aggregates are combined.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.avro import decode_record
from cabflow.functions.frames import (
    HEADER_BYTES,
    MAGIC_BYTE,
    frame_body,
    frame_magic,
    frame_schema_id,
    has_header,
)
from cabflow.operators.messages import drop_redeliveries, inspect_values, decode_frame
from cabflow.operators.sizing import join_lookup
from cabflow.operators.skew import KeySalter, drop_placeholder_rows
from cabflow.schemas import (
    LINE_POSITION,
    MESSAGE_POSITION,
    RIDE_FIELDS,
    RIDE_KEY_SCHEMA,
    RIDE_SCHEMA,
)
from cabflow.sources.filesystem import materialize
from cabflow.sources.registry import SchemaRegistry, key_subject, value_subject

_PARTITION_KEY = ("topic", "partition_id")
_CONSUMER_KEY = ("group_name", *_PARTITION_KEY)
_BLOCK_BITS = 14


def _offset_block(offset_col: str) -> Column:
    return F.shiftright(offset_col, _BLOCK_BITS).alias("block")


def count_schema_ids(messages: DataFrame, schema_versions: DataFrame) -> DataFrame:
    """Count messages and payload bytes per topic, magic byte and schema ID, without decoding."""
    header = F.when(has_header("msg_value"), F.substring("msg_value", 1, HEADER_BYTES))
    counts = messages.groupBy("topic", header.alias("header")).agg(
        F.count("*").alias("message_count"),
        F.sum(F.greatest(F.length("msg_value") - HEADER_BYTES, F.lit(0))).alias(
            "body_bytes"
        ),
        F.min("msg_timestamp").alias("first_seen"),
        F.max("msg_timestamp").alias("last_seen"),
    )
    known_ids = schema_versions.select(
        "subject", F.col("schema_id").alias("known_id")
    ).distinct()
    join_conditions = [
        F.col("subject") == F.concat("topic", F.lit(value_subject(""))),
        F.col("known_id") == frame_schema_id("header"),
        frame_magic("header") == MAGIC_BYTE,
    ]
    return counts.join(known_ids, join_conditions, "left").select(
        "topic",
        frame_magic("header").alias("magic_byte"),
        frame_schema_id("header").cast("string").alias("schema_id"),
        F.col("known_id").isNotNull().alias("registered"),
        "message_count",
        "body_bytes",
        "first_seen",
        "last_seen",
    )


def audit_latest_schema_decoding(
    messages: DataFrame, registry: SchemaRegistry, topic: str
) -> DataFrame:
    """Compare decoding with the latest schema to decoding with the writer schema, per schema ID.

    The ``outcome`` is ``exact``, ``garbled`` or ``lost`` for messages that decode with their writer
    schema. The rest are ``invented`` if the latest schema yields a ride, and ``ignored`` otherwise.
    Unregistered IDs are reported as null.
    """
    layouts = registry.layouts(value_subject(topic))
    latest = registry.latest(value_subject(topic))
    expected = F.col("record")
    actual = F.col("assumed")
    schema_id = F.col("schema_id")
    outcome = (
        F.when(
            expected.isNull(), F.when(actual.isNull(), "ignored").otherwise("invented")
        )
        .when(actual.isNull(), "lost")
        .when(expected == actual, "exact")
        .otherwise("garbled")
    )
    registered_id = F.when(schema_id.isin(*layouts), schema_id).alias("schema_id")
    return (
        inspect_values(messages, layouts, RIDE_SCHEMA)
        .withColumn(
            "assumed",
            decode_record(frame_body("msg_value"), latest.layout, RIDE_SCHEMA),
        )
        .groupBy(registered_id, outcome.alias("outcome"))
        .agg(
            F.count("*").alias("message_count"),
            F.max("msg_timestamp").alias("last_seen"),
        )
    )


def _count_deliveries(messages: DataFrame) -> DataFrame:
    """Return one row per message with its offset block and delivery count."""
    return messages.groupBy(
        *_PARTITION_KEY, _offset_block("msg_offset"), "msg_offset", "msg_timestamp"
    ).agg(F.count("*").alias("deliveries"))


def audit_offsets(messages: DataFrame) -> DataFrame:
    """Report the offset range, redeliveries, gaps and out-of-order timestamps per partition."""
    zero = F.lit(0).cast("long")
    ranges = _count_deliveries(messages).select(
        *_PARTITION_KEY,
        "block",
        F.col("msg_offset").alias("first_offset"),
        F.col("msg_offset").alias("last_offset"),
        F.col("msg_timestamp").alias("first_time"),
        F.col("msg_timestamp").alias("last_time"),
        F.lit(1).alias("message_count"),
        (F.col("deliveries") - 1).alias("redelivered_count"),
        *(zero.alias(name) for name in ("gap_count", "missing_count", "longest_gap")),
        zero.alias("backward_count"),
    )
    block_stats = _merge_adjacent_runs(ranges, (*_PARTITION_KEY, "block"))
    return _merge_adjacent_runs(block_stats, _PARTITION_KEY).drop(
        "first_time", "last_time"
    )


def _merge_adjacent_runs(ranges: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Merge adjacent offset ranges' stats, adding gaps and out-of-order timestamps between them."""
    window = Window.partitionBy(*keys).orderBy("first_offset")
    ranges_with_gaps = ranges.withColumns(
        {
            "gap": F.coalesce(
                F.col("first_offset") - F.lag("last_offset").over(window), F.lit(1)
            )
            - 1,
            "backward": F.col("first_time") < F.lag("last_time").over(window),
        }
    )
    return ranges_with_gaps.groupBy(*keys).agg(
        F.min("first_offset").alias("first_offset"),
        F.max("last_offset").alias("last_offset"),
        F.min_by("first_time", "first_offset").alias("first_time"),
        F.max_by("last_time", "last_offset").alias("last_time"),
        F.sum("message_count").alias("message_count"),
        F.sum("redelivered_count").alias("redelivered_count"),
        (F.sum("gap_count") + F.count_if(F.col("gap") > 0)).alias("gap_count"),
        F.sum(F.col("missing_count") + F.col("gap")).alias("missing_count"),
        F.max(F.greatest("longest_gap", "gap")).alias("longest_gap"),
        (F.sum("backward_count") + F.count_if("backward")).alias("backward_count"),
    )


def get_latest_commits(commits: DataFrame) -> DataFrame:
    """Return the latest commit per consumer group and partition, breaking ties by highest offset.

    Commits are ordered by time because a group may have rewound its offset.
    """
    latest_commit = F.max(F.struct("committed_at", "next_offset")).alias("last")
    return (
        commits.groupBy(*_CONSUMER_KEY)
        .agg(latest_commit)
        .select(*_CONSUMER_KEY, "last.next_offset", "last.committed_at")
    )


def consumer_lag(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Count each consumer group's pending messages on every partition of the topics it consumes.

    Offsets have gaps, so lag can't be computed by subtraction. Blocks after the committed offset
    use pre-aggregated counts; messages are counted individually only in the block containing it.
    """
    block_stats = materialize(
        _count_deliveries(messages)
        .groupBy(*_PARTITION_KEY, "block")
        .agg(
            F.count("*").alias("size"),
            F.min("msg_timestamp").alias("oldest"),
            F.max("msg_offset").alias("last_offset"),
        )
    )
    end_offsets = block_stats.groupBy(*_PARTITION_KEY).agg(
        (F.max("last_offset") + 1).alias("end_offset")
    )
    consumers = materialize(
        commits.select("group_name", "topic")
        .distinct()
        .join(end_offsets, "topic")
        .join(get_latest_commits(commits), list(_CONSUMER_KEY), "left")
        .select(
            *_CONSUMER_KEY, F.col("next_offset").alias("committed_offset"), "end_offset"
        )
    )
    commit_block = _offset_block("committed_offset")
    pending_blocks = join_lookup(block_stats, consumers, _PARTITION_KEY).filter(
        F.col("committed_offset").isNull() | (F.col("block") > commit_block)
    )
    offsets = messages.select(
        *_PARTITION_KEY,
        _offset_block("msg_offset"),
        "msg_offset",
        F.col("msg_timestamp").alias("oldest"),
    )
    pending_in_commit_block = (
        join_lookup(
            offsets, consumers.select("*", commit_block), [*_PARTITION_KEY, "block"]
        )
        .filter(F.col("msg_offset") >= F.col("committed_offset"))
        .distinct()
        .withColumn("size", F.lit(1))
    )
    return (
        consumers.unionByName(pending_blocks, allowMissingColumns=True)
        .unionByName(pending_in_commit_block, allowMissingColumns=True)
        .groupBy(consumers.columns)
        .agg(
            F.zeroifnull(F.sum("size")).alias("pending_count"),
            F.min("oldest").alias("oldest_pending_at"),
        )
    )


def compute_key_skew(
    messages: DataFrame, registry: SchemaRegistry, topic: str
) -> DataFrame:
    """Report message volume and key/value vendor mismatches per partition and vendor key."""

    def decode_vendor_id(frame_col: str, subject: str) -> Column:
        return decode_frame(frame_col, registry.layouts(subject), RIDE_KEY_SCHEMA)[
            "vendor_id"
        ]

    decoded = drop_redeliveries(
        messages.select(*MESSAGE_POSITION, "msg_key", "msg_value")
    ).select(
        "partition_id",
        decode_vendor_id("msg_key", key_subject(topic)).alias("key_vendor_id"),
        decode_vendor_id("msg_value", value_subject(topic)).alias("vendor_id"),
        F.coalesce(F.length("msg_value"), F.lit(0)).alias("size"),
    )
    key_stats = materialize(
        decoded.groupBy("partition_id", "key_vendor_id").agg(
            F.count("*").alias("message_count"),
            F.sum("size").alias("value_bytes"),
            F.count_if(F.col("key_vendor_id") != F.col("vendor_id")).alias(
                "mismatch_count"
            ),
        )
    )
    share = F.col("message_count") / key_stats.select(F.sum("message_count")).scalar()
    return key_stats.select(
        "partition_id",
        "key_vendor_id",
        "message_count",
        "value_bytes",
        share.alias("topic_share"),
        "mismatch_count",
    )


def reconcile(csv_rides: DataFrame, topic_rides: DataFrame) -> DataFrame:
    """Return each CSV ride's occurrence counts in the files and the topic, with a match status."""
    combined = csv_rides.unionByName(
        topic_rides.select(*RIDE_FIELDS), allowMissingColumns=True
    )
    # Materialize so that parsing and decoding run only once and row IDs stay stable.
    rides = materialize(combined.withColumn("row_id", F.monotonically_increasing_id()))
    count_exprs = {
        "csv_copies": F.count("line_no"),
        "topic_copies": F.count_if(F.col("line_no").isNull()),
    }
    salter = KeySalter(rides, RIDE_FIELDS, identity=["row_id"])
    hot_key_counts = salter.crowded.groupBy(*RIDE_FIELDS).agg(
        *(expr.alias(name) for name, expr in count_exprs.items())
    )
    count_cols = {
        name: F.coalesce(F.max(name).over(salter.window), expr.over(salter.window))
        for name, expr in count_exprs.items()
    }
    rides_with_counts = drop_placeholder_rows(
        salter.fill(hot_key_counts).withColumns(count_cols)
    )
    csv_count = F.col("csv_copies")
    topic_count = F.col("topic_copies")
    status = (
        F.when(topic_count == 0, "missing")
        .when(topic_count < csv_count, "short")
        .when(topic_count > csv_count, "surplus")
        .otherwise("ok")
    )
    return rides_with_counts.dropna(subset="line_no").select(
        *LINE_POSITION, csv_count, topic_count, status.alias("status")
    )

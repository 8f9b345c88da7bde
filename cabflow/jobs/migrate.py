"""Migrate the ride topic to a new topic with the latest schema or a different message key.

Both jobs decode each message once, deduplicate redeliveries, and preserve message timestamps and
per-partition ordering. Headers record each message's origin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

from cabflow.jobs.read_back import at_or_after_offsets, get_next_offsets
from cabflow.operators.messages import (
    encode_frame,
    sort_by_partition_offset,
    decode_to_latest_schema,
    inspect_values,
    register_result_schema,
)
from cabflow.schemas import MESSAGE_POSITION, RIDE_SCHEMA, ROUTE, build_schema
from cabflow.sources.registry import SchemaRegistry, key_subject, value_subject
from cabflow.sources.sinks import SinkBranch, RoutingSink, TransformSink
from cabflow.sources.stores import AppendLog, Sink
from cabflow.sources.topics import Topic

ORIGIN_HEADERS = build_schema(
    old_partition_id=IntegerType(), old_msg_offset=LongType(), old_schema_id=LongType()
)


def upgrade_topic(
    source: Topic, target: Topic, registry: SchemaRegistry, quarantine: Sink
) -> None:
    """Copy a ride topic, re-encoding each message with the source topic's latest schema."""
    registry.share(source.name, target.name)
    subject = value_subject(source.name)
    layouts = registry.layouts(subject)
    latest_schema = registry.latest(subject)
    decoded = decode_to_latest_schema(
        sort_by_partition_offset(source.read()), layouts, latest_schema
    )
    _republish_messages(
        decoded, F.col("msg_key"), encode_frame(latest_schema), target, quarantine
    )


def rekey_topic(
    source: Topic,
    target: Topic,
    registry: SchemaRegistry,
    quarantine: AppendLog,
    key_fields: Sequence[str] = ROUTE,
) -> None:
    """Copy the valid messages of a ride topic with a new key, leaving their values unchanged.

    Keying by route reduces the partition skew caused by a large vendor. The job resumes after
    the last source offsets found in the target and the quarantine, so later runs are incremental
    and retrying after a failure writes no duplicates.
    """
    key_schema = StructType([RIDE_SCHEMA[name] for name in key_fields])
    registered_key_schema = register_result_schema(
        registry, key_subject(target.name), key_schema
    )
    registry.copy_subject(value_subject(source.name), value_subject(target.name))

    origin_cols = (F.col(f"old_{name}").alias(name) for name in MESSAGE_POSITION)
    resume_offsets = get_next_offsets(
        target.read(ORIGIN_HEADERS).select(*origin_cols).dropna()
    )
    quarantine_offsets = {}
    if quarantine.newest():
        quarantine_offsets = get_next_offsets(
            quarantine.read().filter(F.col("topic") == source.name)
        )

    pending = sort_by_partition_offset(
        source.read().filter(at_or_after_offsets(resume_offsets))
    )
    decoded = inspect_values(
        pending, registry.layouts(value_subject(source.name)), key_schema
    )
    new_messages = decoded.filter(
        F.col("reason").isNull() | at_or_after_offsets(quarantine_offsets)
    )
    _republish_messages(
        new_messages,
        encode_frame(registered_key_schema),
        F.col("msg_value"),
        target,
        quarantine,
    )


def _republish_messages(
    decoded: DataFrame, key: Column, value: Column, target: Topic, quarantine: Sink
) -> None:
    """Publish valid messages and quarantine the rest.

    The ``key`` and ``value`` expressions may reference fields of the decoded record.
    """

    def to_messages(valid_messages: DataFrame) -> DataFrame:
        return valid_messages.select("*", "record.*").select(
            key.alias("msg_key"),
            value.alias("msg_value"),
            "msg_timestamp",
            "timestamp_type",
            *(
                F.col(name.removeprefix("old_")).alias(name)
                for name in ORIGIN_HEADERS.names
            ),
        )

    RoutingSink(
        SinkBranch(
            quarantine, decoded.drop("record").columns, F.col("reason").isNotNull()
        ),
        SinkBranch(TransformSink(to_messages, target), decoded.columns),
    ).write(decoded)

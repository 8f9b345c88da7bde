"""Streaming consumers that decode a topic into a sink. Offsets are stored in the checkpoint."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from cabflow.operators.messages import read_results, read_rides, result_fields
from cabflow.operators.split import ValidationResult
from cabflow.schemas import MESSAGE_POSITION, RIDE_FIELDS
from cabflow.sources.registry import SchemaRegistry
from cabflow.sources.sinks import FanOutSink, TransformSink
from cabflow.sources.stores import Sink
from cabflow.sources.topics import Topic
from cabflow.streaming.runner import Output


def follow_rides(
    topic: Topic, registry: SchemaRegistry, sink: Sink, quarantine: Sink
) -> list[Output]:
    """Decode each ride and its key with their writer schemas and write them to ``sink``."""

    def decode(messages_df: DataFrame) -> ValidationResult:
        return read_rides(messages_df, registry, topic.name)

    return _consume_topic(
        topic, decode, ("key_vendor_id", *RIDE_FIELDS), sink, quarantine
    )


def follow_results(
    topic: Topic, registry: SchemaRegistry, sink: Sink, quarantine: Sink
) -> list[Output]:
    """Write each message of a result topic to ``sink``, projected to the topic's latest schema."""
    schema = result_fields(registry, topic.name)

    def decode(messages_df: DataFrame) -> ValidationResult:
        return read_results(messages_df, registry, topic.name, schema)

    return _consume_topic(topic, decode, schema.names, sink, quarantine)


def _consume_topic(
    topic: Topic,
    decode: Callable[[DataFrame], ValidationResult],
    columns: Sequence[str],
    sink: Sink,
    quarantine: Sink,
) -> list[Output]:
    # Rebuild the decoding plan for each batch to pick up newly registered schemas.
    fan_out_sink = FanOutSink(
        TransformSink(
            lambda df: decode(df).accepted.select(*MESSAGE_POSITION, *columns), sink
        ),
        TransformSink(lambda df: decode(df).rejected, quarantine),
    )
    return [Output(f"read_{topic.name}", topic.read_stream(), "append", fan_out_sink)]

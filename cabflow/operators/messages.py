"""Conversion between framed Avro messages and typed rows. Decoding and encoding need no shuffle."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StructType

from cabflow.functions.avro import decode_by_id, decode_record, encode_record
from cabflow.functions.avro_schema import Layout, derive_schema
from cabflow.functions.frames import (
    frame_body,
    frame_schema_id,
    add_header,
    has_header,
    has_magic_byte,
)
from cabflow.operators.split import ValidationResult
from cabflow.schemas import (
    MESSAGE_POSITION,
    RIDE_EXTRAS_SCHEMA,
    RIDE_FIELDS,
    RIDE_FLOAT_FIELDS,
    RIDE_KEY_SCHEMA,
    RIDE_SCHEMA,
    WINDOW_STATS_SCHEMA,
    build_schema,
)
from cabflow.sources.registry import (
    SchemaRegistry,
    SchemaVersion,
    key_subject,
    value_subject,
)

# For validation only: the whole body is checked whichever fields are requested. No schema has this field.
_PLACEHOLDER_SCHEMA = build_schema(_nothing=BooleanType())


def drop_redeliveries(messages: DataFrame) -> DataFrame:
    """Deduplicate messages. Redeliveries are exact copies, so each task drops its own before the shuffle."""
    return messages.distinct()


def sort_by_partition_offset(messages: DataFrame) -> DataFrame:
    """Deduplicate and sort by partition and offset. A hot partition is spread over many tasks."""
    repartitioned = drop_redeliveries(messages).repartitionByRange(*MESSAGE_POSITION)
    return repartitioned.sortWithinPartitions(*MESSAGE_POSITION)


def get_latest_per_key(messages: DataFrame) -> DataFrame:
    """Return the latest ``msg_value`` for each ``msg_key``, as in a compacted topic."""
    return messages.groupBy("msg_key").agg(
        F.max_by("msg_value", "msg_offset").alias("msg_value")
    )


def decode_rides_unchecked(
    messages: DataFrame,
    version: SchemaVersion,
    fields: Sequence[str] = RIDE_FIELDS,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Decode one ride per message using ``version``, ignoring the schema id in the header.

    A value that fails to decode yields a ride whose fields are all null, preserving the row count.
    """
    schema = StructType([RIDE_SCHEMA[name] for name in fields])
    ride = decode_record(frame_body("msg_value"), version.layout, schema)
    return messages.withColumn("_ride", ride).select(*keep, "_ride.*")


def decode_frame(
    frame_col: str, layouts: Mapping[int, Layout], fields: StructType
) -> Column:
    """Decode a key or value using the schema id in its header. Returns null if decoding fails."""
    schema_id = F.when(has_magic_byte(frame_col), frame_schema_id(frame_col))
    return decode_by_id(schema_id, frame_body(frame_col), layouts, fields)


def inspect_values(
    messages: DataFrame,
    layouts: Mapping[int, Layout],
    fields: StructType = _PLACEHOLDER_SCHEMA,
    required: Collection[str] = (),
) -> DataFrame:
    """Add each value's ``schema_id``, decoded ``record`` and rejection ``reason``.

    ``reason`` is null unless the value can't be decoded or its schema lacks a ``required`` field.
    """
    value = F.col("msg_value")
    incomplete_ids = [
        key for key, layout in layouts.items() if not set(required) <= set(layout.names)
    ]
    missing_field_reason = F.when(
        F.col("schema_id").isin(incomplete_ids), "missing_field"
    )
    reason = (
        F.when(value.isNull(), "null_value")
        .when(~has_header(value), "short_frame")
        .when(~has_magic_byte(value), "bad_magic")
        .when(~F.col("schema_id").isin(*layouts), "unknown_schema")
        .otherwise("bad_body")
    )
    return (
        messages.withColumn(
            "schema_id", F.when(has_magic_byte(value), frame_schema_id(value))
        )
        .withColumn(
            "record",
            decode_by_id(F.col("schema_id"), frame_body(value), layouts, fields),
        )
        .withColumn(
            "reason",
            F.when(F.col("record").isNull(), reason).otherwise(missing_field_reason),
        )
    )


def _select_accepted(inspected: DataFrame) -> DataFrame:
    accepted = inspected.filter(F.col("reason").isNull())
    return accepted.select("*", "record.*").drop("record", "reason")


def _select_rejected(inspected: DataFrame) -> DataFrame:
    return inspected.filter(F.col("reason").isNotNull()).drop("record")


def _decode_and_split(
    messages: DataFrame,
    layouts: Mapping[int, Layout],
    fields: StructType,
    required: Collection[str] = (),
) -> ValidationResult:
    """Decode messages and split them into accepted and rejected rows.

    The rejected branch only validates bodies, which is cheaper than caching the decoded rows.
    """
    return ValidationResult(
        _select_accepted(inspect_values(messages, layouts, fields, required)),
        _select_rejected(inspect_values(messages, layouts, required=required)),
    )


def read_rides(
    messages: DataFrame, registry: SchemaRegistry, topic: str
) -> ValidationResult:
    """Decode each message with its writer schema, adding the ride fields and ``key_vendor_id``.

    Values that can't be decoded, or whose schema lacks a ride field, are rejected. Tombstones (null
    values) are skipped. A key that can't be decoded only makes ``key_vendor_id`` null.
    """
    non_null = messages.dropna(subset="msg_value")
    layouts = registry.layouts(value_subject(topic))
    rides, rejected = _decode_and_split(
        non_null, layouts, RIDE_SCHEMA, required=RIDE_FIELDS
    )
    return ValidationResult(
        rides.withColumn("key_vendor_id", key_vendor(registry, topic)), rejected
    )


def key_vendor(registry: SchemaRegistry, topic: str) -> Column:
    """Return the vendor id from a ride message's key, or null if the key can't be decoded."""
    return decode_frame(
        "msg_key", registry.layouts(key_subject(topic)), RIDE_KEY_SCHEMA
    )["vendor_id"]


def result_fields(registry: SchemaRegistry, topic: str) -> StructType:
    """Return the fields of a result topic's latest supported schema."""
    subject = value_subject(topic)
    return (registry.supported(subject) or [registry.latest(subject)])[
        -1
    ].layout.spark_type()


def read_results(
    messages: DataFrame, registry: SchemaRegistry, topic: str, fields: StructType
) -> ValidationResult:
    """Decode a result topic's messages into ``fields``, matched by name. Tombstones are skipped."""
    non_null = messages.dropna(subset="msg_value")
    return _decode_and_split(non_null, registry.layouts(value_subject(topic)), fields)


def read_window_stats(
    messages: DataFrame, registry: SchemaRegistry, topic: str
) -> ValidationResult:
    """Decode each message's window, route and metrics. Tombstones are skipped."""
    return read_results(messages, registry, topic, WINDOW_STATS_SCHEMA)


def read_all_versions(
    messages: DataFrame, registry: SchemaRegistry, topic: str
) -> ValidationResult:
    """Decode messages of any schema version and add ``version_no``. Missing fields are null."""
    subject = value_subject(topic)
    fields = StructType([*RIDE_SCHEMA, *RIDE_EXTRAS_SCHEMA])
    rides, rejected = _decode_and_split(messages, registry.layouts(subject), fields)
    latest_by_id = {
        version.schema_id: version.version_no for version in registry.versions(subject)
    }
    version_nos = F.map_from_arrays(
        F.lit(list(latest_by_id)).cast("array<long>"),
        F.lit(list(latest_by_id.values())).cast("array<int>"),
    )
    return ValidationResult(
        rides.withColumn("version_no", version_nos[F.col("schema_id")]), rejected
    )


def decode_to_latest_schema(
    messages: DataFrame, layouts: Mapping[int, Layout], latest: SchemaVersion
) -> DataFrame:
    """Run ``inspect_values`` and conform each ``record`` to the ``latest`` schema.

    Amounts missing from the writer schema default to 0. Other fields that the latest version
    requires have no default, so a message without one gets a rejection reason.
    """
    record = F.col("record")
    for name in set(RIDE_FLOAT_FIELDS).intersection(latest.layout.names):
        if ids_without_field := [
            key for key, layout in layouts.items() if name not in layout.names
        ]:
            default = F.when(
                F.col("schema_id").isin(ids_without_field), F.lit(0).cast("float")
            )
            record = record.withField(name, F.coalesce(default, f"record.{name}"))
    is_incomplete = has_null_required_field(latest.layout, prefix="record.")
    return (
        inspect_values(messages, layouts, latest.layout.spark_type())
        .withColumn("record", record)
        .withColumn(
            "reason", F.coalesce("reason", F.when(is_incomplete, "missing_field"))
        )
    )


def encode_frame(version: SchemaVersion) -> Column:
    """Encode the schema's columns as Avro and prepend a header with the schema id."""
    return add_header(encode_record(version.layout), version.schema_id)


def has_null_required_field(layout: Layout, prefix: str = "") -> Column:
    """Return whether any non-nullable field is null, in which case the row can't be encoded."""
    has_null = F.lit(False)
    for name, field_layout in zip(layout.names, layout.parts):
        if Layout("null") not in field_layout.parts:
            has_null |= F.col(prefix + name).isNull()
    return has_null


def register_result_schema(
    registry: SchemaRegistry, subject: str, columns: StructType
) -> SchemaVersion:
    """Derive a schema from a result's columns and register it. An existing layout keeps its id."""
    record_name = "".join(
        c if c.isalnum() else "_" for c in subject.removesuffix("-value")
    )
    return registry.register(subject, derive_schema(columns, record_name))

"""Streaming ingestion of rides: validation, landing and deduplication."""

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, IntegerType, LongType, StructType, TimestampType

from cabflow.functions.rides import is_undecoded
from cabflow.functions.times import half_hour_index, local_day
from cabflow.jobs.csv_load import load_csv
from cabflow.operators.messages import (
    decode_rides_unchecked,
    drop_redeliveries,
    inspect_values,
)
from cabflow.schemas import (
    DROPOFF_TIME,
    MESSAGE_POSITION,
    MESSAGE_SCHEMA,
    RIDE_FIELDS,
    RIDE_FLOAT_FIELDS,
    RIDE_SCHEMA,
    build_schema,
)
from cabflow.sources.csv_files import (
    FileNaming,
    SkippedFileReporter,
    base_name,
    number_lines,
    watch_csv_folder,
)
from cabflow.sources.filesystem import Folder
from cabflow.sources.registry import SchemaRegistry, SchemaVersion, value_subject
from cabflow.sources.sinks import SinkBranch, RoutingSink, TransformSink
from cabflow.sources.stores import Sink
from cabflow.sources.tables import stream_parquet
from cabflow.sources.topics import Topic
from cabflow.streaming.runner import Output


def route_dead_letters(
    topic: Topic, registry: SchemaRegistry, valid_sink: Sink, dlq_sink: Sink
) -> list[Output]:
    """Forward valid messages unchanged and dead-letter the rest with raw bytes and a reason."""
    layouts = registry.layouts(value_subject(topic.name))
    inspected_df = inspect_values(topic.read_stream(), layouts).drop("record")
    is_valid = F.col("reason").isNull()
    sink = RoutingSink(
        SinkBranch(valid_sink, MESSAGE_SCHEMA.names, is_valid),
        SinkBranch(dlq_sink, inspected_df.columns),
    )
    return [Output("validation", inspected_df, "append", sink)]


class LandingTable:
    """Parquet table of decoded rides, partitioned by ``landing_day`` and unique per message."""

    _ARRIVAL = build_schema(
        partition_id=IntegerType(),
        msg_offset=LongType(),
        received_at=TimestampType(),
        landing_day=DateType(),
    )
    SCHEMA = StructType([*_ARRIVAL, *RIDE_SCHEMA])

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path).create()

    def read(self) -> DataFrame:
        return self._read([self._folder.path])

    def read_stream(self) -> DataFrame:
        """Read the table as a stream, without the ``landing_day`` partition column."""
        rides_df = stream_parquet(self._folder.spark, self._folder.path, self.SCHEMA)
        return rides_df.drop("landing_day")

    def land(self, messages_df: DataFrame, version: SchemaVersion) -> None:
        """Decode and append the messages that are not already in the table.

        Deduplicating against the table itself avoids unbounded streaming state and makes the
        write idempotent: a fully or partially replayed batch only adds the missing rows.
        """
        incoming_df = drop_redeliveries(
            messages_df.select(
                *MESSAGE_POSITION,
                F.col("msg_timestamp").alias("received_at"),
                local_day("msg_timestamp").alias("landing_day"),
                "msg_value",
            )
        )
        if (existing_df := self._landed_around(messages_df)) is not None:
            incoming_df = incoming_df.join(
                existing_df, list(MESSAGE_POSITION), "left_anti"
            )
        rides_df = decode_rides_unchecked(
            incoming_df, version, keep=self._ARRIVAL.names
        )
        rides_df.write.partitionBy("landing_day").mode("append").parquet(
            self._folder.path
        )

    def _landed_around(self, messages_df: DataFrame) -> DataFrame | None:
        """Return existing rows in the batch's timestamp range, or None if no partition matches.

        A redelivered message keeps its timestamp, so any duplicate must fall within this range.
        """
        existing_partitions = set(self._folder.names())
        if not existing_partitions:
            return None
        micros = F.unix_micros("msg_timestamp")
        days, min_micros, max_micros = messages_df.select(
            F.collect_set(local_day("msg_timestamp")).cast("array<string>"),
            F.min(micros),
            F.max(micros),
        ).first()
        partitions = existing_partitions.intersection(
            f"landing_day={day}" for day in days
        )
        if not partitions:
            return None
        bounds = (
            F.timestamp_micros(F.lit(bound)) for bound in (min_micros, max_micros)
        )
        existing_df = self._read(
            [f"{self._folder.path}/{partition}" for partition in partitions]
        )
        return existing_df.filter(F.col("received_at").between(*bounds))

    def _read(self, paths: list[str]) -> DataFrame:
        reader = self._folder.spark.read.schema(self.SCHEMA).option(
            "basePath", self._folder.path
        )
        return reader.parquet(*paths).select(self.SCHEMA.names)


def land_rides(
    messages_df: DataFrame, version: SchemaVersion, table: LandingTable
) -> list[Output]:
    """Store each message exactly once as a decoded ride, so downstream jobs can skip decoding."""
    return [Output("landing", messages_df, "append", _LandingSink(table, version))]


@dataclass(frozen=True)
class _LandingSink:
    table: LandingTable
    version: SchemaVersion

    def write(self, df: DataFrame, label: str | None = None) -> bool:
        self.table.land(df, self.version)
        return True


def load_csv_folder(
    spark: SparkSession,
    path: str,
    rides_sink: Sink,
    quarantine: Sink,
    naming: FileNaming = base_name,
) -> list[Output]:
    """Load each new CSV file under a folder once. Files must be moved in atomically.

    Spark ignores file names that start with ``_`` or ``.``. These files are reported at startup
    and on every batch; see ``csv_files.file_name_from_folder`` for how to ingest them.
    """
    csv_sink = _CsvLoadSink(
        rides_sink, quarantine, naming, SkippedFileReporter(spark, path)
    )
    csv_sink.skipped.report()
    return [Output("csv_files", watch_csv_folder(spark, path), "append", csv_sink)]


@dataclass(frozen=True)
class _CsvLoadSink:
    rides: Sink
    quarantine: Sink
    naming: FileNaming
    skipped: SkippedFileReporter

    def write(self, df: DataFrame, label: str | None = None) -> bool:
        self.skipped.report()
        return load_csv(
            number_lines(df, self.naming), self.rides, self.quarantine, label
        )


def deduplicate_rides(rides_df: DataFrame, sink: Sink) -> list[Output]:
    """Append each distinct ride once, in the micro-batch where it first appears.

    Duplicates can arrive arbitrarily late, so state never expires. State store lookups are done
    row by row, so a task never buffers its partition of the batch as an aggregation would.
    """
    key_columns = (
        _normalize_float(name) if name in RIDE_FLOAT_FIELDS else name
        for name in RIDE_FIELDS
    )
    # State is sorted by key, so the half-hour prefix co-locates rides that arrive together.
    dedup_key = F.struct(half_hour_index(DROPOFF_TIME).alias("half_hour"), *key_columns)
    deduplicated_df = (
        _deduplicate_arrow_batches(rides_df.select(*RIDE_FIELDS))
        .select(dedup_key.alias("ride"), *RIDE_FLOAT_FIELDS)
        .dropDuplicates(["ride"])
        .select(
            *(
                name if name in RIDE_FLOAT_FIELDS else f"ride.{name}"
                for name in RIDE_FIELDS
            )
        )
    )
    # Filter in the sink: in the streaming plan, a predicate on every field makes constraint
    # inference take minutes.
    filtering_sink = TransformSink(
        lambda batch_df: batch_df.filter(~is_undecoded()), sink
    )
    return [Output("first_sightings", deduplicated_df, "append", filtering_sink)]


def _normalize_float(name: str) -> Column:
    """Normalize signed zeros and NaNs, because the state store compares keys as bytes."""
    zero, nan = (F.lit(value).cast("float") for value in (0.0, float("nan")))
    column = F.col(name)
    return (
        F.when(column == 0, zero)
        .when(F.isnan(column), nan)
        .otherwise(column)
        .alias(name)
    )


def _deduplicate_arrow_batches(df: DataFrame) -> DataFrame:
    """Deduplicate within each Arrow batch so heavily repeated rows do not skew the shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)

"""Message topics backed by a Kafka cluster or emulated in a Parquet directory.

Both implementations read as ``MESSAGE_SCHEMA`` and act as sinks for rows with ``msg_value`` and,
for keyed topics, ``msg_key``. The topic assigns each message a partition, offset and timestamp.
Columns outside ``MESSAGE_SCHEMA`` are written as message headers.
"""

import json
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from cabflow.schemas import MESSAGE_POSITION, MESSAGE_SCHEMA
from cabflow.sources.filesystem import Folder
from cabflow.sources.sinks import cached
from cabflow.sources.stores import CommitLog, Sink
from cabflow.sources.tables import stream_parquet

_CREATE_TIME = 0
_BATCH_MESSAGES_PER_CORE = 2_000_000

# monotonically_increasing_id stores the row number within a task in this many low bits.
_ROW_BITS = 33

# Each commit records the next offset of every partition.
_END_OFFSETS_FILE = "_ends.json"


class Topic(Sink, Protocol):
    """A named log of messages."""

    name: str

    def read(self, headers: Sequence[StructField] = ()) -> DataFrame:
        """Read all messages, with the given headers as additional columns."""

    def read_stream(self) -> DataFrame:
        """Stream existing and new messages, starting from the earliest offset."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic stored as Parquet, or a captured copy of one.

    Writes are atomic and idempotent per label. A key's partition is its CRC-32 modulo
    ``partitions``, and unkeyed messages from the same task share a partition. Offsets are
    contiguous and follow row order. Every task writes directly to all partitions, so publishing
    needs no shuffle and hot keys cause no task skew.

    Messages forwarded from another topic keep their existing partition, offset and timestamp.
    """

    spark: SparkSession
    name: str
    path: str
    partitions: int = 12

    def read(self, headers: Sequence[StructField] = ()) -> DataFrame:
        reader = self.spark.read.schema(StructType([*MESSAGE_SCHEMA, *headers]))
        return reader.parquet(self.path, recursiveFileLookup=True)

    def read_stream(self) -> DataFrame:
        return stream_parquet(self.spark, self.path, MESSAGE_SCHEMA)

    def read_last_write(self) -> DataFrame:
        """Read the messages in the latest commit."""
        paths = [f"{self.path}/{latest}"] if (latest := self._log.newest()) else []
        return self.spark.read.schema(MESSAGE_SCHEMA).parquet(*paths)

    def create(self) -> "FolderTopic":
        """Create the topic directory if needed, so that a new topic reads as empty."""
        self._log.folder.create()
        return self

    def write(self, rows: DataFrame, label: str | None = None) -> bool:
        return self._log.commit(lambda path: self._write_files(rows, path), label)

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, self.path)

    def _write_files(self, rows: DataFrame, path: str) -> None:
        end_offsets = Counter(
            dict(json.loads(self._log.note(_END_OFFSETS_FILE) or "[]"))
        )
        defaults = {
            "msg_timestamp": F.current_timestamp(),
            "timestamp_type": F.lit(_CREATE_TIME),
        }
        column_exprs = {
            name: expr for name, expr in defaults.items() if name not in rows.columns
        }
        column_exprs |= {"topic": F.lit(self.name), "msg_key": _key_column(rows)}
        has_offsets = set(MESSAGE_POSITION) <= set(rows.columns)

        with cached(rows if has_offsets else self._partitioned(rows)) as partitioned_df:
            if has_offsets:
                end_offsets_df = partitioned_df.groupBy("partition_id").agg(
                    F.max("msg_offset") + 1
                )
                end_offsets |= Counter(dict(end_offsets_df.collect()))
            else:
                column_exprs["msg_offset"] = self._next_offsets(
                    partitioned_df, end_offsets
                )
            columns = [*MESSAGE_SCHEMA.names, *_header_names(rows)]
            partitioned_df.withColumns(column_exprs).select(columns).write.parquet(path)
        Folder(self.spark, path).write_text(
            _END_OFFSETS_FILE, json.dumps(list(end_offsets.items()))
        )

    def _partitioned(self, rows: DataFrame) -> DataFrame:
        """Add ``partition_id`` and a ``_serial`` that is contiguous per task and partition."""
        partition_hash = F.coalesce(F.crc32(_key_column(rows)), F.spark_partition_id())
        row_id = F.monotonically_increasing_id()
        return (
            rows.withColumn(
                "partition_id", (partition_hash % self.partitions).cast("int")
            )
            .withColumn("_serial", row_id)
            .sortWithinPartitions("partition_id", "_serial")
            .withColumn("_serial", row_id)
        )

    def _next_offsets(self, partitioned_df: DataFrame, end_offsets: Counter) -> Column:
        """Allocate an offset range per task and partition, advancing ``end_offsets`` in place."""
        range_id = F.shiftright("_serial", _ROW_BITS) * self.partitions + F.col(
            "partition_id"
        )
        ranges_df = partitioned_df.groupBy(range_id).agg(F.min("_serial"), F.count("*"))
        ranges = sorted(ranges_df.collect())
        deltas = [0] * (ranges[-1][0] + 1 if ranges else 0)
        for index, first_row_id, count in ranges:
            deltas[index] = end_offsets[index % self.partitions] - first_row_id
            end_offsets[index % self.partitions] += count
        delta = F.get(
            F.from_json(F.lit(json.dumps(deltas)), "array<long>"), range_id.cast("int")
        )
        return F.col("_serial") + delta


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka cluster. Requires the ``spark-sql-kafka-0-10`` package.

    Delivery is at least once: a replayed batch is sent again. ``options`` are passed to the
    connector, e.g. ``minPartitions`` to split hot partitions, or ``maxOffsetsPerTrigger``.
    """

    spark: SparkSession
    name: str
    bootstrap_servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def read(self, headers: Sequence[StructField] = ()) -> DataFrame:
        options = self._read_options() | {"includeHeaders": bool(headers)}
        return from_kafka_records(
            self.spark.read.load(format="kafka", **options), headers
        )

    def read_stream(self) -> DataFrame:
        # Without a limit, the first batch would be the topic's whole backlog.
        max_offsets = (
            _BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        options = {"maxOffsetsPerTrigger": str(max_offsets)} | self._read_options()
        return from_kafka_records(self.spark.readStream.load(format="kafka", **options))

    def write(self, rows: DataFrame, label: str | None = None) -> bool:
        options = self._connection() | {"topic": self.name}
        to_kafka_records(rows).write.save(format="kafka", mode="append", **options)
        return True

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def _read_options(self) -> dict[str, str]:
        num_tasks = str(self.spark.sparkContext.defaultParallelism)
        defaults = {
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": num_tasks,
        }
        return defaults | self._connection()


def from_kafka_records(
    records: DataFrame, headers: Sequence[StructField] = ()
) -> DataFrame:
    """Convert rows from Spark's Kafka source to ``MESSAGE_SCHEMA`` plus the given headers."""
    return records.select(
        F.col("offset").alias("msg_offset"),
        F.col("partition").alias("partition_id"),
        "topic",
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
        F.col("timestamp").alias("msg_timestamp"),
        F.col("timestampType").alias("timestamp_type"),
        *map(_header_column, headers),
    )


def to_kafka_records(rows: DataFrame) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink."""
    headers = [
        F.struct(F.lit(name), F.col(name).cast("string").cast("binary"))
        for name in _header_names(rows)
    ]
    return rows.select(
        _key_column(rows).alias("key"),
        F.col("msg_value").alias("value"),
        F.array(*headers)
        .cast("array<struct<key:string,value:binary>>")
        .alias("headers"),
    )


def _key_column(rows: DataFrame) -> Column:
    return F.col("msg_key") if "msg_key" in rows.columns else F.lit(None).cast("binary")


def _header_names(rows: DataFrame) -> list[str]:
    return [name for name in rows.columns if name not in MESSAGE_SCHEMA.names]


def _header_column(header: StructField) -> Column:
    last_match = F.try_element_at(
        F.filter("headers", lambda h: h["key"] == header.name), F.lit(-1)
    )
    return (
        last_match["value"].cast("string").try_cast(header.dataType).alias(header.name)
    )

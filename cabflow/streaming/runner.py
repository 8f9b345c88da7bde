"""Start, monitor and stop streaming queries."""

import logging
import threading
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager, suppress
from dataclasses import dataclass

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cabflow.sources.filesystem import Folder, temporary_work
from cabflow.sources.stores import Sink
from cabflow.sources.tables import get_max_batch_bytes

DEFAULT_TRIGGER = "1 second"

_log = logging.getLogger(__name__)
_settings_lock = threading.Lock()
_POLL_SECONDS = 0.2

# RocksDB keeps state off-heap, and changelog checkpointing uploads only each commit's changes.
_STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for the progress report would cost a lookup before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # A join has four state stores per partition, and even an empty one would preallocate
    # megabytes of disk.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
    # Merge sessions within each partition first to reduce shuffle volume for hot keys.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Unlike the default INT96, this type has min/max statistics for data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}


@dataclass(frozen=True)
class StreamOptions:
    """Execution options for a job's streaming queries.

    Each query checkpoints to its own subfolder of ``checkpoint_root``. ``trigger`` is the
    micro-batch interval; with ``None`` the queries process the available input and terminate.
    ``idle_batches`` enables no-data micro-batches, which let Spark apply a new watermark.

    ``state_partitions`` cannot be changed after a query's first run. It defaults to the
    session's shuffle partitions or, if those are not set, to the number of cores.
    """

    checkpoint_root: str
    trigger: str | None = DEFAULT_TRIGGER
    idle_batches: bool = True
    state_partitions: int | None = None


@dataclass(frozen=True)
class SharedLog:
    """A folder written by one output and consumed by others, so expensive work runs only once.

    It uses Spark's built-in file sink, so delivery is exactly-once and consumers do not need to
    list the folder. With ``whole_batches``, a consumer never splits an upstream batch. A
    ``retention`` such as ``"6h"`` bounds the sink's metadata log in a long-running job. As with
    topic retention, it must exceed the maximum consumer lag.
    """

    path: str
    whole_batches: bool = False
    retention: str | None = None

    def follow(self, df: DataFrame) -> DataFrame:
        """Read the log as a stream, using the schema of ``df``."""
        spark = df.sparkSession
        read_options = (
            {}
            if self.whole_batches
            else {"maxBytesPerTrigger": get_max_batch_bytes(spark)}
        )
        # Create this folder up front so consumers use the sink's metadata log from the start.
        (Folder(spark, self.path) / "_spark_metadata").create()
        return (
            spark.readStream.schema(df.schema)
            .options(**read_options)
            .parquet(self.path)
        )


@dataclass(frozen=True)
class Output:
    """One result of a streaming job, with its output mode and sink.

    ``is_followed`` marks a sink that other outputs of the job consume, like a shared log.
    """

    name: str
    rows: DataFrame
    mode: str
    sink: Sink | SharedLog
    is_followed: bool = False

    @property
    def fills_log(self) -> bool:
        return self.is_followed or isinstance(self.sink, SharedLog)


def run(
    outputs: Iterable[Output],
    options: StreamOptions,
    stop: threading.Event | None = None,
) -> None:
    """Run the outputs concurrently until the input is exhausted or, with a trigger, one stops.

    If one fails, the others are stopped and its error is raised. Setting ``stop`` stops them all.
    """
    stages = [outputs := list(outputs)]
    if options.trigger is None:
        # Run producers first: a consumer would terminate immediately if its log were still empty.
        stages = [
            [output for output in outputs if output.fills_log == is_producer]
            for is_producer in (True, False)
        ]
    for stage in stages:
        with running(stage, options) as queries:
            supervise(queries, until_all_end=options.trigger is None, stop=stop)


@contextmanager
def running(
    outputs: Iterable[Output], options: StreamOptions
) -> Iterator[list[StreamingQuery]]:
    """Start a query per output, resuming from any existing checkpoint, and stop all on exit."""
    queries: list[StreamingQuery] = []
    try:
        for output in outputs:
            queries.append(_start_query(output, options))
        yield queries
    finally:
        for query in queries:
            query.stop()


def supervise(
    queries: Sequence[StreamingQuery],
    until_all_end: bool,
    stop: threading.Event | None = None,
) -> None:
    """Wait for any query (or all, with ``until_all_end``) to terminate, logging each one."""
    active_queries = list(queries)
    while active_queries and (until_all_end or len(active_queries) == len(queries)):
        if stop is not None and stop.is_set():
            _log.info("asked to stop; a new run goes on from the checkpoints")
            return
        with suppress(StreamingQueryException):
            active_queries[0].awaitTermination(_POLL_SECONDS)
        for query in [query for query in active_queries if not query.isActive]:
            active_queries.remove(query)
            if (error := query.exception()) is not None:
                _log.error("output %s failed", query.name)
                raise error
            _log.log(
                logging.INFO if until_all_end else logging.WARNING,
                "%s stopped",
                query.name,
            )


def _start_query(output: Output, options: StreamOptions) -> StreamingQuery:
    spark = output.rows.sparkSession
    checkpoint = Folder(spark, options.checkpoint_root) / output.name

    @temporary_work()
    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The query id is tied to the checkpoint, so a label only repeats for a replayed batch.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if not output.sink.write(batch_df, f"{query_id}@{batch_id}"):
            # Force evaluation of the skipped batch, otherwise its state is not committed.
            batch_df.write.format("noop").mode("append").save()

    trigger = (
        {"processingTime": options.trigger}
        if options.trigger
        else {"availableNow": True}
    )
    writer = (
        output.rows.writeStream.queryName(
            f"{output.name}@{zlib.crc32(checkpoint.path.encode()):x}"
        )
        .outputMode(output.mode)
        .trigger(**trigger)
        .option("checkpointLocation", checkpoint.path)
    )
    if isinstance(log := output.sink, SharedLog):
        sink_options = (
            {"retention": log.retention} if log.retention and options.trigger else {}
        )
        writer = writer.format("parquet").options(path=log.path, **sink_options)
    else:
        writer = writer.foreachBatch(write_batch)
    with _temporary_settings(spark, _query_settings(spark, options)):
        return writer.start()


def _query_settings(spark: SparkSession, options: StreamOptions) -> dict[str, str]:
    """Return the query's required settings, plus defaults for keys not set in the session."""
    defaults = {
        k: v for k, v in _STREAM_DEFAULTS.items() if spark.conf.get(k, None) is None
    }
    num_partitions = (
        options.state_partitions
        or spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    return defaults | {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.streaming.noDataMicroBatches.enabled": str(options.idle_batches),
    }


@contextmanager
def _temporary_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Override settings while a starting query clones the session, then restore them."""
    with _settings_lock:
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        try:
            for key, value in settings.items():
                spark.conf.set(key, value)
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

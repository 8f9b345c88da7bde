"""CLI command handlers. Each handler's docstring is used as its help text."""

import inspect
import logging
import signal
import threading
from argparse import Namespace
from collections.abc import Callable
from urllib.parse import quote

from pyspark.sql import SparkSession

from cabflow.functions.times import Windows
from cabflow.jobs.csv_load import load_csv, load_whole_files
from cabflow.jobs.migrate import rekey_topic, upgrade_topic
from cabflow.jobs.publish import ride_publisher
from cabflow.jobs.read_back import (
    DecodeFn,
    consume_as_groups,
    result_decoding,
    ride_decoding,
)
from cabflow.jobs.stats_tables import backfill_window_stats
from cabflow.plans.catalog import discover_plans
from cabflow.schemas import COMMIT_SCHEMA
from cabflow.sources.csv_files import open_csv_lines
from cabflow.sources.registry import (
    HttpRegistry,
    SchemaRegistry,
    TableRegistry,
    value_subject,
)
from cabflow.sources.sinks import ConsoleSink
from cabflow.sources.stores import AppendLog, DayPartitionedTable, Sink, SnapshotTable
from cabflow.sources.topics import FolderTopic, KafkaTopic, Topic
from cabflow.streaming import ingest, readers, retractions, runner
from cabflow.streaming.ride_app import Aggregation, decoded_once, ride_app, topic_feed

_log = logging.getLogger(__name__)


class RefusedFilesError(Exception):
    """Raised when entire CSV files are rejected because they contain malformed lines."""


def publish(args: Namespace) -> None:
    """Publish ride CSV files to the ride topic as framed Avro, keyed by vendor."""
    _load_csv_files(
        args, ride_publisher(_open_topic(args, args.topic), _open_registry(args))
    )


def load(args: Namespace) -> None:
    """Load ride CSV files into a typed table."""
    _load_csv_files(args, AppendLog(_get_spark(), args.output))


def watch(args: Namespace) -> None:
    """Watch a folder, and load each ride CSV file that appears in it once."""
    ride_sink = AppendLog(_get_spark(), args.output)
    _run_streams(
        args,
        ingest.load_csv_folder(
            _get_spark(), args.input, ride_sink, _open_quarantine(args)
        ),
    )


def stream(args: Namespace) -> None:
    """Decode the ride topic, and run the raw feed and the four aggregates side by side."""
    registry, outputs = _open_registry(args), []
    if args.landed is not None:
        feed = ingest.LandingTable(_get_spark(), args.landed).read_stream().select
    else:
        feed = topic_feed(_open_topic(args, args.topic), registry)
        if len(args.results) > 1:
            shared_log = runner.SharedLog(
                f"{args.checkpoint}/decoded", retention=args.retention
            )
            decoder, feed = decoded_once(feed, shared_log)
            outputs.append(decoder)
    windows = Windows(args.window, args.slide)
    outputs += ride_app(
        feed,
        registry,
        topics={result: _open_topic(args, topic) for result, topic in args.publish},
        names=args.results,
        display=lambda name: _create_printer(args, name),
        aggregation=Aggregation(windows, args.mode, args.watermark, args.watermark_on),
    )
    _run_streams(args, outputs)


def read_rides(args: Namespace) -> None:
    """Print the key and the ride of every message in the ride topic."""
    _read(args, readers.follow_rides, ride_decoding)


def read_results(args: Namespace) -> None:
    """Print every message in a topic of published results."""
    _read(args, readers.follow_results, result_decoding)


def validate(args: Namespace) -> None:
    """Pass readable messages on to another topic, and quarantine the others with a reason."""
    source = _open_topic(args, args.topic)
    target = _open_topic(args, args.to_topic)
    registry = _open_registry(args)
    registry.share(source.name, target.name)
    _run_streams(
        args,
        ingest.route_dead_letters(source, registry, target, _open_quarantine(args)),
    )


def upgrade(args: Namespace) -> None:
    """Copy the ride topic to another, with every ride rewritten under the latest schema."""
    source = _open_topic(args, args.topic)
    target = _open_topic(args, args.to_topic)
    upgrade_topic(source, target, _open_registry(args), _open_quarantine(args))


def rekey(args: Namespace) -> None:
    """Move the ride topic's new messages to another topic, keyed by route instead of vendor."""
    source = _open_topic(args, args.topic)
    target = _open_topic(args, args.to_topic)
    if isinstance(target, FolderTopic):
        target.create()
    rekey_topic(source, target, _open_registry(args), _open_quarantine(args))


def retract(args: Namespace) -> None:
    """Publish keyed half-hour statistics, and correct them when a ride's reversal arrives."""
    outputs = retractions.retract_reversed_rides(
        _open_topic(args, args.topic).read_stream(),
        args.topic,
        _open_topic(args, args.to_topic),
        _open_registry(args),
        f"{args.checkpoint}/memory",
        _open_quarantine(args),
    )
    _run_streams(args, outputs)


def land(args: Namespace) -> None:
    """Land each message of the ride topic exactly once in a table of decoded rides."""
    latest_schema = _open_registry(args).latest(value_subject(args.topic))
    table = ingest.LandingTable(_get_spark(), args.output)
    _run_streams(
        args,
        ingest.land_rides(
            _open_topic(args, args.topic).read_stream(), latest_schema, table
        ),
    )


def backfill(args: Namespace) -> None:
    """Rebuild the half-hour route statistics of some days, or of all, from landed rides."""
    rides = _get_spark().read.parquet(args.rides)
    backfill_window_stats(
        rides, DayPartitionedTable(_get_spark(), args.output), args.days
    )


def run(args: Namespace) -> None:
    """Run a plan over the tables of a data folder, and write its result as Parquet or print it."""
    result = discover_plans()[args.plan](_get_spark(), args.data)
    if args.output is None:
        ConsoleSink(args.plan).write(result)
    else:
        result.write.parquet(args.output)


def plans(_: Namespace) -> None:
    """List the plans."""
    for name, plan in discover_plans().items():
        print(f"{name:<33}{inspect.getdoc(plan).splitlines()[0]}")


def _get_spark() -> SparkSession:
    """Return the session configured by ``spark-submit``. Jobs need no specific config or time zone."""
    return (
        SparkSession.getActiveSession()
        or SparkSession.builder.appName("cabflow").getOrCreate()
    )


def _open_registry(args: Namespace) -> SchemaRegistry:
    if args.registry.startswith(("http://", "https://")):
        return HttpRegistry(args.registry)
    return TableRegistry(_get_spark(), args.registry, args.registry_seed)


def _open_topic(args: Namespace, name: str) -> Topic:
    if args.brokers is not None:
        return KafkaTopic(_get_spark(), name, args.brokers, dict(args.kafka_option))
    return FolderTopic(_get_spark(), name, f"{args.topic_folder.rstrip('/')}/{name}")


def _open_quarantine(args: Namespace) -> AppendLog:
    return AppendLog(_get_spark(), args.quarantine)


def _create_printer(args: Namespace, name: str) -> ConsoleSink:
    if args.terminal:
        return ConsoleSink(name)
    output_dir = args.print_to or f"{args.checkpoint.rstrip('/')}/printed"
    return ConsoleSink(name, f"{output_dir.rstrip('/')}/{name}")


def _read(
    args: Namespace,
    build_outputs: Callable[[Topic, SchemaRegistry, Sink, Sink], list[runner.Output]],
    build_decoder: Callable[[SchemaRegistry, str], DecodeFn],
) -> None:
    """Stream a topic from a checkpoint, or batch-read it from a consumer group's committed offsets."""
    topic = _open_topic(args, args.topic)
    registry = _open_registry(args)
    printer = _create_printer(args, args.topic)
    if args.group is None:
        _run_streams(
            args, build_outputs(topic, registry, printer, _open_quarantine(args))
        )
        return
    spark = _get_spark()
    group_dir = f"{args.checkpoint}/group={quote(args.group, safe='')}"
    offsets_table = SnapshotTable(spark, f"{group_dir}/{topic.name}")
    commits = (
        offsets_table.read()
        if offsets_table.newest()
        else spark.createDataFrame([], COMMIT_SCHEMA)
    )
    decode = build_decoder(registry, topic.name)
    consume_as_groups(
        topic,
        decode,
        {args.group: printer},
        commits,
        _open_quarantine(args),
        offsets_table,
    )


def _run_streams(args: Namespace, outputs: list[runner.Output]) -> None:
    trigger = None if args.once else args.trigger
    options = runner.StreamOptions(
        args.checkpoint, trigger, state_partitions=args.state_partitions
    )
    stop_event = threading.Event()
    signals = (signal.SIGINT, signal.SIGTERM)
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set()) for signum in signals
    }
    try:
        runner.run(outputs, options, stop_event)
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)


def _load_csv_files(args: Namespace, ride_sink: Sink) -> None:
    with open_csv_lines(_get_spark(), args.input) as lines:
        if args.whole_files:
            validation_results = load_whole_files(
                lines, ride_sink, _open_quarantine(args), args.label
            )
            if rejected_count := validation_results.filter("NOT accepted").count():
                raise RefusedFilesError(
                    f"refused {rejected_count} file(s); see {args.quarantine}"
                )
        elif not load_csv(lines, ride_sink, _open_quarantine(args), args.label):
            _log.warning(
                "a load labelled %r was done before, so this one was skipped",
                args.label,
            )
    _log.info(
        "%s now holds %d line(s)",
        args.quarantine,
        _open_quarantine(args).read().count(),
    )

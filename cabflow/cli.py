"""Taxi-ride ingestion, stream processing and analytics on Apache Spark."""

import datetime
import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence

from cabflow import commands
from cabflow.functions.times import HALF_HOURS, WATERMARK_SECONDS
from cabflow.plans.catalog import discover_plans
from cabflow.schemas import RIDE_TOPIC, WINDOW_STATS_TOPIC
from cabflow.streaming.ride_app import RAW_RIDES, RESULT_NAMES
from cabflow.streaming.runner import DEFAULT_TRIGGER

_log = logging.getLogger("cabflow")

_DEFAULT = " (default: %(default)s)"


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        args.command(args)
    except commands.RefusedFilesError as error:
        _log.error("%s", error)
        return 1
    return 0


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="cabflow", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Namespace], None], *options: Callable) -> ArgumentParser:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        subparser = subparsers.add_parser(name, help=text, description=text)
        subparser.set_defaults(command=command)
        for add_options in options:
            add_options(subparser)
        return subparser

    add(commands.publish, _csv_files, _topics, _quarantine)
    stream = add(commands.stream, _topics, _streaming, _printing, _aggregates)
    stream.add_argument(
        "--landed", help="follow this table of the land command, not the topic"
    )
    stream.add_argument(
        "--retention",
        help="how long decoded rides wait for a lagging result, such as 6h",
    )
    add(commands.read_rides, _topics, _streaming, _group, _printing, _quarantine)
    results = add(
        commands.read_results, _topics, _streaming, _group, _printing, _quarantine
    )
    results.set_defaults(topic=WINDOW_STATS_TOPIC)
    add(commands.load, _csv_files, _table, _quarantine)
    watch = add(commands.watch, _table, _streaming, _quarantine)
    watch.add_argument(
        "--input", required=True, help="the folder that whole files are moved into"
    )
    add(commands.validate, _topics, _target_topic, _streaming, _quarantine)
    add(commands.upgrade, _topics, _target_topic, _quarantine)
    add(commands.rekey, _topics, _target_topic, _quarantine)
    add(commands.retract, _topics, _target_topic, _streaming, _quarantine)
    add(commands.land, _topics, _table, _streaming)
    backfill = add(commands.backfill, _table)
    backfill.add_argument("--rides", required=True, help="a Parquet table of rides")
    backfill.add_argument(
        "--days",
        nargs="+",
        type=datetime.date.fromisoformat,
        help="local days, as YYYY-MM-DD",
    )
    run = add(commands.run)
    run.add_argument(
        "plan", choices=discover_plans(), metavar="PLAN", help="see the plans command"
    )
    run.add_argument("--data", required=True, help="the folder that holds the tables")
    run.add_argument("--output", help="a new folder for the result")
    add(commands.plans)
    return parser


def _csv_files(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--input", required=True, help="a CSV file, a folder or a pattern"
    )
    parser.add_argument(
        "--whole-files",
        action="store_true",
        help="keep out every file that has a malformed line, and then exit with status 1",
    )
    parser.add_argument(
        "--label", help="names this load, so that a retry writes no folder twice"
    )


def _table(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--output", required=True, help="the folder of the table to write"
    )


def _quarantine(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--quarantine", required=True, help="the folder for rejected input"
    )


def _topics(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("topics and schemas")
    group.add_argument(
        "--topic", default=RIDE_TOPIC, help="the topic's name" + _DEFAULT
    )
    place = group.add_mutually_exclusive_group(required=True)
    place.add_argument("--brokers", help="Kafka bootstrap servers, as HOST:PORT,...")
    place.add_argument(
        "--topic-folder", help="keep topics as Parquet in this folder instead"
    )
    group.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="an option of Spark's Kafka connector; may be repeated",
    )
    group.add_argument(
        "--registry", required=True, help="a schema registry's URL, or a folder"
    )
    group.add_argument(
        "--registry-seed", help="a table of schemas that a new folder starts from"
    )


def _target_topic(parser: ArgumentParser) -> None:
    parser.add_argument("--to-topic", required=True, help="the topic to write")


def _streaming(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("streaming")
    group.add_argument(
        "--checkpoint", required=True, help="this job's checkpoint folder"
    )
    pace = group.add_mutually_exclusive_group()
    pace.add_argument(
        "--trigger", default=DEFAULT_TRIGGER, help="time between batches" + _DEFAULT
    )
    pace.add_argument(
        "--once", action="store_true", help="work off the present input and end"
    )
    group.add_argument(
        "--state-partitions",
        type=int,
        help="fixed at the first start (default: as for shuffles)",
    )


def _group(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--group",
        help="read as this named group: catch up from its commits, which are kept in the"
        " checkpoint folder, then commit and end",
    )


def _printing(parser: ArgumentParser) -> None:
    target = parser.add_mutually_exclusive_group()
    target.add_argument(
        "--print-to",
        help="the folder that the executors print into (default: CHECKPOINT/printed)",
    )
    target.add_argument(
        "--terminal",
        action="store_true",
        help="print here instead, every row through this process",
    )


def _aggregates(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("results")
    group.add_argument(
        "--results",
        nargs="+",
        choices=RESULT_NAMES,
        default=RESULT_NAMES,
        metavar="RESULT",
        help="which of these to compute: %(choices)s (default: all)",
    )
    group.add_argument(
        "--publish",
        nargs="*",
        type=_result_and_topic,
        default=[(WINDOW_STATS_TOPIC, WINDOW_STATS_TOPIC)],
        metavar="RESULT[=TOPIC]",
        help=f"aggregates to publish instead of printing them (default: {WINDOW_STATS_TOPIC})",
    )
    group.add_argument(
        "--window", default=HALF_HOURS.duration, help="window length" + _DEFAULT
    )
    group.add_argument(
        "--slide", help="time between window starts (default: the length)"
    )
    group.add_argument(
        "--mode",
        choices=("complete", "update", "append"),
        default="complete",
        help="emit all rows, changed rows or closed windows" + _DEFAULT,
    )
    group.add_argument(
        "--watermark",
        type=int,
        default=WATERMARK_SECONDS,
        metavar="SECONDS",
        help="how long update and append mode wait for late rides" + _DEFAULT,
    )
    group.add_argument(
        "--watermark-on",
        choices=("dropoff", "pickup"),
        default="dropoff",
        help="with pickup, update mode also closes the windows of pickup counts"
        + _DEFAULT,
    )


def _result_and_topic(text: str) -> tuple[str, str]:
    result, _, topic = text.partition("=")
    if result not in RESULT_NAMES or result == RAW_RIDES:
        raise ArgumentTypeError(f"{result!r} is not one of the aggregates")
    return result, topic or result

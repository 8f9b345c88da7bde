"""Load ride CSV files with line-level or file-level validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.csv_rides import (
    REJECT_COLUMNS,
    RIDE_COLUMNS,
    validate_files,
    parse_ride_lines,
    split_parsed_lines,
)
from cabflow.operators.sizing import join_lookup
from cabflow.sources.filesystem import materialize
from cabflow.sources.sinks import SinkBranch, RoutingSink
from cabflow.sources.stores import Sink


def load_csv(
    lines: DataFrame, ride_sink: Sink, quarantine: Sink, label: str | None = None
) -> bool:
    """Write valid rides and quarantine malformed lines with their source location and raw text.

    Returns whether either sink accepted the write, which is false if ``label`` was already used.
    """
    router = RoutingSink(
        _quarantine_branch(quarantine), SinkBranch(ride_sink, RIDE_COLUMNS)
    )
    return router.write(parse_ride_lines(lines), label)


def load_whole_files(
    lines: DataFrame, ride_sink: Sink, quarantine: Sink, label: str | None = None
) -> DataFrame:
    """Load like ``load_csv``, but reject an entire file if any of its lines is malformed.

    Returns the validation result for each file.
    """
    parsed = parse_ride_lines(lines)
    validation_results = materialize(
        validate_files(lines, split_parsed_lines(parsed).rejected)
    )
    file_status = validation_results.select("file_name", "accepted")
    router = RoutingSink(
        _quarantine_branch(quarantine),
        SinkBranch(ride_sink, RIDE_COLUMNS, F.col("accepted")),
    )
    router.write(
        join_lookup(parsed, file_status, ["file_name"], spread_by=["line_no"]), label
    )
    return validation_results


def _quarantine_branch(quarantine: Sink) -> SinkBranch:
    return SinkBranch(quarantine, REJECT_COLUMNS, F.col("reason").isNotNull())

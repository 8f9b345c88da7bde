"""Build the curated ride table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.quality import VERDICT_KEPT, with_quality_verdict
from cabflow.sources.sinks import SinkBranch, RoutingSink
from cabflow.sources.stores import Sink


def curate(
    rides: DataFrame, valid_sink: Sink, quarantine: Sink, label: str | None = None
) -> None:
    """Route each ride, with its duration and quality verdict, to exactly one of the two sinks."""
    validated = with_quality_verdict(rides)
    is_valid = F.col("verdict") == VERDICT_KEPT
    router = RoutingSink(
        SinkBranch(valid_sink, validated.columns, is_valid),
        SinkBranch(quarantine, validated.columns),
    )
    router.write(validated, label)

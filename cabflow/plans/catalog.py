"""Plan discovery and lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cabflow.plans import (
    csv_ingest,
    predictions,
    publishing,
    ride_history,
    ride_streams,
    ride_topic,
    topic_readers,
)

Plan = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    csv_ingest,
    ride_topic,
    topic_readers,
    publishing,
    ride_streams,
    ride_history,
    predictions,
)


def discover_plans() -> dict[str, Plan]:
    """Return the plan modules' public functions that take ``(spark, data_dir)``, keyed by name."""
    return {
        name: function
        for module in _MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }

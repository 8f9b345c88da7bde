"""Publish route statistics and retract a ride's contribution when its reversal arrives."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.functions.times import HALF_HOURS, fits_in_windows
from cabflow.operators.history import time_pruning_filter
from cabflow.operators.messages import inspect_values
from cabflow.operators.ride_stats import compute_window_stats
from cabflow.schemas import (
    DROPOFF_TIME,
    RIDE_FIELDS,
    RIDE_SCHEMA,
    ROUTE,
    TRIP_KEY,
    WINDOW_METRICS,
)
from cabflow.sources.registry import SchemaRegistry, value_subject
from cabflow.sources.sinks import cached
from cabflow.sources.stores import KeyedTable, Sink
from cabflow.sources.topics import Topic
from cabflow.streaming.route_updates import keyed_window_messages
from cabflow.streaming.runner import Output

# Both keys start with a timestamp to enable time-based data skipping on compacted files.
_RIDE_KEY = (DROPOFF_TIME, *(name for name in RIDE_FIELDS if name != DROPOFF_TIME))
_RESULT_KEY = ("window_start", "result")


def filter_unreversed_rides(rides_df: DataFrame) -> DataFrame:
    """Drop reversals and the rides they cancel, matching on trip key and absolute amount."""
    amount = F.col("total_amount")
    keyed_df = rides_df.withColumn(
        "trip", F.struct(*TRIP_KEY, F.abs(amount).alias("amount"))
    )
    reversal_keys_df = keyed_df.filter(amount < 0).select("trip").distinct()
    charges_df = keyed_df.filter(amount.isNull() | ~(amount < 0))
    return charges_df.join(reversal_keys_df, "trip", "left_anti").drop("trip")


def retract_reversed_rides(
    messages_df: DataFrame,
    source: str,
    target: Topic,
    registry: SchemaRegistry,
    state_path: str,
    quarantine: Sink,
) -> list[Output]:
    """Publish keyed half-hour statistics for the unreversed rides on the ``source`` topic.

    Each batch publishes the changed rows, with a tombstone (null value) for any that have no rides
    left. A reversal can arrive at any time before or after its ride, so the distinct rides and
    published results are persisted in tables under ``state_path``. Each batch recomputes only the
    affected windows and routes, from scratch, so sums never drift and a cancelled ride is fully
    retracted even if its amount was infinite.
    """
    spark = messages_df.sparkSession
    retraction_sink = _RetractionSink(
        source,
        target,
        registry,
        quarantine,
        rides=KeyedTable(spark, f"{state_path}/rides", _RIDE_KEY),
        published=KeyedTable(spark, f"{state_path}/published", _RESULT_KEY),
    )
    return [Output("corrected_window_stats", messages_df, "append", retraction_sink)]


@dataclass(frozen=True)
class _RetractionSink:
    source: str
    target: Topic
    registry: SchemaRegistry
    quarantine: Sink
    rides: KeyedTable
    published: KeyedTable

    def write(self, df: DataFrame, label: str | None = None) -> bool:
        # The published table commits last, so retrying a partial batch yields the same changes.
        if self.published.has(label):
            return False
        layouts = self.registry.layouts(value_subject(self.source))
        with cached(inspect_values(df, layouts, RIDE_SCHEMA)) as inspected_df:
            self.quarantine.write(
                inspected_df.filter("reason IS NOT NULL").drop("record"), label
            )
            valid_df = inspected_df.filter("reason IS NULL").select("record.*")
            result_key = F.struct(HALF_HOURS.over(DROPOFF_TIME).alias("window"), *ROUTE)
            incoming_df = valid_df.filter(fits_in_windows(DROPOFF_TIME)).withColumn(
                "result", result_key
            )
            self.rides.write(incoming_df.distinct(), label)
            with cached(
                self._changes(incoming_df.select("result").distinct())
            ) as changes_df:
                stats_df = changes_df.select("result.*", "figures.*")
                messages_df = keyed_window_messages(
                    stats_df, self.target.name, self.registry
                )
                self.target.write(messages_df, label)
                return self.published.write(changes_df, label)

    def _changes(self, keys_df: DataFrame) -> DataFrame:
        """Return each changed ``result`` key with its new ``figures`` (null if no rides remain)."""
        bounds = ("result.window.start", "result.window.end")
        rides_df = self.rides.read().filter(
            time_pruning_filter(keys_df, *bounds, DROPOFF_TIME)
        )
        stats_df = compute_window_stats(
            filter_unreversed_rides(rides_df.join(keys_df, "result", "left_semi"))
        )
        current_df = stats_df.select(
            F.struct("window", *ROUTE).alias("result"),
            F.struct(*WINDOW_METRICS).alias("figures"),
        )
        joined_df = keys_df.join(current_df, "result", "left")
        previous_metrics = F.lit(None)
        if self.published.newest():
            published_df = self.published.read().filter(
                time_pruning_filter(keys_df, *bounds, "window_start")
            )
            published_df = published_df.select(
                "result", F.col("figures").alias("before")
            )
            joined_df = joined_df.join(published_df, "result", "left")
            previous_metrics = F.col("before")
        changes_df = joined_df.filter(~F.col("figures").eqNullSafe(previous_metrics))
        return changes_df.select(
            F.col(bounds[0]).alias("window_start"), "result", "figures"
        )

"""Fleet-wide utilization and revenue aggregations."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.rides import has_plausible_duration
from cabflow.functions.times import (
    HALF_HOUR_SECONDS,
    MICROS_PER_SECOND,
    floor_div,
    half_hour_start,
    local_day,
)
from cabflow.schemas import DROPOFF_TIME, PICKUP_TIME

_HALF_HOUR_MICROS = HALF_HOUR_SECONDS * MICROS_PER_SECOND
_MINUTE_MICROS = 60 * MICROS_PER_SECOND


def rides_in_progress(rides: DataFrame) -> DataFrame:
    """Compute the active ride count, total ride time and peak concurrency per half-hour window.

    Uses a sweep line over start and end events. Events are summed per timestamp and swept within
    each minute; each window then combines up to thirty rows, so no task has to sort all the events
    of a busy window.
    """
    start = F.unix_micros(PICKUP_TIME)
    end = F.unix_micros(DROPOFF_TIME)
    window_indices = F.sequence(
        floor_div(start, _HALF_HOUR_MICROS), floor_div(end - 1, _HALF_HOUR_MICROS)
    )
    window_start = F.col("half_hour") * _HALF_HOUR_MICROS

    def build_event(event_micros: Column, delta: int) -> Column:
        offset = F.greatest(event_micros - window_start, F.lit(0))
        return F.struct(offset.alias("at"), F.lit(delta).alias("by"))

    net_events = (
        rides.filter(has_plausible_duration())
        .select(PICKUP_TIME, DROPOFF_TIME, F.explode(window_indices).alias("half_hour"))
        .select(
            "half_hour", F.inline(F.array(build_event(start, 1), build_event(end, -1)))
        )
        .filter(F.col("at") < _HALF_HOUR_MICROS)
        .groupBy("half_hour", "at")
        .agg(
            F.sum("by").alias("net"), F.count_if(F.col("by") > 0).alias("active_rides")
        )
        .withColumns(
            {
                "minute": floor_div(F.col("at"), _MINUTE_MICROS),
                "peak_rides": F.col("net"),
                # A change in the ride count applies for the rest of the window.
                "busy_micros": F.col("net").cast("double")
                * (_HALF_HOUR_MICROS - F.col("at")),
            }
        )
    )
    return _merge_spans(
        _merge_spans(net_events, "half_hour", "minute"), "half_hour"
    ).select(
        half_hour_start(F.col("half_hour")).alias("window_start"),
        "active_rides",
        (F.col("busy_micros") / MICROS_PER_SECOND).alias("busy_seconds"),
        "peak_rides",
    )


def _merge_spans(spans: DataFrame, *keys: str) -> DataFrame:
    """Merge adjacent time spans per key. A span's peak is relative to the ride count at its start."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("level", F.zeroifnull(F.sum("net").over(preceding_window)))
        .groupBy(*keys)
        .agg(
            F.min("at").alias("at"),
            F.max(F.col("level") + F.col("peak_rides")).alias("peak_rides"),
            *(
                F.sum(name).alias(name)
                for name in ("net", "active_rides", "busy_micros")
            ),
        )
    )


def revenue_rollup(rides: DataFrame) -> DataFrame:
    """Aggregate revenue by dropoff day, vendor and payment type, with subtotals and a grand total.

    ``depth`` is the number of grouping keys that apply to a row, which distinguishes a subtotal from
    a null key. Subtotals are computed from the finest-grained totals, so each ride is aggregated
    only once.
    """
    keys = ("local_day", "vendor_id", "payment_type")
    amounts = {
        f"{name}_sum": f"{name}_amount" for name in ("fare", "tip", "tolls", "total")
    }
    base_totals = (
        rides.withColumn("local_day", local_day(DROPOFF_TIME))
        .groupBy(*keys)
        .agg(
            F.count("*").alias("trip_count"),
            *(F.sum(amount).alias(name) for name, amount in amounts.items()),
        )
    )
    sums = [F.sum(name).alias(name) for name in ("trip_count", *amounts)]
    depth = (len(keys) - F.bit_count(F.grouping_id())).alias("depth")
    subtotals = base_totals.groupingSets([keys, keys[:2], keys[:1]], *keys).agg(
        depth, *sums
    )
    # Unlike a rollup, a global aggregation returns a grand total row even for empty input.
    grand_total = base_totals.agg(F.lit(0).alias("depth"), *sums).fillna(
        0, ["trip_count"]
    )
    report = subtotals.unionByName(grand_total, allowMissingColumns=True)
    return report.select("depth", *keys, "trip_count", *amounts)

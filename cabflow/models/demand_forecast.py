"""Day-ahead forecast of pickups per zone and half hour."""

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.times import (
    HALF_HOURS_PER_DAY,
    half_hour_index,
    half_hour_start,
    is_weekend,
    local_day,
    local_half_hour,
    local_midnight,
    truncating_div,
)
from cabflow.operators.history import get_arrival_date_range
from cabflow.schemas import PICKUP_TIME, PICKUP_ZONE
from cabflow.sources.filesystem import materialize

# Weight of the citywide prior, as a pseudocount of pickups per zone and hour.
_PRIOR_PICKUPS = 2

_FORECAST_SCHEMA = (
    "location_id long, window_start timestamp_ltz, actual_count long, last_week_count long,"
    " forecast_count double"
)


def forecast_demand(
    rides: DataFrame, zones: DataFrame, day: datetime.date | None = None
) -> DataFrame:
    """Forecast pickups for a local day from all rides received before it.

    ``day`` defaults to the latest arrival date. Each zone's prior is its share of the citywide
    demand profile for the same day type (weekday or weekend). The estimate moves toward the zone's
    own hourly history as its pickup count grows. ``actual_count`` and ``last_week_count`` are
    included for evaluation. Returns an empty DataFrame if there are no rides.
    """
    _, last_day = get_arrival_date_range(rides)
    if last_day is None:
        return rides.sparkSession.createDataFrame([], _FORECAST_SCHEMA)
    day = day or last_day
    target_day = F.lit(day)
    cutoff = local_midnight(F.lit(day))
    is_before_cutoff = (F.col("received_at") < cutoff) & (F.col(PICKUP_TIME) < cutoff)
    counts = materialize(
        rides.filter(F.col(PICKUP_TIME) < local_midnight(F.date_add(target_day, 1)))
        .groupBy(
            F.col(PICKUP_ZONE).cast("long").alias("location_id"),
            local_half_hour(PICKUP_TIME).alias("slot"),
            local_day(PICKUP_TIME).alias("day"),
        )
        .agg(F.count("*").alias("pickups"), F.count_if(is_before_cutoff).alias("known"))
    )
    is_same_day_type = is_weekend("day") == is_weekend(target_day)
    history_days, same_type_days = _effective_days(
        counts, F.lit(True), is_same_day_type
    )
    if not same_type_days:
        is_same_day_type = F.lit(True)
        same_type_days = history_days

    def sum_if(name: str, condition: Column) -> Column:
        return F.sum(F.when(condition, F.col(name)))

    slot_totals = (
        counts.withColumn("usual", _cap_outliers(round(history_days)))
        .groupBy("location_id", "slot")
        .agg(
            sum_if("pickups", F.col("day") == target_day).alias("actual_count"),
            sum_if("pickups", F.col("day") == F.date_sub(target_day, 7)).alias(
                "last_week_count"
            ),
            F.sum("usual").alias("past"),
            sum_if("usual", is_same_day_type).alias("alike"),
        )
    )
    slots = F.explode(F.sequence(F.lit(0), F.lit(HALF_HOURS_PER_DAY - 1))).alias("slot")
    zone_slots = zones.select("location_id", slots)
    grid = zone_slots.join(slot_totals, ["location_id", "slot"], "left").fillna(0)
    return _with_expected_total(grid).select(
        "location_id",
        half_hour_start(
            half_hour_index(local_midnight(F.lit(day))) + F.col("slot")
        ).alias("window_start"),
        "actual_count",
        "last_week_count",
        (F.col("expected") / max(same_type_days, 1)).alias("forecast_count"),
    )


def _effective_days(counts: DataFrame, *day_filters: Column) -> list[float]:
    """Return the effective number of days of history matching each filter.

    This is the total of known pickups divided by the pickup-weighted mean daily volume, so gaps
    in the history contribute nothing and spurious dates from faulty clocks contribute very little.
    A filter matching less than a tenth of a typical day's pickups yields 0.
    """
    daily = counts.groupBy("day").agg(F.sum("known").cast("double").alias("size"))

    def weighted_mean(volume: Column) -> Column:
        return F.try_divide(F.sum(volume * volume), F.sum(volume))

    def estimate_days(volume: Column) -> Column:
        has_enough_data = F.sum(volume) >= weighted_mean(F.col("size")) / 10
        return F.when(has_enough_data, F.sum(volume) / weighted_mean(volume)).otherwise(
            0.0
        )

    return list(
        daily.agg(
            *(estimate_days(F.when(f, F.col("size"))) for f in day_filters)
        ).first()
    )


def _cap_outliers(num_days: int) -> Column:
    """Cap each count well above the other days' mean so one-off events don't skew the forecast."""
    other_days_total = F.sum("known").over(
        Window.partitionBy("location_id", "slot")
    ) - F.col("known")
    mean = F.try_divide(other_days_total, F.lit(max(num_days - 1, 0)))
    return F.least("known", 1.5 * mean + 3 * F.sqrt(mean) + 2)


def _with_expected_total(grid: DataFrame) -> DataFrame:
    """Add ``expected``: smoothed total pickups per zone and slot over days of the same type."""
    slot_window = Window.partitionBy("slot")
    zone_window = Window.partitionBy("location_id")
    zone_hour_window = Window.partitionBy(
        "location_id", truncating_div(F.col("slot"), 2)
    )
    zone_share = F.try_divide(
        F.sum("past").over(zone_window), F.sum("city_past").over(zone_window)
    )
    hourly_adjustment = (F.sum("alike").over(zone_hour_window) + _PRIOR_PICKUPS) / (
        F.sum("by_share").over(zone_hour_window) + _PRIOR_PICKUPS
    )
    return (
        grid.withColumns(
            {f"city_{c}": F.sum(c).over(slot_window) for c in ("past", "alike")}
        )
        .withColumn("by_share", F.zeroifnull(zone_share) * F.col("city_alike"))
        .withColumn("expected", F.col("by_share") * hourly_adjustment)
    )

"""Data quality reporting, validation and fare outlier detection for ingested rides."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.rides import (
    duration_seconds,
    has_plausible_duration,
    has_route,
    is_finite,
    null_field_count,
    total_discrepancy,
)
from cabflow.functions.times import local_day
from cabflow.operators.sizing import join_lookup
from cabflow.operators.skew import PLACEHOLDER_COL, KeySalter, drop_placeholder_rows
from cabflow.operators.zones import with_route_zones
from cabflow.schemas import (
    CHARGE_FIELDS,
    DROPOFF_TIME,
    DROPOFF_ZONE,
    PICKUP_ZONE,
    RIDE_FIELDS,
    ROUTE,
    TRIP_KEY,
)
from cabflow.sources.filesystem import materialize

VERDICT_KEPT = "kept"
HALF_A_CENT = 0.005


def build_quality_report(rides: DataFrame, zones: DataFrame) -> DataFrame:
    """Count rides and quality violations per arrival day and vendor. Checks are counted independently."""

    def is_unknown_zone(zone_col: str, listed_col: str) -> Column:
        return F.col(zone_col).isNotNull() & F.col(listed_col).isNull()

    amounts_finite = reduce(and_, map(is_finite, (*CHARGE_FIELDS, "total_amount")))
    violations = {
        "undecoded": null_field_count() == len(RIDE_FIELDS),
        "incomplete": null_field_count().between(1, len(RIDE_FIELDS) - 1),
        "bad_duration": ~has_plausible_duration(),
        "future_dropoff": F.col(DROPOFF_TIME) > F.col("received_at"),
        "unlisted_zone": is_unknown_zone(PICKUP_ZONE, "pu_listed")
        | is_unknown_zone(DROPOFF_ZONE, "do_listed"),
        "bad_flag": ~F.col("store_and_fwd_flag").isin("Y", "N"),
        "negative_total": F.col("total_amount") < 0,
        "total_mismatch": amounts_finite & (F.abs(total_discrepancy()) > HALF_A_CENT),
    }
    return (
        with_route_zones(rides, zones.withColumn("listed", F.lit(True)), ["listed"])
        .groupBy(local_day("received_at").alias("received_day"), "vendor_id")
        .agg(
            F.count("*").alias("ride_count"),
            *(
                F.count_if(condition).alias(name)
                for name, condition in violations.items()
            ),
        )
    )


def with_quality_verdict(rides: DataFrame) -> DataFrame:
    """Add ``trip_duration_in_sec`` and a ``verdict``, set by the first matching rule.

    - ``incomplete``: the vendor, a timestamp, a zone or a finite total is missing.
    - ``copy``: the ride duplicates one received earlier.
    - ``reversal``: the total is negative.
    - ``reversed``: a reversal cancels the ride.
    - ``impossible``: the duration is implausible, or the ride was received before its dropoff.
    - ``kept``: none of the above.

    A charge, its reversals and their duplicates are compared in one window, so rides are shuffled once.
    """
    not_null_checks = (F.col(name).isNotNull() for name in (*TRIP_KEY, "total_amount"))
    is_complete = reduce(and_, not_null_checks) & is_finite("total_amount")
    other_cols = [
        name for name in RIDE_FIELDS if name not in (*TRIP_KEY, "total_amount")
    ]
    value_cols = ["total_amount", *other_cols]
    arrival_cols = ["received_at", "record_id"]

    with_abs_total = rides.withColumn("_size", F.abs("total_amount"))
    salter = KeySalter(with_abs_total, [*TRIP_KEY, "_size"], identity=["record_id"])
    originals = (
        salter.crowded.groupBy(*RIDE_FIELDS, "_size")
        .agg(F.min(F.struct(*arrival_cols)).alias("first"))
        .select(*RIDE_FIELDS, "_size", "first.*")
    )
    # Reversals sort first, and an original sorts just before its placeholder row and its duplicates.
    ordered_window = salter.window.orderBy(*value_cols, *arrival_cols, PLACEHOLDER_COL)
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    verdict = (
        F.when(~is_complete, "incomplete")
        .when(
            F.lag(F.struct(*value_cols)).over(ordered_window) == F.struct(*value_cols),
            "copy",
        )
        .when(F.col("total_amount") < 0, "reversal")
        .when(F.first("total_amount").over(running_window) < 0, "reversed")
        .when(
            ~has_plausible_duration() | (F.col(DROPOFF_TIME) > F.col("received_at")),
            "impossible",
        )
        .otherwise(VERDICT_KEPT)
    )
    return drop_placeholder_rows(
        salter.fill(originals).withColumn("verdict", verdict)
    ).select(
        *rides.columns, duration_seconds().alias("trip_duration_in_sec"), "verdict"
    )


def fare_outliers(
    rides: DataFrame, min_rides: int = 20, tolerance: float = 5.0, min_mad: float = 1.0
) -> DataFrame:
    """Return charges more than ``tolerance`` median absolute deviations (MAD) from their route's median.

    Both medians are exact. They are computed from counts per route and amount, so a high-volume
    route only sorts its distinct amounts rather than all its rides.
    """
    charges = rides.filter(
        has_route() & is_finite("total_amount") & (F.col("total_amount") > 0)
    )
    charges = charges.select("record_id", *ROUTE, "total_amount")
    deviation = F.abs(F.col("total_amount").cast("double") - F.col("route_median"))
    route_window = Window.partitionBy(*ROUTE)

    def mask_below_median(value: Column) -> Column:
        return F.when(
            2 * F.sum("rides").over(route_window.orderBy(value))
            >= F.col("route_rides"),
            value,
        )

    route_stats = (
        charges.groupBy(*ROUTE, "total_amount")
        .agg(F.count("*").alias("rides"))
        .withColumn("route_rides", F.sum("rides").over(route_window))
        .filter(F.col("route_rides") >= min_rides)
        .withColumn(
            "upper_half", mask_below_median(F.col("total_amount").cast("double"))
        )
        .withColumn("route_median", F.min("upper_half").over(route_window))
        .withColumn("upper_half", mask_below_median(deviation))
        .groupBy(*ROUTE, "route_median")
        .agg(F.min("upper_half").alias("route_mad"))
    )
    enriched = join_lookup(charges, materialize(route_stats), ROUTE)
    return enriched.filter(
        deviation > tolerance * F.greatest("route_mad", F.lit(min_mad))
    ).select(*charges.columns, "route_median", "route_mad")

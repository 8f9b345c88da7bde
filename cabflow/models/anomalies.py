"""Anomaly scoring to detect meter faults and fraud.

Each check computes one ride metric and compares it with a baseline from rides in the same context.
Baselines use medians and tail quantiles, which are robust to the anomalies themselves.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.rides import (
    duration_seconds,
    null_field_count,
    total_discrepancy,
)
from cabflow.functions.times import is_weekend, local_day, local_hour, seconds_between
from cabflow.operators.sizing import join_lookup
from cabflow.schemas import DROPOFF_TIME, PICKUP_TIME, ROUTE

# A ride is anomalous if the absolute robust z-score of any measure reaches this threshold.
ANOMALY_THRESHOLD = 6.0

_MIN_CONTEXT_RIDES = 20
_GLOBAL_CONTEXT = 0
_BINS_PER_UNIT = 50
_MEASURE_LIMIT = 100.0

# The distance between the 10th and the 90th percentile of a standard normal distribution.
_NORMAL_DECILE_RANGE = 2.563


class _AnomalyCheck(NamedTuple):
    measure: Column
    context: tuple[Column | str, ...]
    least_spread: float


def _build_checks() -> dict[str, _AnomalyCheck]:
    # asinh behaves like a logarithm for large values but is also defined for zero and negatives.
    miles = F.asinh("trip_distance")
    fare = F.asinh("fare_amount")
    distance_bucket = F.floor(F.least(miles, F.lit(_MEASURE_LIMIT)) * 2)
    traffic_context = (local_hour(PICKUP_TIME), is_weekend(local_day(PICKUP_TIME)))
    arrival_delay_minutes = seconds_between(DROPOFF_TIME, "received_at") / 60
    tip_ratio = F.col("tip_amount") / F.greatest(F.abs("fare_amount"), F.lit(1.0))
    return {
        "pace": _AnomalyCheck(
            F.asinh(duration_seconds() / 240) - miles, traffic_context, 0.1
        ),
        "distance": _AnomalyCheck(miles, ROUTE, 0.15),
        "fare": _AnomalyCheck(fare - miles, ("rate_code_id", distance_bucket), 0.1),
        "tip": _AnomalyCheck(F.asinh(tip_ratio), ("payment_type",), 0.1),
        "total": _AnomalyCheck(F.asinh(total_discrepancy()), (), 0.05),
        "clock": _AnomalyCheck(F.asinh(arrival_delay_minutes), ("vendor_id",), 1.5),
        "missing": _AnomalyCheck(null_field_count(), (), 1.0),
    }


def _with_measures(rides: DataFrame, checks: dict[str, _AnomalyCheck]) -> DataFrame:
    measures = {f"{name}_measure": check.measure for name, check in checks.items()}
    contexts = {
        f"{name}_context": F.xxhash64(F.lit(name), *check.context)
        for name, check in checks.items()
    }

    def clamp(name: str) -> Column:
        # NaN sorts above every number, so it is clamped to the upper limit like infinity.
        clamped = F.greatest(
            F.least(name, F.lit(_MEASURE_LIMIT)), F.lit(-_MEASURE_LIMIT)
        )
        return F.when(F.col(name).isNotNull(), clamped).alias(name)

    measured = rides.withColumns(measures | contexts)
    return measured.select("record_id", *map(clamp, measures), *contexts)


def fit_baselines(rides: DataFrame) -> DataFrame:
    """Compute the ``centre`` and ``spread`` of each ``check``, per ``context`` and globally.

    Quantiles come from fine-grained histograms, so each context sorts bins instead of rides.
    """
    checks = _build_checks()
    binned_measures = F.array(
        *(
            F.struct(
                F.lit(name).alias("check"),
                F.col(f"{name}_context").alias("context"),
                (
                    F.rint(F.col(f"{name}_measure") * _BINS_PER_UNIT) / _BINS_PER_UNIT
                ).alias("bin"),
            )
            for name in checks
        )
    )
    window = Window.partitionBy("check", "context")

    def quantile(probability: float) -> Column:
        return F.min(F.when(F.col("share_up_to_here") >= probability, F.col("bin")))

    return (
        _with_measures(rides, checks)
        .select(F.inline(binned_measures))
        .dropna()
        .groupBy("check", "context", "bin")
        .agg(F.count("*").alias("rides"))
        .withColumn("context", F.explode(F.array("context", F.lit(_GLOBAL_CONTEXT))))
        .groupBy("check", "context", "bin")
        .agg(F.sum("rides").alias("rides"))
        .withColumn(
            "share_up_to_here",
            F.sum("rides").over(window.orderBy("bin")) / F.sum("rides").over(window),
        )
        .groupBy("check", "context")
        .agg(
            F.sum("rides").alias("rides"),
            quantile(0.5).alias("centre"),
            ((quantile(0.9) - quantile(0.1)) / _NORMAL_DECILE_RANGE).alias("spread"),
        )
        .filter(
            (F.col("rides") >= _MIN_CONTEXT_RIDES)
            | (F.col("context") == _GLOBAL_CONTEXT)
        )
    )


def score_rides(rides: DataFrame, baselines: DataFrame) -> DataFrame:
    """Compute each ride's absolute robust z-score per check, with the maximum as ``anomaly_score``.

    ``main_cause`` names the highest-scoring check. Rare contexts fall back to the global baseline,
    and checks with missing inputs have a null score. ``baselines`` should be materialized.
    """
    checks = _build_checks()
    global_rows = baselines.filter(F.col("context") == _GLOBAL_CONTEXT).collect()
    global_stats = {row.check: (row.centre, row.spread) for row in global_rows}
    scored, scores = _with_measures(rides, checks), {}
    for name, check in checks.items():
        baseline = F.struct("centre", "spread").alias(name)
        lookup = baselines.select(F.col("context").alias(f"{name}_context"), baseline)
        scored = join_lookup(scored, lookup, [f"{name}_context"], "left", ["record_id"])
        centre, spread = (
            F.coalesce(F.col(name)[field], F.lit(fallback))
            for field, fallback in zip(
                ("centre", "spread"), global_stats.get(name, (None, None))
            )
        )
        deviation = F.abs(F.col(f"{name}_measure") - centre)
        scores[f"{name}_score"] = deviation / F.greatest(
            spread, F.lit(check.least_spread)
        )
    max_score = F.greatest(*scores)
    return scored.withColumns(scores).select(
        "record_id",
        max_score.alias("anomaly_score"),
        (max_score >= ANOMALY_THRESHOLD).alias("is_anomaly"),
        F.coalesce(
            *(F.when(F.col(f"{name}_score") == max_score, name) for name in checks)
        ).alias("main_cause"),
        *scores,
    )

"""Row-level ride metrics and predicates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cabflow.functions.times import seconds_between
from cabflow.schemas import (
    CHARGE_FIELDS,
    DROPOFF_TIME,
    DROPOFF_ZONE,
    PICKUP_TIME,
    PICKUP_ZONE,
    RIDE_FIELDS,
)

# Longer rides come from meters that were left running.
MAX_PLAUSIBLE_SECONDS = 3 * 3600


def duration_seconds() -> Column:
    """Return dropoff time minus pickup time in whole seconds. Negative durations are preserved."""
    return seconds_between(PICKUP_TIME, DROPOFF_TIME)


def has_plausible_duration() -> Column:
    """Check whether the ride took between one second and three hours."""
    return duration_seconds().between(1, MAX_PLAUSIBLE_SECONDS)


def has_route() -> Column:
    """Check whether the pickup and dropoff zones are both non-null."""
    return F.col(PICKUP_ZONE).isNotNull() & F.col(DROPOFF_ZONE).isNotNull()


def precedes_arrival(time_col: str) -> Column:
    """Check whether a meter timestamp is non-null and no later than ``received_at``.

    A null timestamp yields false rather than null.
    """
    return F.col(time_col).isNotNull() & (F.col(time_col) <= F.col("received_at"))


def null_field_count() -> Column:
    """Count the null ride fields in a row."""
    return F.expr(" + ".join(f"int({name} IS NULL)" for name in RIDE_FIELDS))


def is_undecoded() -> Column:
    """Check whether every ride field is null, which indicates a decoding failure."""
    return null_field_count() == len(RIDE_FIELDS)


def is_finite(number: Column | str) -> Column:
    """Check whether a number is neither NaN nor infinite."""
    return F.abs(number) < float("inf")


def is_positive(col_name: str) -> Column:
    """Check whether a value is positive. Excludes NaN, which Spark orders above all numbers."""
    return (F.col(col_name) > 0) & ~F.isnan(col_name)


def total_discrepancy() -> Column:
    """Return ``total_amount`` minus the sum of the individual charges.

    If any amount is very large, terms are summed in descending order of magnitude, so that large
    amounts cancel first and small ones aren't lost to floating-point rounding.
    """
    terms = ("+double(total_amount)", *(f"-double({name})" for name in CHARGE_FIELDS))
    max_magnitude = f"greatest({', '.join(f'abs({term})' for term in terms)})"
    sorted_terms = f"sort_array(array({', '.join(f'(abs({term}), {term})' for term in terms)}), false)"
    stable_sum = f"aggregate({sorted_terms}.col2, 0d, (total, term) -> total + term)"
    return F.expr(f"if({max_magnitude} < 1e6, {' '.join(terms)}, {stable_sum})")

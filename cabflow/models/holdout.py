"""Time-based train/test split of the ride history, so that models are evaluated without leakage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.times import local_midnight
from cabflow.operators.history import get_arrival_date_range


def in_holdout(rides: DataFrame, days: int = 3) -> Column:
    """Return a predicate matching rides received in the last ``days`` local days of ``rides``.

    The cutoff is computed eagerly, so the predicate is pushed down to file scans and can also be
    applied to a stream.
    """
    _, last_day = get_arrival_date_range(rides)
    first_day = F.date_sub(F.lit(last_day).cast("date"), days - 1)
    return F.col("received_at") >= local_midnight(first_day)

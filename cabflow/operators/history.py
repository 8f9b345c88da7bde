"""Time range lookups and pruning filters for the ingested ride history."""

import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.times import local_day

_SCAN_RANGES = 32


def first_arrival(rides: DataFrame) -> Column:
    """Return the earliest ``received_at`` as a scalar subquery."""
    return rides.select(F.min("received_at")).scalar()


def last_arrival(rides: DataFrame) -> Column:
    """Return the latest ``received_at`` as a scalar subquery."""
    return rides.select(F.max("received_at")).scalar()


def get_arrival_date_range(
    rides: DataFrame,
) -> tuple[datetime.date | None, datetime.date | None]:
    """Eagerly compute the first and last local arrival dates. Both are ``None`` for empty input."""
    first, last = rides.select(
        *(local_day(agg_fn("received_at")) for agg_fn in (F.min, F.max))
    ).first()
    return first, last


def collect_local_days(df: DataFrame, time_col: str) -> list[datetime.date]:
    """Collect the sorted, distinct local dates in ``time_col``. One row per day is safe to collect."""
    days = df.select(local_day(time_col).alias("day")).dropna().distinct()
    return sorted(row.day for row in days.collect())


def time_pruning_filter(
    df: DataFrame, start_col: str, end_col: str, filter_col: str
) -> Column:
    """Build a predicate on ``filter_col`` that lets a scan skip files outside the time ranges of ``df``.

    It covers at least each row's interval from ``start_col`` to ``end_col``. Each day gets its own
    range, so a few outlier timestamps don't widen the predicate to everything between them. Only
    the closest ranges are merged, to limit the predicate to ``_SCAN_RANGES`` terms.
    """
    bounds = F.min(F.unix_micros(start_col)), F.max(F.unix_micros(end_col))
    by_day = (
        df.filter(F.col(start_col).isNotNull())
        .groupBy(local_day(start_col))
        .agg(*bounds)
    )
    day_ranges = sorted(row[1:] for row in by_day.collect())
    gap_indices = sorted(
        range(1, len(day_ranges)), key=lambda i: day_ranges[i - 1][1] - day_ranges[i][0]
    )
    splits = (
        [0, *sorted(gap_indices[: _SCAN_RANGES - 1]), len(day_ranges)]
        if day_ranges
        else []
    )
    ranges = (
        (day_ranges[a][0], max(end for _, end in day_ranges[a:b]))
        for a, b in pairwise(splits)
    )
    predicates = (
        f"{filter_col} BETWEEN timestamp_micros({a}) AND timestamp_micros({b})"
        for a, b in ranges
    )
    return F.expr(" OR ".join(predicates) or "false")

"""Lookup joins that broadcast only when file size statistics show the table is small enough."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.operators.skew import KeySalter

# Maximum on-disk size of a broadcast table.
BROADCAST_LIMIT_BYTES = 16 << 20


def stored_bytes(rows: DataFrame) -> int:
    """Return Spark's file-based size estimate for ``rows``, which is very large if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of ``rows`` is within the broadcast limit."""
    return stored_bytes(rows) <= BROADCAST_LIMIT_BYTES


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join to a stored lookup table with few rows per key (inner, left, semi or anti).

    Uses a broadcast join if the lookup is small enough. Otherwise, hot keys in ``rows`` are salted
    in proportion to their row counts by hashing ``spread_by`` (all columns by default). Only lookup
    rows for salted keys are replicated, so the lookup can grow with the data.
    """
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), list(join_keys), how)
    # The input partition ID distinguishes exact duplicates and is stable across task retries.
    salt_cols = [*(spread_by or rows.columns), F.spark_partition_id()]
    return KeySalter(rows, join_keys, salt_cols).join(lookup, how)

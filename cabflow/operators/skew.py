"""Key salting for window functions and joins on skewed data."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.times import MICROS_PER_SECOND, floor_div

PLACEHOLDER_COL = "_stand_in"

# Target salted groups per task. Using several keeps a hash collision from overloading a task.
LANES_PER_TASK = 4

# A key with fewer rows than this is not worth salting.
LEAST_LANE_ROWS = 20_000

# Streams can't be counted up front, so every key gets a fixed number of salt values.
STREAM_SALT_COUNT = 16

_SALT_COL = "_lane"
_BUCKETS_PER_TASK = 32
_MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND


class KeySalter:
    """Selective salting of hot keys for window functions and joins.

    A first pass counts ``rows`` per hash bucket of ``keys``. The bucket count depends on the number
    of shuffle partitions rather than the data, so this pass shuffles very little. Oversized buckets
    get enough salt values to meet the target group size, and rows are assigned a salt by hashing
    the ``identity`` columns. All other keys get a single salt value.

    ``window`` is partitioned by salt and key. Values needed across salts must be aggregated from
    ``crowded`` (the hot-key rows) into a few placeholder rows, which ``fill`` replicates to every
    salt of their key.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], identity: Sequence[Column | str]
    ):
        self._keys = keys
        self._key_hash = F.xxhash64(*keys)
        salt_count = (
            F.lit(STREAM_SALT_COUNT)
            if rows.isStreaming
            else _compute_salt_count(rows, self._key_hash)
        )
        self._lanes = F.lit(1) if salt_count is None else salt_count
        self._dealt = rows.withColumn(_SALT_COL, F.pmod(F.hash(*identity), self._lanes))
        self.crowded = rows.filter(self._lanes > 1)
        self.window = Window.partitionBy(_SALT_COL, *keys)

    def fill(self, *placeholder_dfs: DataFrame) -> DataFrame:
        """Union the salted rows with replicated placeholders, flagged by ``PLACEHOLDER_COL``."""
        combined = self._dealt.withColumn(PLACEHOLDER_COL, F.lit(False))
        for df in placeholder_dfs:
            replicated = self.copied(df).withColumn(PLACEHOLDER_COL, F.lit(True))
            combined = combined.unionByName(replicated, allowMissingColumns=True)
        # Mix in the key hash so the salt column alone resolves nearly every sort comparison.
        return combined.withColumn(_SALT_COL, F.xxhash64(self._key_hash, _SALT_COL))

    def copied(self, df: DataFrame) -> DataFrame:
        """Replicate each row of ``df`` once per salt value of its key."""
        return df.withColumn(
            _SALT_COL, F.explode(F.sequence(F.lit(0), self._lanes - 1))
        )

    def join(self, other: DataFrame, how: str) -> DataFrame:
        """Join the salted rows to ``other`` on key and salt (inner, left, semi or anti)."""
        for key in self._keys:
            # Equal numbers of different widths hash differently and would get the wrong salt count.
            key_type = self._dealt.schema[key].dataType
            if other.schema[key].dataType.simpleString() != key_type.simpleString():
                other = other.withColumn(key, F.col(key).try_cast(key_type))
        return self._dealt.join(self.copied(other), [*self._keys, _SALT_COL], how).drop(
            _SALT_COL
        )


def has_skewed_key(rows: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether ``KeySalter`` would salt any key. Reads only the keys' source columns."""
    return _compute_salt_count(rows, F.xxhash64(*keys)) is not None


def _compute_salt_count(rows: DataFrame, key_hash: Column) -> Column | None:
    """Return an expression for each key's salt count, or None if no key needs salting."""
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(key_hash, F.lit(_BUCKETS_PER_TASK * num_partitions))
    sizes = dict(rows.groupBy(bucket).count().collect())
    max_rows = max(
        sum(sizes.values()) / (LANES_PER_TASK * num_partitions), LEAST_LANE_ROWS
    )
    entries = [
        f"{i}L, {math.ceil(size / max_rows)}"
        for i, size in sizes.items()
        if size > max_rows
    ]
    return (
        F.coalesce(F.expr(f"map({', '.join(entries)})")[bucket], F.lit(1))
        if entries
        else None
    )


def drop_placeholder_rows(df: DataFrame) -> DataFrame:
    """Drop placeholder rows and the salting helper columns."""
    return df.filter(~F.col(PLACEHOLDER_COL)).drop(_SALT_COL, PLACEHOLDER_COL)


def with_preceding_max(
    rows: DataFrame,
    keys: Sequence[str],
    identity: Sequence[str],
    time: str,
    value: str,
    name: str,
) -> DataFrame:
    """Add column ``name`` with the maximum ``value`` over strictly earlier rows of the same key.

    Rows are partitioned by minute and the maximum of earlier minutes is carried forward, so no task
    sorts a key's full history. Minutes with a burst of rows are also salted.
    """
    minute_keys = [*keys, "_minute"]
    rows = rows.withColumn(
        "_minute", floor_div(F.unix_micros(time), _MICROS_PER_MINUTE)
    )
    max_value = F.max(value).alias(value)
    preceding_frame = (Window.unboundedPreceding, -1)
    minute_window = (
        Window.partitionBy(*keys).orderBy("_minute").rowsBetween(*preceding_frame)
    )
    prev_minute_end = F.timestamp_micros(F.col("_minute") * _MICROS_PER_MINUTE - 1)
    prior_maxima = (
        rows.groupBy(minute_keys)
        .agg(max_value)
        .select(
            *minute_keys,
            prev_minute_end.alias(time),
            F.max(value).over(minute_window).alias(value),
        )
    )
    salter = KeySalter(rows, minute_keys, identity)
    salted = salter.fill(
        prior_maxima, salter.crowded.groupBy(*minute_keys, time).agg(max_value)
    )
    window = salter.window.orderBy(F.unix_micros(time)).rangeBetween(*preceding_frame)
    return drop_placeholder_rows(
        salted.withColumn(name, F.max(value).over(window))
    ).drop("_minute")

"""A skew-aware join for tables dominated by hot keys, such as large groups of duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.ordering import get_shuffle_partitions
from cabflow.operators.sizing import fits_broadcast
from cabflow.sources.filesystem import materialize

# Fraction of rows sampled to detect hot keys. It affects the join strategy, never the result.
_MIN_KEY_FREQUENCY = 1 / 256

# With this limit, any remaining key accounts for at most about a quarter of one task's rows.
_HOT_KEYS_PER_TASK = 4


def find_hot_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the most frequent keys in a sample, up to a few per shuffle partition.

    The result is materialized so that all consumers see the same keys.
    """
    key_counts = (
        df.select(key)
        .sample(_MIN_KEY_FREQUENCY, seed=0)
        .groupBy(key)
        .count()
        .filter("count > 1")
    )
    top_keys = key_counts.orderBy(F.desc("count")).limit(
        _HOT_KEYS_PER_TASK * get_shuffle_partitions(df)
    )
    return materialize(top_keys.select(key))


def join_skewed(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Inner or left join to a materialized table with one row per key. Keys must be non-null.

    The lookup table is broadcast if its files are small enough. Otherwise, a bounded number of hot
    keys use a broadcast join, and only the remaining rows are shuffled. In that case ``df`` is
    scanned three times, so it should be narrow and materialized.
    """
    if fits_broadcast(lookup):
        return df.join(F.broadcast(lookup), key, how)
    hot_keys = F.broadcast(find_hot_keys(df, key))
    hot_lookup = F.broadcast(materialize(lookup.join(hot_keys, key, "left_semi")))
    hot_joined = df.join(hot_keys, key, "left_semi").join(hot_lookup, key, how)
    return hot_joined.union(df.join(hot_keys, key, "left_anti").join(lookup, key, how))

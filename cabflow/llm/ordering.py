"""Global ranks and running totals without a single-partition sort."""

import json
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.documents import one_based_indexes, let
from cabflow.sources.filesystem import materialize

_SAMPLES_PER_PARTITION = 16

# Ranges are hash-partitioned across tasks, which is balanced only if each task gets several.
_RANGES_PER_TASK = 8


def get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def get_range_count(df: DataFrame) -> int:
    """Return the number of key ranges to use for a range-partitioned sort."""
    return _RANGES_PER_TASK * get_shuffle_partitions(df)


def long_array(values: Sequence[int]) -> Column:
    """Build an array literal that is a single query plan node regardless of its length."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<long>")


def sample_range_bounds(
    df: DataFrame, keys: Sequence[Column], num_ranges: int, row_hash: Column
) -> list[Column]:
    """Return, per key, an array literal of key values that split the rows into near-equal ranges.

    Each bound is wrapped in a struct with the field ``key``, so that null is a valid bound. Bounds
    are estimated from a few rows per range, sampled by ``row_hash``. Rows with the same hash are
    deduplicated, so that a heavily repeated row can't inflate the sample.
    """
    sampled_rows = df.filter(
        F.pmod(row_hash, F.lit(max(df.count(), 1)))
        < num_ranges * _SAMPLES_PER_PARTITION
    )
    wrapped = (
        F.struct(key.alias("key")).alias(f"key{i}") for i, key in enumerate(keys)
    )
    sample = (
        sampled_rows.select(row_hash.alias("draw"), *wrapped).distinct().drop("draw")
    )

    def select_quantiles(values: Column) -> Column:
        spacing = F.size(values) / num_ranges
        bounds = F.transform(
            one_based_indexes(F.lit(num_ranges - 1)),
            lambda i: F.get(values, (i * spacing).cast("int")),
        )
        return F.array_compact(bounds)

    sorted_keys = {name: F.sort_array(F.collect_list(name)) for name in sample.columns}
    bounds = sample.agg(
        *(
            let(values, select_quantiles).alias(name)
            for name, values in sorted_keys.items()
        )
    )
    return _to_array_literals(bounds)


def exact_range_bounds(
    df: DataFrame, keys: Sequence[Column], num_ranges: int
) -> list[Column]:
    """Like ``sample_range_bounds``, but use all rows: bound ``i`` has rank ``i * n_rows // num_ranges``."""
    names = [f"key{i}" for i in range(len(keys))]
    wrapped = df.select(*(F.struct(key.alias("key")) for key in keys)).toDF(*names)

    # Stack the values of all keys in one table, so that a single pass ranks them all.
    stacked = wrapped.withColumn("turn", F.explode(one_based_indexes(F.lit(len(keys)))))
    masked_keys = (
        F.when(F.col("turn") == n, F.col(name)).alias(name)
        for n, name in enumerate(names, 1)
    )
    counts = stacked.groupBy("turn", *masked_keys).count()
    ranked = with_running_totals(
        counts, [F.col("turn"), *map(F.col, names)], below=F.col("count")
    )

    def count_bounds_before(rank: str) -> Column:
        scaled = f"cast({rank} as decimal(19)) * {num_ranges * len(keys)}"
        return F.expr(f"({scaled} + below_total - 1) div below_total")

    start = count_bounds_before("below")
    end = count_bounds_before("below + count")
    bounds = ranked.filter(start < end).withColumn(
        "cut", F.explode(F.sequence(start, end - 1))
    )
    inner_bounds = bounds.filter(F.col("cut") % num_ranges != 0)
    sorted_keys = (F.sort_array(F.collect_list(name)).alias(name) for name in names)
    return _to_array_literals(inner_bounds.agg(*sorted_keys))


def _to_array_literals(df: DataFrame) -> list[Column]:
    """Convert the array columns of a single-row DataFrame to literals."""
    json_row = df.select(*map(F.to_json, df.columns)).first()
    return [
        F.from_json(F.lit(text), field.dataType)
        for text, field in zip(json_row, df.schema)
    ]


def range_partition_id(key: Column, bounds: Column, num_ranges: int) -> Column:
    """Count the bounds <= ``key`` by binary search. Expects fewer than ``num_ranges`` bounds."""
    wrapped = F.struct(key.alias("key"))
    steps = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(num_ranges.bit_length())))
    )

    def advance(pos: Column, step: Column) -> Column:
        return F.when(F.get(bounds, pos + step - 1) <= wrapped, pos + step).otherwise(
            pos
        )

    return F.aggregate(steps, F.lit(0), advance)


def with_running_totals(
    df: DataFrame, order_by: Sequence[Column], **amounts: Column
) -> DataFrame:
    """Add each integer amount's exclusive prefix sum, and its grand total as ``<name>_total``.

    An amount of 1 gives 0-based ranks. Ties are broken by input order, which also lets equal keys
    span several ranges, so that skewed keys can't overload a task.
    """
    fields = (*order_by, F.monotonically_increasing_id())
    sort_key = F.struct(*(field.alias(f"k{i}") for i, field in enumerate(fields)))
    materialized = materialize(df.withColumns({"_place": sort_key, **amounts}))

    num_ranges = get_range_count(df)
    sort_key = F.col("_place")
    [bounds] = sample_range_bounds(
        materialized, [sort_key], num_ranges, F.xxhash64(sort_key)
    )
    with_range = materialized.withColumn(
        "_range", range_partition_id(sort_key, bounds, num_ranges)
    )
    sums = (
        with_range.groupBy("_range")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .collect()
    )

    window = (
        Window.partitionBy("_range")
        .orderBy(sort_key)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {}
    for name in amounts:
        sum_by_range = {row["_range"]: row[name] for row in sums}
        offsets = list(
            accumulate((sum_by_range.get(i, 0) for i in range(num_ranges)), initial=0)
        )
        local_prefix_sum = F.sum(name).over(window) - F.col(name)
        totals[name] = F.get(long_array(offsets), F.col("_range")) + local_prefix_sum
        totals[f"{name}_total"] = F.lit(offsets[-1]).cast("long")
    return with_range.withColumns(totals).drop("_place", "_range")

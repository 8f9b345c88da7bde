"""Sharding along a Hilbert curve through several metadata dimensions.

Neighbours on the curve are neighbours in every dimension. A run of it therefore covers a small
box, and a reader that filters on any of the dimensions can skip most shards. Everything here is a
built-in expression.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.llm.documents import pack_row, let, unpack_row
from cabflow.llm.ordering import (
    exact_range_bounds,
    long_array,
    range_partition_id,
    with_running_totals,
)
from cabflow.operators.sizing import join_lookup
from cabflow.sources.filesystem import materialize

# The table of turns has n * 4^n entries for n dimensions.
MAX_DIMENSIONS = 6


def hilbert_index(coordinates: Sequence[Column], bits: int) -> Column:
    """The position on the curve of a cell whose coordinates lie in ``[0, 2 ** bits)``."""
    n = len(coordinates)
    if not 1 <= n <= MAX_DIMENSIONS or not 1 <= n * bits <= 63:
        raise ValueError(
            f"the curve takes 1 to {MAX_DIMENSIONS} dimensions and 63 bits in all"
        )
    turns = long_array(_hilbert_state_table(n))
    corners = 1 << n
    bit_values = F.array(*(F.lit(1 << bit) for bit in reversed(range(bits))))

    def position(index: Column, frame: Column) -> Column:
        return F.struct(
            index.cast("long").alias("index"), frame.cast("int").alias("frame")
        )

    def walk(cell: Column) -> Column:
        def descend(above: Column, bit: Column) -> Column:
            sides = (
                F.when(cell[axis].bitwiseAND(bit) != 0, 1 << axis) for axis in range(n)
            )
            corner = sum(side.otherwise(0) for side in sides)
            turn = F.get(turns, above["frame"] * corners + corner)
            return position(
                above["index"] * corners + turn % corners, F.shiftright(turn, n)
            )

        return F.aggregate(bit_values, position(F.lit(0), F.lit(0)), descend)["index"]

    return let(F.array(*coordinates), walk)


def _hilbert_state_table(n: int) -> list[int]:
    """One level of the curve as a table, after Hamilton's "Compact Hilbert Indices" (2006).

    A frame is the corner where the curve enters a cube and the axis along which it crosses it.
    For each frame and sub-cube, the table has the sub-cube's frame and, in the low ``n`` bits,
    its place in the order of visits.
    """
    corners = 1 << n

    def gray(value: int) -> int:
        return value ^ (value >> 1)

    def rotated(value: int, by: int) -> int:
        return (value << by % n | value >> (n - by % n)) % corners

    table = [0] * (corners * n * corners)
    for frame in range(corners * n):
        entry, axis = divmod(frame, n)
        for place in range(corners):
            corner = entry ^ rotated(gray(place), axis + 1)
            own_entry = gray((place - 1) & ~1) if place else 0
            odd = (place - 1) | 1
            own_axis = (odd ^ (odd + 1)).bit_length() - 1 if place else 0
            inner = (entry ^ rotated(own_entry, axis + 1)) * n + (
                axis + own_axis + 1
            ) % n
            table[frame * corners + corner] = inner << n | place
    return table


def assign_shards(
    docs: DataFrame,
    dimensions: Sequence[str],
    shards: int,
    weight: Column | None = None,
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, ``shard`` and ``slot``, the row's gapless place in its shard.

    Each dimension, of any sortable type, is quantised to ``2 ** bits`` levels at the exact quantiles
    of all rows, with null lowest. Shards are consecutive runs of the curve. Their row counts differ
    by one at most; with a whole-number ``weight`` such as bytes, their weights are near equal
    instead, and a weight that is null or below 1 counts as 1.

    Rows in one cell are ordered by ``doc_id`` and may be cut into several shards, so that a hot
    cell unbalances nothing. Repeated rows get slots of their own, and null ids come first. The
    results replace columns of the same names. With fewer rows than shards, some shards are empty.
    """
    levels = 1 << bits
    values = [F.col(name) for name in dimensions]
    cuts = exact_range_bounds(docs, values, levels)
    cell = [
        range_partition_id(value, own_cuts, levels)
        for value, own_cuts in zip(values, cuts)
    ]
    amount = F.lit(1) if weight is None else F.greatest(weight.cast("long"), F.lit(1))
    located = pack_row(docs, curve_index=hilbert_index(cell, bits), amount=amount)

    order = [F.col("curve_index"), F.col("row.doc_id")]
    ranked = with_running_totals(located, order, rank=F.lit(1), load=F.col("amount"))
    shard = F.expr(f"cast(load as decimal(19)) * {shards} div load_total")
    placed = ranked.withColumn("shard", shard.cast("int"))
    if weight is None:
        first_rank = F.expr(f"(shard * rank_total + {shards - 1}) div {shards}")
    else:
        placed = materialize(placed)
        first_rank = F.col("first_rank")
        starts = materialize(
            placed.groupBy("shard").agg(F.min("rank").alias("first_rank"))
        )
        placed = join_lookup(placed, starts, ["shard"], spread_by=["rank"])
    return unpack_row(placed, "curve_index", "shard", slot=F.col("rank") - first_rank)


def write_shards(assigned: DataFrame, path: str) -> None:
    """Write a new Parquet folder per shard. A large shard is cut into files along the curve."""
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def compute_shard_bounds(assigned: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Per shard, the ``least`` and ``greatest`` value of each dimension."""
    boxes = (
        F.struct(F.min(name).alias("least"), F.max(name).alias("greatest")).alias(name)
        for name in dimensions
    )
    return assigned.groupBy("shard").agg(*boxes)


def prune_shards(bounds: DataFrame, ranges: Mapping[str, tuple]) -> DataFrame:
    """The shards whose ``shard_bounds`` meet every inclusive range. No other has such a row."""
    overlaps = (
        (F.col(name)["least"] <= high) & (F.col(name)["greatest"] >= low)
        for name, (low, high) in ranges.items()
    )
    return bounds.filter(reduce(operator.and_, overlaps, F.lit(True))).select("shard")

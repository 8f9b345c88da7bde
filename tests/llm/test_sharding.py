"""Tests for Hilbert curve adjacency, shard balance and shard pruning."""

import zlib
from bisect import bisect_right
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cabflow.llm import queries, sharding
from tests.llm.corpora import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    read_stored_rows,
)


def group_by_shard(rows: list) -> list[list]:
    """Group rows by shard in slot order, asserting that slots are contiguous and in curve order."""
    shards = defaultdict(list)
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    for row in sorted_rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )
    return list(shards.values())


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (4, 3), (6, 2)]
)
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, dimensions, bits):
    coords = [F.shiftright("id", axis * bits) % 2**bits for axis in range(dimensions)]
    cells_df = spark.range(2 ** (dimensions * bits), numPartitions=1)
    path = sorted(
        map(
            tuple,
            cells_df.select(sharding.hilbert_index(coords, bits), *coords).collect(),
        )
    )
    assert [index for index, *_ in path] == list(range(len(path)))
    for (_, *cell), (_, *next_cell) in zip(path, path[1:]):
        assert sum(abs(a - b) for a, b in zip(cell, next_cell)) == 1


def test_range_filter_on_either_dimension_prunes_shards(spark, tmp_path):
    grid_df = spark.range(4001).selectExpr(
        "id as doc_id", "id * 37 % 101 as x", "exp(id % 40) as y"
    )
    path = str(tmp_path / "shards")
    sharding.write_shards(sharding.assign_shards(grid_df, ["x", "y"], 16), path)
    written_df = spark.read.parquet(path)
    shards = group_by_shard(written_df.collect())
    assert sorted(map(len, shards)) == [250] * 15 + [251]

    bounds_df = sharding.compute_shard_bounds(written_df, ["x", "y"])
    for column, (low, high) in {"x": (8, 15), "y": (1e14, 1e16)}.items():
        overlapping_df = sharding.prune_shards(bounds_df, {column: (low, high)})
        selected_shards = {row.shard for row in overlapping_df.collect()}
        required_shards = {
            row.shard for rows in shards for row in rows if low <= row[column] <= high
        }
        assert required_shards <= selected_shards and len(selected_shards) <= 8


def test_levels_use_exact_global_quantiles(spark):
    columns, num_rows = ["size", "tag"], 20_011
    tag_expr = "if(id % 3 = 0, null, string(id % 997)) as tag"
    docs_df = spark.range(num_rows).selectExpr(
        "id as doc_id", "id * id as size", tag_expr
    )
    rows = sharding.assign_shards(docs_df, columns, 16).collect()
    levels = []
    for column in columns:
        values = [(row[column] is not None, row[column] or 0) for row in rows]
        sorted_values = sorted(values)
        quantiles = [sorted_values[i * num_rows // 256] for i in range(1, 256)]
        levels.append([bisect_right(quantiles, value) for value in values])
    cells_df = spark.createDataFrame(
        pa.table([*levels, range(num_rows)], [*columns, "number"])
    )
    expected = cells_df.select(
        "number", sharding.hilbert_index([*map(F.col, columns)], 8)
    ).collect()
    assert sum(rows[i].curve_index != curve_index for i, curve_index in expected) == 0


def test_shards_stay_balanced_with_edge_cases_and_skew(spark):
    rows = [*make_edge_case_rows(), *[(1, "same", "hot")] * 200]
    docs_df = make_documents_df(spark, rows, clash=True).withColumn(
        "shard", F.lit("replaced")
    )
    assigned = sharding.assign_shards(
        docs_df, ["source", "text", "doc_id"], 16
    ).collect()
    assert preserves_conflicting_columns(assigned)
    assert sorted(map(len, group_by_shard(assigned))) == [13] * 15 + [14]


def test_balances_by_weight_instead_of_row_count(spark):
    docs_df = spark.range(1000).selectExpr("id as doc_id", "nullif(id, 7) as size")
    assigned = sharding.assign_shards(
        docs_df, ["size"], 4, weight=F.col("size")
    ).collect()
    weights = [sum(row.size or 1 for row in rows) for rows in group_by_shard(assigned)]
    assert len(weights) == 4 and max(weights) - min(weights) < 2000


def test_empty_input(spark):
    assert (
        sharding.assign_shards(
            make_documents_df(spark, []), ["source", "doc_id"], 16
        ).count()
        == 0
    )


def test_hilbert_shards_query_on_sample_data(spark, sample_dir):
    rows = queries.hilbert_shards(spark, sample_dir).collect()
    assert {row[:3] for row in rows} == {
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
    }
    counts = list(map(len, group_by_shard(rows)))
    assert len(counts) == 16 and max(counts) - min(counts) <= 1

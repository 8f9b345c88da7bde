"""Test source target sizes and Pareto sampling against pure-Python reference implementations."""

import math
import random
from collections import Counter, defaultdict
from itertools import accumulate, cycle

import pytest
from pyspark.sql import functions as F

from cabflow.llm import mixing, queries
from tests.llm.corpora import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    split_words,
)


def compute_target_sizes(sizes: dict, weights: tuple = (5, 2, 1)) -> dict:
    uncapped_weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle(weights))
    )
    targets = {}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            uncapped_weights.values()
        )
        over_cap = [
            name
            for name, weight in uncapped_weights.items()
            if weight * size_per_weight > 3 * sizes[name]
        ]
        if not over_cap:
            return targets | {
                name: weight * size_per_weight
                for name, weight in uncapped_weights.items()
            }
        for name in over_cap:
            targets[name] = 3 * sizes[name]
            del uncapped_weights[name]


def assert_reaches_targets(rows: list) -> None:
    rows_by_source = defaultdict(list)
    for row in rows:
        rows_by_source[row.source].append(row)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in rows_by_source.items()
    }
    for name, target in compute_target_sizes(sizes).items():
        source_rows, rate = rows_by_source[name], target / max(sizes[name], 1)
        assert all(row.source_size == sizes[name] for row in source_rows)
        assert all(row.target == pytest.approx(target) for row in source_rows)
        assert {row.copies for row in source_rows} <= {
            math.floor(rate),
            math.ceil(rate),
        }
        sampled_size = sum(row.copies * row.size for row in source_rows)
        assert (
            abs(sampled_size - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )


def test_query_reaches_targets_on_sample_data(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).collect()
    assert all(row.taken == row.copies * row.size <= 3 * row.size for row in rows)
    assert_reaches_targets(rows)


def test_mixes_capped_skewed_and_edge_case_sources_in_any_row_order(spark):
    counts = {"B": 2, "a": 12, "hot": 400, "é": 40, "\U0001f600": 30, "～": 9}
    names = [name for name, count in counts.items() for _ in range(count)]
    rows = [
        (n, random_text(n, 10 + n * 37 % 400), name) for n, name in enumerate(names)
    ]
    rows += [*((*row, None) for row in make_edge_case_rows()), (8000, "", "void")]
    config = mixing.MixConfig(mixing.cycled_weights((5, 2, 1)))

    plan_rows = mixing.plan_mix(
        make_documents_df(spark, rows, clash=True), config
    ).collect()
    assert len(plan_rows) == len(rows) and preserves_conflicting_columns(plan_rows)
    assert all(row.size == len(split_words(row.text)) for row in plan_rows)
    assert_reaches_targets(plan_rows)

    docs = make_documents_df(spark, rows[::-1], clash=True).withColumn(
        "copies", F.lit(9)
    )
    mixed_df = mixing.mix_sources(docs, config)
    assert mixed_df.columns == docs.columns
    assert Counter((row.doc_id, row.copies) for row in mixed_df.collect()) == Counter(
        (row.doc_id, 9) for row in plan_rows for _ in range(row.copies)
    )


@pytest.mark.parametrize(
    "sorted_ranks", [256, 1], ids=["one division", "several divisions"]
)
def test_sample_is_prefix_of_pareto_ranking(spark, monkeypatch, sorted_ranks):
    monkeypatch.setattr(mixing, "_SORTED_RANKS", sorted_ranks)
    rng = random.Random(0)
    preferences = (0.0, 1.0, 1.0, 3.0, 40.0)
    rows = [(n, "all", rng.randint(1, 9), preferences[n % 5]) for n in range(20_000)]
    docs = spark.createDataFrame(
        rows, "doc_id long, source string, words long, liking double"
    )
    weight_fn = mixing.named_weights({"all": 1.0})
    config = mixing.MixConfig(
        weight_fn, share=1.4, size=F.col("words"), preference=F.col("liking")
    )
    plan_df = mixing.plan_mix(docs, config)
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id", "source", "size"), 12)
        / 2**52
    )
    plan_rows = plan_df.withColumn("lot", uniform_hash).collect()

    target_size = 0.4 * sum(row.size for row in plan_rows)
    base_prob = target_size / sum(row.size * row.liking for row in plan_rows)

    def odds_ratio(row) -> float:
        inclusion_prob = min(1.0, base_prob * row.liking)
        return row.lot / (1 - row.lot) * (1 - inclusion_prob) / inclusion_prob

    ranked = sorted((row for row in plan_rows if row.liking), key=odds_ratio)
    size_errors = [
        abs(total - target_size)
        for total in accumulate((row.size for row in ranked), initial=0)
    ]
    sampled_ids = {row.doc_id for row in ranked[: size_errors.index(min(size_errors))]}
    assert {row.doc_id: row.copies for row in plan_rows} == {
        n: 1 + (n in sampled_ids) for n, *_ in rows
    }
    sample_counts = Counter(row.liking for row in plan_rows if row.copies == 2)
    assert (
        0
        == sample_counts[0.0]
        < sample_counts[1.0] / 8000
        < sample_counts[3.0] / 4000
        < sample_counts[40.0] / 4000
        == 1
    )


def test_handles_empty_input(spark):
    config = mixing.MixConfig(mixing.cycled_weights((1,)))
    assert mixing.mix_sources(make_documents_df(spark, []), config).count() == 0

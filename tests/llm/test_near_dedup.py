"""Test near-duplicate grouping against an all-pairs Jaccard comparison of shingle sets."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from cabflow.llm import queries
from cabflow.llm.components import connected_components
from cabflow.llm.minhash import BlockIndex, MinHashConfig
from cabflow.llm.near_dedup import drop_near_duplicates, find_near_duplicate_groups
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    shingles,
    read_stored_rows,
)


def brute_force(rows: list[tuple], threshold_percent: int) -> Counter:
    shingle_sets = {doc_id: shingles(text) for doc_id, text in rows}
    groups = {doc_id: {doc_id} for doc_id in shingle_sets}
    for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        ):
            merged = groups[left_id] | groups[right_id]
            groups |= dict.fromkeys(merged, merged)
    component_ids = {
        doc_id: min(group - {None}, default=None) for doc_id, group in groups.items()
    }
    return Counter(
        (id_, len(shingle_sets[id_]), component_ids[id_], component_ids[id_] == id_)
        for id_, _ in rows
    )


def make_near_duplicate_rows() -> list[tuple]:
    chain_words = random_text(1, 1000).split()
    words = random_text(2, 104).split()
    return [
        # A transitive chain of near duplicates whose endpoints share no shingles.
        *(
            (60 - step, " ".join(chain_words[12 * step : 12 * step + 200]))
            for step in range(30)
        ),
        # Threshold boundary: the truncated texts retain exactly 85 and 84 of the 100 shingles.
        (70, " ".join(words)),
        (71, " ".join(words[:89])),
        (72, " ".join(words[16:])),
        (73, "Only\tTHREE words"),
        (74, "only three\n\nwords"),
        (75, "É"),
        (76, "é"),
        (77, ""),
        *((100 + copy, random_text(3, 50)) for copy in range(40)),
        # A large candidate cluster with near duplicates, isolated pairs and singletons.
        (300, random_text(4, 300)),
        *(
            (200 + n, replace_words(random_text(4, 300), n, 1 + n % 9))
            for n in range(70)
        ),
        *(
            (
                400 + n,
                replace_words(
                    replace_words(random_text(4, 300), n, 1 + n % 9), 500 + n, 3
                ),
            )
            for n in range(40)
        ),
        *make_edge_case_rows(),
        (9100, replace_words(make_edge_case_rows()[5][1], 0, 100)),
    ]


@pytest.mark.parametrize("block_size", [400, 20], ids=["whole crowds", "split crowds"])
def test_matches_brute_force_for_synthetic_groups_and_edge_cases(spark, block_size):
    rows = make_near_duplicate_rows()
    groups_df = find_near_duplicate_groups(
        make_documents_df(spark, rows, clash=True), MinHashConfig(85), block_size
    )
    expected = brute_force(rows, 85)
    assert {(71, 85, 70, False), (72, 84, 72, True), (60, 196, 31, False)} <= set(
        expected
    )
    assert Counter(map(tuple, groups_df.collect())) == expected


def test_keeps_one_row_per_group(spark):
    rows = [
        (2, random_text(1, 99)),
        (1, replace_words(random_text(1, 99), 0, 1)),
        (None, random_text(1, 99)),
        *make_edge_case_rows(),
    ]
    tied_rows = [(5, random_text(5, 99)), (5, replace_words(random_text(5, 99), 0, 1))]
    deduped_rows = drop_near_duplicates(
        make_documents_df(spark, rows + tied_rows, clash=True)
    ).collect()
    valid_results = [
        Counter({rows[1], tied_row, *make_edge_case_rows()}) for tied_row in tied_rows
    ]
    assert Counter((row.doc_id, row.text) for row in deduped_rows) in valid_results
    assert preserves_conflicting_columns(deduped_rows)


def test_query_matches_brute_force_on_sample_data(spark, small_dir):
    expected = brute_force(
        read_stored_rows(small_dir, "documents", "doc_id", "text"), 85
    )
    assert (
        Counter(map(tuple, queries.near_duplicates(spark, small_dir).collect()))
        == expected
    )


def test_handles_empty_input(spark):
    assert find_near_duplicate_groups(make_documents_df(spark, [])).count() == 0


def test_signature_match_counts_have_binomial_mean_and_variance():
    config = MinHashConfig(85)
    rng = np.random.default_rng(0)
    match_counts = []
    for _ in range(2000):
        hashes = rng.integers(0, 1 << 64, 200, np.uint64)
        match_counts.append(
            (config.signature(hashes[:185]) == config.signature(hashes[15:])).sum()
        )
    assert np.mean(match_counts) == pytest.approx(96 * 0.85, abs=0.3)
    assert np.var(match_counts) == pytest.approx(96 * 0.85 * 0.15, rel=0.15)
    assert min(match_counts) >= config.matches


def test_near_duplicate_block_yields_spanning_tree_instead_of_all_pairs():
    config = MinHashConfig()
    all_docs_mask = np.ones(100, bool)
    texts = pa.array(
        [replace_words(random_text(1, 300), seed, 1) for seed in range(100)]
    )
    block = BlockIndex(list(config.shingle_sets(texts)), config)
    assert len(list(block.links(all_docs_mask, all_docs_mask, np.arange(100)))) == 99


def test_connected_components_of_shuffled_path_and_star_graph(spark):
    path = random.Random(0).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(100, 200)),
        (900, 900),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    expected = dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 200), 500], 100
    )
    assert sorted(map(tuple, components_df.collect())) == sorted(expected.items())

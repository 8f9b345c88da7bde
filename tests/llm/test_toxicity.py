"""Tests for segment search against brute force, and for the toxicity model on held-out documents."""

import random
import zlib

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm import queries, toxicity
from cabflow.llm.segments import Gumbel, maximal_segments
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    read_stored_rows,
)

# Synthetic placeholders for offensive words.
TOXIC_WORDS = ["zzgrok", "zzblarg", "zzsnurf", "zzwump"]

VOCABULARY = random_text(0, 3000).split()


def make_clean_text(seed: int, num_words: int) -> str:
    return " ".join(random.Random(seed).choices(VOCABULARY, k=num_words))


def make_toxic_text(seed: int) -> str:
    first, second = random.Random(seed).sample(TOXIC_WORDS, 2)
    return f"{make_clean_text(seed, 30)} {first} {make_clean_text(-seed, 5)} {second}"


def find_max_scoring_segments(scores: list[int], start: int, end: int) -> list[tuple]:
    """Find the highest-scoring segment (shortest on ties), then recurse on both sides of it."""
    spans = [(a, b) for a in range(start, end) for b in range(a + 1, end + 1)]
    total, _, a, b = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0,) * 4
    )
    if total <= 0:
        return []
    return [
        *find_max_scoring_segments(scores, start, a),
        (a, b - 1, total),
        *find_max_scoring_segments(scores, b, end),
    ]


@settings(max_examples=300)
@given(st.lists(st.integers(-5, 5), max_size=25))
def test_maximal_segments_match_brute_force(scores):
    assert maximal_segments(scores) == find_max_scoring_segments(scores, 0, len(scores))


def test_p_values_are_uniform_under_null_hypothesis_across_lengths():
    rng = np.random.default_rng(0)
    lengths = np.array([100, 1000] * 300)
    segment_lists = (
        maximal_segments(rng.normal(-0.5, 1, length)) for length in lengths
    )
    max_scores = np.array(
        [max(score for *_, score in segments) for segments in segment_lists]
    )
    gumbel = Gumbel.fit(max_scores, lengths, floor=0.1)
    p_values = np.exp(
        [-gumbel.surprise(score, length) for score, length in zip(max_scores, lengths)]
    )
    assert gumbel.decay == pytest.approx(1, abs=0.15)
    for p_values_for_length in (p_values[::2], p_values[1::2]):
        assert np.mean(p_values_for_length < 0.2) == pytest.approx(0.2, abs=0.07)


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    rows = [
        (n, make_toxic_text(n) if n % 5 == 0 else make_clean_text(n, 40))
        for n in range(1, 500)
    ]
    # Many near-duplicates of one toxic document must not make its benign words score as toxic.
    rows += [
        (1000 + 5 * n, replace_words(f"{make_clean_text(7777, 200)} zzgrok", n, 1))
        for n in range(200)
    ]
    labels = [(n, int(n % 5 == 0)) for n, _ in rows]
    labels += [(None, 1), (1, None), (5, 0), *((n, 0) for n in range(9000, 9005))]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    return toxicity.train(
        make_documents_df(spark, [*rows, *make_edge_case_rows()], clash=True), labels_df
    )


def test_locates_all_toxic_passages_in_long_text(spark, model):
    passages = ["ZZGROK, “zzwump” zzblarg", "zzsnurfs and zzgrok"]
    text = f"{make_clean_text(1, 9000)} {passages[0]}! {make_clean_text(2, 9000)} {passages[1]}"
    result = toxicity.score_toxicity(
        make_documents_df(spark, [(1, text)]), model
    ).first()
    assert [
        text[passage.start : passage.end] for passage in result.passages
    ] == passages
    assert result.score > 0.9


def test_classifies_unseen_and_edge_case_rows(spark, model):
    toxic_rows = [(n, make_toxic_text(n)) for n in range(3000, 3050)]
    clean_rows = [
        *((n, make_clean_text(n, 300)) for n in range(4000, 4050)),
        (1, make_clean_text(7777, 200)),
        *make_edge_case_rows(),
    ]
    rows = toxicity.score_toxicity(
        make_documents_df(spark, toxic_rows + clean_rows, clash=True), model
    ).collect()
    assert len(rows) == len(toxic_rows + clean_rows) and preserves_conflicting_columns(
        rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if row.score >= 0.5} == {
        doc_id for doc_id, _ in toxic_rows
    }


def test_training_sample_drops_only_confirmed_duplicates(spark):
    shared_footer_texts = [
        f"{random_text(n, 40)}\n{random_text(99, 60)}" for n in range(30)
    ]
    base_text = random_text(100, 300)
    texts = [
        *shared_footer_texts,
        base_text,
        base_text,
        replace_words(base_text, 0, 1),
        f"{base_text} {TOXIC_WORDS[0]}",
    ]
    labels = [(n, int(TOXIC_WORDS[0] in text)) for n, text in enumerate(texts)]
    labels_df = spark.createDataFrame(labels, "doc_id long, toxic int")
    docs_df = make_documents_df(spark, [*enumerate(texts), (0, texts[0])])
    rows = toxicity._sample_examples(docs_df, labels_df, per_class=1000)[0].collect()
    assert sorted(row.text for row in rows if "\n" in row.text) == sorted(
        shared_footer_texts
    )
    assert sorted(row.toxic for row in rows if "\n" not in row.text) == [0, 1]


def test_model_trained_on_empty_input_predicts_non_toxic(spark):
    empty_df = make_documents_df(spark, [])
    empty_model = toxicity.train(
        empty_df, spark.createDataFrame([], "doc_id long, toxic int")
    )
    assert toxicity.score_toxicity(empty_df, empty_model).count() == 0
    assert (
        toxicity.score_toxicity(
            make_documents_df(spark, [(1, make_toxic_text(1))]), empty_model
        )
        .first()
        .score
        < 0.5
    )


def test_held_out_precision_and_recall_on_sample_data(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    rows = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in rows.items()
    )
    labels = read_stored_rows(data_dir, "labels", "doc_id", "toxic")
    outcomes = [
        (rows[doc_id].predicted, label)
        for doc_id, label in labels
        if rows[doc_id].held_out
    ]
    true_positives = outcomes.count((1, 1))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((0, 1)))
    assert true_positives >= 0.9 * (true_positives + outcomes.count((1, 0)))

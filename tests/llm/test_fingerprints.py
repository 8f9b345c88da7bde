"""Test scaled sketches against the exact shingle sets they approximate."""

import pytest
from pyspark.sql import functions as F

from cabflow.llm import fingerprints
from cabflow.llm.fingerprints import Sketcher, compare_texts
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    shingles,
)

PARAGRAPH = random_text(1, 400)
BOOK = f"{random_text(2, 20_000)} {random_text(1, 400)} {random_text(3, 20_000)}"


@pytest.mark.parametrize(("scale", "tolerance"), [(1, 1e-12), (8, 0.06)])
def test_estimates_match_exact_jaccard_and_containment(spark, scale, tolerance):
    text = random_text(4, 4000)
    pairs = [
        (PARAGRAPH, BOOK),
        (BOOK, PARAGRAPH),
        (text, text.upper()),
        (text, PARAGRAPH),
    ]
    pairs += [
        (text, replace_words(text, 0, num_replacements))
        for num_replacements in (40, 200, 800)
    ]
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    for row in compare_texts(
        pairs_df, "text", "other", sketcher=Sketcher(scale)
    ).collect():
        left = shingles(row.text)
        right = shingles(row.other.lower())
        overlap = len(left & right)
        assert row.other_resemblance == pytest.approx(
            overlap / len(left | right), abs=tolerance
        )
        assert row.other_containment == pytest.approx(
            overlap / len(left), abs=tolerance
        )
        assert row.text != PARAGRAPH or row.other_containment == 1


def test_texts_with_empty_sketches_get_distinct_fingerprints_and_exact_scores(spark):
    pairs = [
        (random_text(n, 6), random_text(n + seed_offset, 7))
        for n in range(40)
        for seed_offset in (0, 100)
    ]
    pairs += [
        (random_text(n, 6), other)
        for n in range(40)
        for other in (random_text(n, 200), None)
    ]
    pairs_df = spark.createDataFrame(pairs, "text string, other string")
    empty_sketch_rows = [
        row
        for row in compare_texts(pairs_df, "text", "other").collect()
        if not row.text_sketch
    ]
    assert {bool(row.other_sketch) for row in empty_sketch_rows} == {False, True}
    for row in empty_sketch_rows:
        left = shingles(row.text)
        right = shingles(row.other)
        assert row.other_resemblance == len(left & right) / len(left | right)
        assert row.other_containment == len(left & right) / len(left)
    assert len({tuple(row.text_fingerprint) for row in empty_sketch_rows}) == len(
        {row.text for row in empty_sketch_rows}
    )


def test_sketches_merge_and_rescale_exactly(spark):
    fine = Sketcher(scale=1)
    coarse = Sketcher(scale=20)
    left = F.lit(random_text(1, 900))
    right = F.lit(random_text(2, 900))
    merged, rescaled, coarse_sketch, all_hashes = (
        spark.range(1)
        .select(
            fingerprints.merge(coarse.sketch(left), coarse.sketch(right)),
            coarse.rescale(fingerprints.merge(fine.sketch(left), fine.sketch(right))),
            coarse.sketch(left),
            fine.sketch(left),
        )
        .first()
    )
    assert merged == rescaled and set(coarse_sketch) < set(merged)
    assert coarse_sketch == [value for value in all_hashes if value < 2**63 / 20]


def test_containment_in_collection_sketch(spark):
    collection_sketch = fingerprints.build_collection_sketch(
        make_documents_df(spark, [(1, BOOK), (2, random_text(5, 2000))])
    )
    half_contained = f"{random_text(5, 2000)} {random_text(6, 2000)}"
    rows = [(1, PARAGRAPH), (2, half_contained), (None, random_text(7, 400)), (4, None)]
    actual = fingerprints.with_containment(
        make_documents_df(spark, rows * 2, clash=True), collection_sketch
    )
    assert len(actual := actual.collect()) == 8 and preserves_conflicting_columns(
        actual
    )
    containment_by_id = {row.doc_id: row.containment for row in actual}
    assert containment_by_id == {
        1: 1,
        2: pytest.approx(0.5, abs=0.06),
        None: 0,
        4: None,
    }


def test_handles_edge_case_rows(spark):
    docs = make_documents_df(spark, make_edge_case_rows(), clash=True).withColumn(
        "text_sketch", F.lit("replaced")
    )
    pairs_df = docs.withColumn("same", F.col("text"))
    compared_df = compare_texts(pairs_df, "text", "same", sketcher=Sketcher(1))
    assert len(rows := compared_df.collect()) == len(
        make_edge_case_rows()
    ) and preserves_conflicting_columns(rows)
    for row in rows:
        assert len(row.text_sketch) == len(shingles(row.text))
        assert (row.same_resemblance, row.same_containment) == (
            1,
            1 if row.text_sketch else None,
        )
    assert compare_texts(make_documents_df(spark, []), "text").count() == 0

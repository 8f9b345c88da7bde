"""End-to-end tests of the corpus pipeline on documents that exercise every stage."""

from collections import Counter

import corpus_pipeline
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cabflow.sources.filesystem import materialize
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    make_documents_df,
    replace_words,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
)

FOOTER = "\n".join(random_text(line, 10) for line in (1, 2, 3))


def test_each_stage_transforms_rows_and_preserves_columns(spark):
    rows = [
        (1, f"{random_text(11, 40)}\n{FOOTER}", "web"),
        (2, f"{random_text(12, 40)}\n{FOOTER}", "web"),
        (3, FOOTER, "web"),
        (4, random_text(14, 40).upper(), "web"),
        (5, random_text(15, 200), "books"),
        (6, replace_words(random_text(15, 200), 0, 3), "web"),
        *make_edge_case_rows(),
    ]
    extra_columns = {"n_chars": F.length("text").cast("long")}
    extra_columns |= dict.fromkeys(
        ["size", "copies", "removed_lines", "kept", "ids"], F.lit("mine")
    )
    docs = make_documents_df(spark, rows, clash=True).withColumns(extra_columns)
    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, ""))
        results.append(docs.collect())
    filtered, line_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in r) for r in results
    )

    assert filtered == Counter([1, 2, 3, 5, 6, 9005, 9006, 9006, None])
    assert filtered - line_deduped == Counter([3])
    assert {row.text for row in results[1] if row.doc_id == 2} == {random_text(12, 40)}
    assert line_deduped - near_deduped == Counter([6, 9006])
    assert [mixed[doc_id] for doc_id in (1, 2, 5)] == [3, 3, 3] and set(mixed) <= set(
        near_deduped
    )
    assert all(
        row.n_chars == len(row.text) and row.size == "mine" for row in results[3]
    )
    assert preserves_conflicting_columns(results[3])
    assert encoded == mixed and all(
        row.round_trips and row.n_tokens > 20 for row in results[4]
    )


def test_pipeline_handles_empty_table(spark, tmp_path):
    pq.write_table(
        pa.Table.from_pylist([], DOCUMENT_SCHEMA), tmp_path / "documents.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

"""Tests for substring deduplication against a brute-force sliding-window reference."""

import hashlib
import re

import pytest

from cabflow.llm import queries
from cabflow.llm.suffix_dedup import SubstringDedupConfig, remove_repeated_substrings
from tests.llm.corpora import (
    make_documents_df,
    replace_words,
    deduplicate_and_sort,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    read_stored_rows,
)


def brute_force(rows: list[tuple], window_size: int = 100) -> dict:
    """Return the removed spans and remaining bytes for each document ID."""
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        data = (text or "").encode()
        mask = bytearray(len(data))
        for start in range(len(data) - window_size + 1):
            window = data[start : start + window_size]
            if window in seen:
                mask[start : start + window_size] = b"\1" * window_size
            seen.add(window)
        spans = [match.span() for match in re.finditer(b"\1+", mask)]
        results[doc_id] = spans, bytes(
            byte for byte, is_removed in zip(data, mask) if not is_removed
        )
    return results


def make_repeated_span_rows() -> list[tuple]:
    passage = random_text(1, 80)
    boilerplate = random_text(2, 9)
    ascii_text = random_text(3, 40).encode("ascii", "ignore").decode()
    return [
        (7, random_text(4, 30) + passage),
        (3, passage + random_text(5, 30)),
        (-1, f"{passage} once {passage} again"),
        (10, f"<{ascii_text[:100]}>"),
        (11, f"[{ascii_text[:100]}]"),
        (12, f"({ascii_text[:99]})"),
        # Concatenated, these two would repeat a window, but windows don't span documents.
        (13, random_text(6, 30) + ascii_text[:50]),
        (14, ascii_text[50:100] + random_text(7, 30)),
        (15, "a" * 1000),
        (16, "é漢" * 300),
        *((100 + i, random_text(8, 60)) for i in range(50)),
        *((200 + i, replace_words(random_text(9, 120), i, 2)) for i in range(50)),
        *(
            (
                300 + i,
                f"{random_text(20 + i % 40, 10)} {boilerplate} {random_text(70 + i, 10)}",
            )
            for i in range(60)
        ),
        *make_edge_case_rows(),
        (9100, replace_words(make_edge_case_rows()[5][1], 0, 20)),
    ]


@pytest.mark.parametrize(
    "search",
    [
        SubstringDedupConfig(),
        SubstringDedupConfig(
            length=30, crowd=3, shard_bytes=12_000, queue_tuples=8_000
        ),
    ],
    ids=["standard", "cramped"],
)
def test_matches_brute_force_on_repeats_and_edge_cases(spark, search):
    rows = make_repeated_span_rows()
    same_id_rows = [
        (500, f"<{random_text(500, 40)}>"),
        (500, f"[{random_text(500, 40)}]"),
    ]
    actual = remove_repeated_substrings(
        make_documents_df(spark, rows + same_id_rows, clash=True), search
    ).collect()
    expected = brute_force(rows, search.length)
    assert len(actual) == len(rows + same_id_rows) and preserves_conflicting_columns(
        actual
    )
    for row in (row for row in actual if row.doc_id != 500):
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == expected[
            row.doc_id
        ]
    sizes = sorted(len(row.kept_bytes) for row in actual if row.doc_id == 500)
    assert sizes == [2, len(same_id_rows[0][1].encode())]


def test_minimum_match_length_is_100_bytes():
    results = brute_force(make_repeated_span_rows())
    spans = [results[doc_id][0] for doc_id in range(10, 16)]
    assert spans == [[], [(1, 101)], [], [], [], [(1, 1000)]]


def test_repeated_substrings_query_on_sample_data(spark, small_dir):
    expected = {
        (
            doc_id,
            len(kept_bytes) + (num_removed := sum(end - start for start, end in spans)),
            num_removed,
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (spans, kept_bytes) in brute_force(
            read_stored_rows(small_dir, "documents", "doc_id", "text")
        ).items()
    }
    assert (
        set(map(tuple, queries.repeated_substrings(spark, small_dir).collect()))
        == expected
    )


def test_empty_input(spark):
    assert remove_repeated_substrings(make_documents_df(spark, [])).count() == 0

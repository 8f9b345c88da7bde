"""Test winnowing-based line deduplication against a brute-force scan of all line n-grams."""

import random

import pytest

from cabflow.llm.line_dedup import Winnowing, dedup_lines, remove_repeated_lines
from tests.llm.corpora import (
    make_documents_df,
    deduplicate_and_sort,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
)

WINNOWINGS = [Winnowing(), Winnowing(1, 1), Winnowing(2, 2), Winnowing(2, 5)]


def brute_force(rows: list[tuple], min_run_lines: int, min_run_bytes: int) -> dict:
    """Return the removed line numbers and remaining text for each document ID."""
    seen, results = set(), {}
    for doc_id, text in deduplicate_and_sort(rows):
        lines = dict(enumerate((text or "").split("\n"), 1))
        non_blank = [
            line_no for line_no, line in lines.items() if line.encode().strip()
        ]
        removed = set()
        for length in range(1, min_run_lines + 1):
            for start in range(len(non_blank) - length + 1):
                line_numbers = non_blank[start : start + length]
                content = tuple(
                    lines[line_no].encode().strip() for line_no in line_numbers
                )
                if length == min_run_lines or sum(map(len, content)) >= min_run_bytes:
                    removed.update(line_numbers if content in seen else ())
                    seen.add(content)
        remaining_text = "\n".join(
            line for line_no, line in lines.items() if line_no not in removed
        )
        results[doc_id] = sorted(removed), text and remaining_text
    return results


def test_removes_later_duplicate_runs_and_keeps_short_runs(spark):
    rows = [
        (2, "intro\n  b\r\n\nc\nd\ne\noutro"),
        (1, "a\nb\nc\nd\ne\nf"),
        (3, "a\nb\nother\ne\nf"),
        (4, "x\ny\nz\nx\ny\nz\nx"),
    ]
    deduped_df = remove_repeated_lines(make_documents_df(spark, rows))
    assert sorted(
        deduped_df.select("doc_id", "n_lines", "removed_lines", "text").collect()
    ) == [
        (1, 6, [], "a\nb\nc\nd\ne\nf"),
        (2, 7, [2, 4, 5, 6], "intro\n\noutro"),
        (3, 5, [], "a\nb\nother\ne\nf"),
        (4, 7, [4, 5, 6, 7], "x\ny\nz"),
    ]


def test_removes_one_or_two_line_duplicates_meeting_byte_threshold(spark):
    paragraph = random_text(1, 400)
    first_half = "h" * 25
    second_half = "o" * 25
    cases = [
        (
            f"title\n{paragraph}\nend\n{first_half}\n{second_half}\n{'é' * 25}\n{'s' * 49}",
            [],
        ),
        (paragraph, [1]),
        (f"new\ntitle\n\n {paragraph}\r\nnewer", [2, 4]),
        (f"{paragraph}\nend\ntitle", [1, 2]),
        (f"{first_half}\n{second_half}", [1, 2]),
        (f"{second_half}\n{first_half}", []),
        (f"  {'s' * 49}  \n{'é' * 25}", [2]),
        (f"{random_text(2, 60)}\n{random_text(2, 60)}", [2]),
    ]
    docs = make_documents_df(spark, [(n, text) for n, (text, _) in enumerate(cases)])
    actual = sorted(
        remove_repeated_lines(docs).select("doc_id", "removed_lines").collect()
    )
    assert [row.removed_lines for row in actual] == [removed for _, removed in cases]
    assert {row.doc_id for row in dedup_lines(docs).collect()} == {0, 2, 3, 5, 6, 7}


@pytest.mark.parametrize("winnowing", WINNOWINGS, ids=str)
def test_matches_brute_force_for_varied_line_lengths(spark, winnowing):
    rng = random.Random(1)
    lines = ["x" * size for size in range(60)]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 12)))) for n in range(600)
    ]
    actual = remove_repeated_lines(make_documents_df(spark, rows), winnowing).collect()
    expected = brute_force(rows, winnowing.run, winnowing.run_bytes)
    assert {row.doc_id: (row.removed_lines, row.text) for row in actual} == expected


@pytest.mark.parametrize("winnowing", WINNOWINGS, ids=str)
def test_matches_brute_force_for_low_cardinality_lines_and_edge_cases(spark, winnowing):
    rng = random.Random(0)
    lines = ["a", "b", " b\r", "c", "d", "", "\t"]
    rows = [
        (n, "\n".join(rng.choices(lines, k=rng.randint(1, 40)))) for n in range(200)
    ]
    rows += [
        *make_edge_case_rows(),
        (9100, make_edge_case_rows()[5][1][5000:]),
        (-1, "a\n" * 30),
    ]
    actual = remove_repeated_lines(
        make_documents_df(spark, rows, clash=True), winnowing
    ).collect()
    expected = brute_force(rows, winnowing.run, winnowing.run_bytes)
    assert len(actual) == len(rows) and preserves_conflicting_columns(actual)
    for row in actual:
        assert (row.removed_lines, row.text) == expected[row.doc_id]


def test_drops_large_document_only_when_all_lines_are_removed(spark):
    lines = "\n".join(map(str, range(50_000)))
    docs = make_documents_df(
        spark, [(1, f"{lines}\n{lines}"), (2, f" \n{lines}"), (3, None), (4, " ")]
    )
    assert dict(dedup_lines(docs).drop("source").collect()) == {
        1: lines,
        3: None,
        4: " ",
    }


def test_handles_empty_input(spark):
    assert remove_repeated_lines(make_documents_df(spark, [])).count() == 0


def test_duplicate_id_tie_break_is_independent_of_row_order(spark):
    rows = [(1, "a\nb\nc\nleft"), (1, "a\nb\nc\nright")]
    deduped_dfs = (
        remove_repeated_lines(make_documents_df(spark, input_rows))
        for input_rows in (rows, rows[::-1])
    )
    first, second = ({row.text for row in docs.collect()} for docs in deduped_dfs)
    assert first == second and first in ({rows[0][1], "right"}, {"left", rows[1][1]})

"""Test text metrics against a reference implementation, filter results against labels, and rule ordering."""

from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cabflow.llm import quality, queries
from cabflow.llm.quality import METRICS, RULES, Rule, TextMetrics, RuleProfile
from tests.llm.corpora import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    random_text,
    read_stored_rows,
    split_words,
)

FRAGMENTS = ["a b " * 3, "a ", "é#\n", "\x0b\n", "\x85"]


def compute_text_metrics(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = (text or "").split("\n")
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text or ""),
        sum(
            bool(split_words(line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(
            {
                i + n
                for i, ngram in enumerate(ngrams)
                if counts[ngram] > 1
                for n in range(8)
            }
        ),
    )


def get_failed_rules(text: str) -> set[str]:
    return {rule.name for rule in RULES if rule.rejects(TextMetrics(text))}


@settings(max_examples=300)
@given(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join))
def test_metrics_match_reference_for_arbitrary_text(text):
    assert tuple(
        getattr(TextMetrics(text), name) for name in METRICS
    ) == compute_text_metrics(text)


def test_base_rule_threshold_boundaries():
    assert (
        get_failed_rules(random_text(1, 19)) == {"too_short"}
        and get_failed_rules(random_text(1, 20)) == set()
    )
    repeated_template = f"{random_text(2, 15)} {{}} {random_text(2, 15)}"
    assert get_failed_rules(repeated_template.format(random_text(3, 70))) == set()
    assert get_failed_rules(repeated_template.format(random_text(3, 69))) == {
        "repeated_passages"
    }


# Each synthetic text deliberately violates exactly one rule.
@pytest.mark.parametrize(
    ("rule", "text"),
    [
        (
            "repeated_lines",
            "".join(f"{random_text(n, 9)}\nhome\nnext\n" for n in range(9)),
        ),
        (
            "repeated_words",
            " ".join(f"{word} {word}" for word in random_text(1, 30).split()),
        ),
        ("symbols", random_text(1, 30).replace(" ", " | ")),
        ("capitals", random_text(1, 30).upper()),
        ("few_letters", " ".join(f"{n * 7919}.{n}" for n in range(30))),
        (
            "word_length",
            " ".join(random_text(n, 9).replace(" ", "") for n in range(30)),
        ),
    ],
    ids=lambda value: value[:16],
)
def test_low_quality_text_fails_only_expected_rule(rule, text):
    assert get_failed_rules(text) == {rule}


def test_rules_are_ordered_by_marginal_rejections_per_second():
    rules = [
        Rule(name, bool) for name in ("idle", "slow", "overlapping", "best", "rare")
    ]
    profile = RuleProfile(
        seconds={"idle": 0.5, "slow": 100, "overlapping": 2, "best": 1, "rare": 1},
        rejections={
            frozenset({"best", "overlapping", "slow"}): 50,
            frozenset({"slow"}): 30,
            frozenset({"rare"}): 2,
            frozenset(): 900,
        },
    )
    ordered = [rule.name for rule in profile.order(rules)]
    assert ordered == ["best", "rare", "slow", "idle", "overlapping"]


def test_cascade_orders_cheap_rule_first_and_short_circuits(spark):
    docs = make_documents_df(spark, [(n, random_text(n, 5)) for n in range(30)])
    costly = Rule("costly", lambda metrics: sum(range(200_000)) > 0)
    cheap = Rule("cheap", lambda metrics: True)
    failing = Rule("failing", lambda metrics: 1 / 0)
    assert quality.plan_cascade(docs, [costly, cheap]) == [cheap, costly]
    evaluated_df = quality.apply_cascade(docs, [cheap, failing])
    assert {(row.rejected_by, row.kept) for row in evaluated_df.collect()} == {
        ("cheap", False)
    }


def test_profiling_runs_each_rule_once_per_document(spark):
    call_count = spark.sparkContext.accumulator(0)
    counting_rule = Rule("counted", lambda _: call_count.add(1))
    quality.profile_rules(
        make_documents_df(spark, [(n, random_text(n, 5)) for n in range(30)]),
        [counting_rule],
    )
    assert call_count.value == 30


def test_handles_edge_case_rows(spark):
    docs = make_documents_df(spark, make_edge_case_rows(), clash=True)
    evaluated_rows = quality.apply_cascade(docs, RULES, METRICS).collect()
    assert all(
        tuple(row[name] for name in METRICS) == compute_text_metrics(row.text)
        for row in evaluated_rows
    )
    accepted_rows = quality.keep_good_documents(docs).collect()
    assert Counter((row.doc_id, row.text) for row in accepted_rows) == Counter(
        make_edge_case_rows()[5:]
    )
    assert preserves_conflicting_columns([*evaluated_rows, *accepted_rows])
    assert quality.keep_good_documents(make_documents_df(spark, [])).count() == 0


def test_query_matches_reference_metrics_and_labels(spark, sample_dir):
    texts = dict(read_stored_rows(sample_dir, "documents", "doc_id", "text"))
    rows = {
        row.doc_id: row for row in queries.quality_verdicts(spark, sample_dir).collect()
    }
    assert {doc_id: row[1:6] for doc_id, row in rows.items()} == {
        doc_id: compute_text_metrics(text) for doc_id, text in texts.items()
    }
    assert not any(row.base_failed and row.kept for row in rows.values())
    labels = read_stored_rows(sample_dir, "labels", "doc_id", "quality")
    label_matches = [
        rows[id_].kept == label for id_, label in labels if not rows[id_].base_failed
    ]
    assert sum(label_matches) >= 0.99 * len(label_matches)

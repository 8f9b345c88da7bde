"""Quality filtering rules, evaluated as a short-circuit cascade.

A document is rejected as soon as one rule rejects it, so rule order affects the cost but never
whether a document is kept. The rules are profiled on a sample, and those with the most rejections
per second run first.
"""

import operator
import string
import time
from collections import Counter
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabflow.llm.documents import (
    pack_row,
    unpack_row,
    limit_arrow_batch_size,
    text_or_empty,
)

METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_WINDOW_WORDS = 8
_SYMBOLS = "#*$%&|<>"


class TextMetrics:
    """Lazily computed quality metrics for a single text.

    Words are delimited by ASCII whitespace.
    """

    def __init__(self, text: str):
        self.n_chars = len(text)
        self._bytes = text.encode()

    def count_of(self, ascii_characters: str) -> int:
        return len(self._bytes) - len(
            self._bytes.translate(None, ascii_characters.encode())
        )

    @cached_property
    def words(self) -> list[bytes]:
        return self._bytes.split()

    @cached_property
    def lines(self) -> list[bytes]:
        """The non-blank lines."""
        return [
            line for line in self._bytes.split(b"\n") if line and not line.isspace()
        ]

    @property
    def n_words(self) -> int:
        return len(self.words)

    @cached_property
    def word_chars(self) -> int:
        return self.n_chars - self.count_of(string.whitespace)

    @cached_property
    def n_symbols(self) -> int:
        return self.count_of(_SYMBOLS)

    @cached_property
    def n_dup_lines(self) -> int:
        """Number of non-blank lines that duplicate an earlier line."""
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def n_repeat_words(self) -> int:
        """Number of words covered by any repeated 8-gram, including its first occurrence."""
        if self.n_words <= _WINDOW_WORDS:
            return 0
        # Equal windows have equal sums of word hashes, so only matching sums need an exact check.
        prefix_sums = np.cumsum(
            np.fromiter(map(hash, self.words), np.int64, self.n_words)
        )
        window_hashes = prefix_sums[_WINDOW_WORDS - 1 :] - np.concatenate(
            [[0], prefix_sums[:-_WINDOW_WORDS]]
        )
        sorted_hashes = np.sort(window_hashes)
        duplicate_hashes = sorted_hashes[1:][sorted_hashes[1:] == sorted_hashes[:-1]]
        if not len(duplicate_hashes):
            return 0
        starts = np.flatnonzero(np.isin(window_hashes, duplicate_hashes)).tolist()
        counts = Counter(map(self._window, starts))
        covered = end = 0
        for start in starts:
            if counts[self._window(start)] > 1:
                covered += start + _WINDOW_WORDS - max(start, end)
                end = start + _WINDOW_WORDS
        return covered

    @property
    def n_echoes(self) -> int:
        """Number of words that repeat the immediately preceding word."""
        return sum(map(operator.eq, self.words, islice(self.words, 1, None)))

    def _window(self, start: int) -> bytes:
        return b" ".join(self.words[start : start + _WINDOW_WORDS])


@dataclass(frozen=True)
class Rule:
    name: str
    rejects: Callable[[TextMetrics], bool]


BASE_RULES = (
    Rule("too_short", lambda text: text.n_words < 20),
    Rule(
        "repeated_passages", lambda text: 100 * text.n_repeat_words > 30 * text.n_words
    ),
)

# No rule depends on a word list, so they apply to any language with space-delimited words.
RULES = (
    *BASE_RULES,
    Rule("repeated_lines", lambda text: 2 * text.n_dup_lines > len(text.lines)),
    Rule("repeated_words", lambda text: 3 * text.n_echoes > text.n_words),
    Rule("symbols", lambda text: 5 * text.n_symbols > text.n_words),
    Rule(
        "capitals",
        lambda text: 5 * text.count_of(string.ascii_uppercase) > 2 * text.word_chars,
    ),
    Rule(
        "few_letters",
        lambda text: 2 * text.count_of(string.digits + string.punctuation)
        > text.word_chars,
    ),
    Rule(
        "word_length",
        lambda text: not 2 * text.n_words <= text.word_chars <= 20 * text.n_words,
    ),
)


@dataclass(frozen=True)
class RuleProfile:
    """CPU time per rule and document count per set of rejecting rules, measured on a sample."""

    seconds: Mapping[str, float]
    rejections: Mapping[frozenset[str], int]

    def order(self, rules: Sequence[Rule]) -> list[Rule]:
        """Order rules greedily by rejections per second among the documents not yet rejected.

        Rules that reject no additional sample documents come last, cheapest first.
        """
        pending, remaining, ordered = list(rules), dict(self.rejections), []

        def priority(rule: Rule) -> tuple[float, float]:
            cost = max(self.seconds.get(rule.name, 0.0), 1e-9)
            return (
                sum(count for names, count in remaining.items() if rule.name in names)
                / cost,
                -cost,
            )

        while pending:
            best = max(pending, key=priority)
            pending.remove(best)
            ordered.append(best)
            remaining = {
                names: count
                for names, count in remaining.items()
                if best.name not in names
            }
        return ordered


def profile_rules(
    docs: DataFrame, rules: Sequence[Rule] = RULES, sample_size: int = 2000
) -> RuleProfile:
    """Profile each rule independently on a random sample of about ``sample_size`` documents."""

    def time_rules(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(_time_rules(rules, text)) for text in texts.to_pylist()],
            pa.list_(
                pa.struct(
                    {"rule": pa.string(), "rejects": pa.bool_(), "cost": pa.float64()}
                )
            ),
        )

    timing_udf = F.arrow_udf(
        time_rules, "array<struct<rule string, rejects boolean, cost double>>"
    )
    sample = docs.select("text").sample(
        min(1.0, sample_size / max(docs.count(), 1)), seed=0
    )
    # A deterministic UDF would also run in an inferred filter, using a second worker per task.
    outcomes = sample.select(
        timing_udf.asNondeterministic()(text_or_empty()).alias("outcomes")
    )
    rejecting_rules = F.filter("outcomes", lambda outcome: outcome["rejects"])["rule"]
    rule_stats = (
        outcomes.select(rejecting_rules.alias("rejecting"), F.inline("outcomes"))
        .groupBy("rejecting", "rule")
        .agg(F.sum("cost"), F.count("*"))
    )
    seconds, rejections = Counter(), {}
    for names, rule, cost, count in rule_stats.collect():
        seconds[rule] += cost
        rejections[frozenset(names)] = count
    return RuleProfile(seconds, rejections)


def apply_cascade(
    docs: DataFrame, cascade: Sequence[Rule], metric_names: Sequence[str] = ()
) -> DataFrame:
    """Add the requested ``TextMetrics``, ``kept``, and ``rejected_by`` (the first rejecting rule).

    Null text is treated as empty, so the default rules reject it. Each row is evaluated
    independently on its full text, so duplicate rows get the same result and empty input gives
    empty output. Existing columns with the same names are overwritten.
    """
    evaluated = _evaluate_cascade(docs, cascade, metric_names)
    fields = {name: F.col("verdict")[name] for name in (*metric_names, "rejected_by")}
    return unpack_row(evaluated, **fields, kept=F.col("verdict.rejected_by").isNull())


def plan_cascade(docs: DataFrame, rules: Sequence[Rule] = RULES) -> list[Rule]:
    """Profile the rules on a sample of ``docs`` and order them to reduce evaluation cost."""
    return profile_rules(docs, rules).order(rules)


def keep_good_documents(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return the rows that pass every rule, unchanged."""
    evaluated = _evaluate_cascade(docs, plan_cascade(docs, rules), ())
    return unpack_row(evaluated.filter(F.col("verdict.rejected_by").isNull()))


def _time_rules(rules: Sequence[Rule], text: str) -> Iterator[tuple[str, bool, float]]:
    for rule in rules:
        uncached_metrics = TextMetrics(text)
        start_time = time.thread_time()
        rejects = bool(rule.rejects(uncached_metrics))
        yield rule.name, rejects, time.thread_time() - start_time


def _evaluate_cascade(
    docs: DataFrame, cascade: Sequence[Rule], metric_names: Sequence[str]
) -> DataFrame:
    limit_arrow_batch_size(docs.sparkSession)
    arrow_type = pa.struct(
        {"rejected_by": pa.string()} | dict.fromkeys(metric_names, pa.int64())
    )

    def evaluate_text(text: TextMetrics) -> tuple:
        rejected_by = next((rule.name for rule in cascade if rule.rejects(text)), None)
        return rejected_by, *(getattr(text, name) for name in metric_names)

    def run_cascade(texts: pa.Array) -> pa.Array:
        return pa.array(
            [evaluate_text(TextMetrics(text.as_py())) for text in texts], arrow_type
        )

    schema = ", ".join(
        ["rejected_by string", *(f"{name} long" for name in metric_names)]
    )
    # Mark the UDF nondeterministic so Catalyst doesn't copy it into every filter on its result.
    cascade_udf = F.arrow_udf(run_cascade, f"struct<{schema}>").asNondeterministic()
    return pack_row(docs, verdict=cascade_udf(text_or_empty()))

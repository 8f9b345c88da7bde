"""Toxic passage detection using a maximum-scoring segment search.

Each word is scored by its toxic-to-clean log-odds, smoothed with a Dirichlet prior. Words outside
the lexicon share a slightly negative background score, so a passage scores high only where lexicon
words cluster. Passage scores are converted to p-values using the Gumbel distribution for clean
documents of the same length, and a document's evidence is summed over its significant passages.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cabflow.llm.byte_arrays import (
    iter_chunks,
    flatten_bytes,
    mask_to_spans,
    mix64,
    hash_spans,
    run_start_mask,
)
from cabflow.llm.documents import pack_row, unpack_row, text_or_empty
from cabflow.llm.minhash import MinHashConfig
from cabflow.llm.near_dedup import find_near_duplicate_groups
from cabflow.llm.segments import Gumbel, maximal_segments
from cabflow.operators.sizing import join_lookup
from cabflow.sources.filesystem import materialize

# Words too rare to score fall back to a fixed-length prefix stem, which covers inflections.
_STEM_BYTES = 5

_FOLDS = 4

_PASSAGE_TYPE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "log_odds": pa.float64(),
        "p_value": pa.float64(),
    }
)
_PREDICTION_TYPE = pa.struct(
    {"score": pa.float64(), "passages": pa.list_(_PASSAGE_TYPE)}
)
_SEGMENTS_TYPE = pa.struct({"length": pa.int64(), "scores": pa.list_(pa.float64())})


@dataclass(frozen=True)
class TrainingConfig:
    """Configuration for ``train``. The first two fields limit the data collected to the driver."""

    # Approximate number of labelled documents per class to train on, sampled by hash.
    examples_per_class: int = 20_000
    vocabulary: int = 200_000
    # Dirichlet prior: the pseudocount per token, split in proportion to class size.
    prior: float = 1.0
    # Minimum likelihood-ratio statistic and log-odds for a token to enter the lexicon.
    least_statistic: float = 10.0
    least_log_odds: float = 2.0
    # Maximum p-value for a passage to be significant.
    significance: float = 0.05


class _TokenizedTexts:
    """A batch of texts split into lowercase alphanumeric words, with word and stem hashes."""

    def __init__(self, texts: pa.Array):
        self.data, self.bounds = flatten_bytes(pc.utf8_lower(texts))
        data = self.data
        in_word = (data >= 0x80) | (data - ord("a") < 26) | (data - ord("0") < 10)
        # UTF-8 lead bytes of the two- and three-byte punctuation and symbol blocks.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            in_word[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
                False
            )
        self.starts, self.ends = mask_to_spans(in_word, self.bounds)
        self.firsts = np.searchsorted(self.starts, self.bounds)
        self.wholes = hash_spans(data, self.starts, self.ends)
        stem_ends = np.minimum(self.ends, self.starts + _STEM_BYTES)
        self.stems = ~hash_spans(data, self.starts, stem_ends)

    def tokens(self) -> tuple[np.ndarray, np.ndarray]:
        """Return text indices and token hashes for the distinct words and stems of each text."""
        text_indices = np.tile(
            np.repeat(np.arange(len(self.firsts) - 1), np.diff(self.firsts)), 2
        )
        tokens = np.concatenate([self.wholes, self.stems])
        pair_hashes = tokens + mix64(text_indices.astype(np.uint64))
        order = np.argsort(pair_hashes)
        unique_indices = order[run_start_mask(pair_hashes[order])]
        return text_indices[unique_indices], tokens[unique_indices]


@dataclass(frozen=True)
class Lexicon:
    """Sorted hashes of toxic tokens, their log-odds, and the background score for other words."""

    tokens: np.ndarray
    log_odds: np.ndarray
    ordinary: float

    def segments(
        self, words: _TokenizedTexts
    ) -> Iterator[list[tuple[int, int, float]]]:
        """Yield each text's maximal segments as (first word index, last word index, score).

        Consecutive repeats of a word add no information and get the background score.
        """
        scores = self._look_up(words.wholes)
        scores = np.where(scores > 0, scores, self._look_up(words.stems))
        is_run_start = run_start_mask(words.wholes)
        is_run_start[words.firsts[words.firsts < len(is_run_start)]] = True
        batch_hits = np.flatnonzero((scores > 0) & is_run_start)
        for hits in np.split(
            batch_hits, np.searchsorted(batch_hits, words.firsts[1:-1])
        ):
            if not len(hits):
                yield []
                continue
            # Collapse the background words between two lexicon hits into a single step.
            steps = np.empty(2 * len(hits) - 1)
            steps[::2], steps[1::2] = scores[hits], (np.diff(hits) - 1) * self.ordinary
            segments = maximal_segments(steps.tolist())
            yield [
                (hits[first // 2], hits[last // 2], score)
                for first, last, score in segments
            ]

    def _look_up(self, tokens: np.ndarray) -> np.ndarray:
        indices = (
            pc.index_in(pa.array(tokens), pa.array(self.tokens))
            .fill_null(-1)
            .to_numpy()
        )
        return np.append(self.log_odds, 0.0)[indices]


@dataclass(frozen=True)
class Calibration:
    """Maps a document's segment scores to the probability that it is toxic."""

    law: Gumbel
    significance: float
    intercept: float = 0.0
    slope: float = 0.0

    def evidence(self, scores: list[float], length: int) -> float:
        """Return log1p of the total surprisal of significant segments, or else of the best one."""
        surprisals = [self.law.surprise(score, length) for score in scores]
        significant_total = sum(
            s for s in surprisals if s >= -math.log(self.significance)
        )
        return math.log1p(max([significant_total, *surprisals]))

    def probability(self, scores: list[float], length: int) -> float:
        return float(
            _sigmoid(self.intercept + self.slope * self.evidence(scores, length))
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    calibration: Calibration

    def findings(self, texts: pa.Array) -> Iterator[tuple[float, list[tuple]]]:
        """Yield the toxicity probability and significant passages of each text."""
        for words in map(_TokenizedTexts, iter_chunks(texts)):
            lengths = np.diff(words.firsts).tolist()
            for text_index, segments in enumerate(self.lexicon.segments(words)):
                scores = [score for _, _, score in segments]
                passages = self._passages(
                    words, text_index, segments, lengths[text_index]
                )
                yield self.calibration.probability(scores, lengths[text_index]), list(
                    passages
                )

    def _passages(
        self, words: _TokenizedTexts, text_index: int, segments: list, length: int
    ) -> Iterator[tuple]:
        byte_offset = words.bounds[text_index]
        char_offset = 0
        for first, last, score in segments:
            p_value = math.exp(-self.calibration.law.surprise(score, length))
            if p_value <= self.calibration.significance:
                char_span = []
                for boundary in (words.starts[first], words.ends[last]):
                    char_offset += np.count_nonzero(
                        words.data[byte_offset:boundary] >> 6 != 0b10
                    )
                    byte_offset = boundary
                    char_span.append(char_offset)
                yield *char_span, score, p_value


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text is toxic, and its significant ``passages``.

    Each passage has zero-based character offsets ``start`` and ``end`` (exclusive), ``log_odds``
    and ``p_value``. Scoring depends only on the text. Null or empty text has no passages and is
    scored like any other text without them. Long texts are not truncated, duplicate rows get the
    same score, and existing columns with the output names are overwritten.
    """

    def find_passages(texts: pa.Array) -> pa.Array:
        return pa.array(list(model.findings(texts)), _PREDICTION_TYPE)

    predict_udf = F.arrow_udf(
        find_passages, from_arrow_type(_PREDICTION_TYPE)
    ).asNondeterministic()
    scored = pack_row(docs, finding=predict_udf(text_or_empty()))
    return unpack_row(
        scored, score=F.col("finding.score"), passages=F.col("finding.passages")
    )


def train(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on the documents whose ``doc_id`` has a ``toxic`` label of 0 or 1 in ``labels``.

    Null labels and ids are ignored, and conflicting labels resolve to 1. Each near-duplicate group
    (linked by a verified 80% shingle overlap) counts once per class. Calibration uses out-of-fold
    scores, so no example is scored by a lexicon trained on it. If there are no toxic examples,
    every text scores below 0.5.
    """
    examples, weights = _sample_examples(docs, labels, config.examples_per_class)
    *fold_lexicons, lexicon = _build_lexicons(_aggregate_token_counts(examples), config)

    def score_out_of_fold(folds: pa.Array, texts: pa.Array) -> pa.Array:
        results = [None] * len(texts)
        for fold, fold_lexicon in enumerate(fold_lexicons):
            row_indices = np.flatnonzero(folds.to_numpy() == fold)
            fold_results = (
                (length, [score for _, _, score in segments])
                for words in map(_TokenizedTexts, iter_chunks(texts.take(row_indices)))
                for length, segments in zip(
                    np.diff(words.firsts), fold_lexicon.segments(words)
                )
            )
            for row_index, result in zip(row_indices, fold_results):
                results[row_index] = result
        return pa.array(results, _SEGMENTS_TYPE)

    score_udf = F.arrow_udf(score_out_of_fold, from_arrow_type(_SEGMENTS_TYPE))
    scored = examples.select("toxic", score_udf("fold", "text").alias("found"))
    rows = sorted(map(tuple, scored.select("toxic", "found.*").collect()))
    return ToxicityModel(lexicon, _calibrate(rows, weights, config))


def _sample_examples(
    docs: DataFrame, labels: DataFrame, per_class: int
) -> tuple[DataFrame, list[float]]:
    """Return a sample (``toxic``, ``fold``, ``text``) and each class's inverse sampling rate."""
    valid_labels = labels.where(
        F.col("toxic").cast("int").isin(0, 1) & F.col("doc_id").isNotNull()
    )
    doc_labels = valid_labels.groupBy("doc_id").agg(
        F.max(F.col("toxic").cast("int")).alias("toxic")
    )
    class_counts = dict(doc_labels.groupBy("toxic").count().collect())
    weights = [max(1.0, class_counts.get(toxic, 0) / per_class) for toxic in (0, 1)]
    unit_hash = F.shiftrightunsigned(F.xxhash64("doc_id"), 12) / (1 << 52)
    sampled_labels = doc_labels.where(
        unit_hash * F.get(F.array(*map(F.lit, weights)), F.col("toxic")) < 1
    )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    # doc_id may not be unique, so assign each example a surrogate id.
    sample = materialize(
        join_lookup(texts, materialize(sampled_labels), ["doc_id"])
        .withColumn("draw", F.xxhash64("doc_id", "text"))
        .withColumn("doc_id", F.monotonically_increasing_id())
    )
    duplicate_groups = materialize(
        find_near_duplicate_groups(sample, MinHashConfig(percent=80))
    )
    representatives = (
        join_lookup(sample.drop("text"), duplicate_groups, ["doc_id"])
        .groupBy("toxic", "component_id")
        .agg(F.min_by("doc_id", "draw").alias("doc_id"))
    )
    deduped = join_lookup(
        sample, materialize(representatives.select("doc_id")), ["doc_id"], "left_semi"
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(_FOLDS)).cast("int")
    return deduped.select("toxic", fold.alias("fold"), "text"), weights


def _aggregate_token_counts(examples: DataFrame) -> DataFrame:
    """Compute document frequency per ``token`` in ``clean<fold>`` and ``toxic<fold>`` columns."""
    columns = [
        f"{label}{fold}" for label in ("clean", "toxic") for fold in range(_FOLDS)
    ]

    def count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                yield _count_batch_tokens(batch.slice(start, 1000), columns)

    schema = ", ".join(f"{name} long" for name in ["token", *columns])
    counts = examples.mapInArrow(count_tokens, schema)
    return materialize(
        counts.groupBy("token").agg(*(F.sum(name).alias(name) for name in columns))
    )


def _count_batch_tokens(examples: pa.RecordBatch, columns: list[str]) -> pa.RecordBatch:
    col_indices = examples["toxic"].to_numpy() * _FOLDS + examples["fold"].to_numpy()
    chunk_results, row_offset = [], 0
    for chunk in iter_chunks(examples["text"]):
        text_indices, tokens = _TokenizedTexts(chunk).tokens()
        chunk_results.append(
            (col_indices[row_offset + text_indices], tokens.view(np.int64))
        )
        row_offset += len(chunk)
    col_indices, tokens = map(np.concatenate, zip(*chunk_results))
    encoded = pa.array(tokens).dictionary_encode()
    size = len(encoded.dictionary)
    counts = np.bincount(
        col_indices * size + encoded.indices.to_numpy(), minlength=size * len(columns)
    )
    return pa.record_batch(
        [encoded.dictionary, *counts.reshape(len(columns), size)], ["token", *columns]
    )


def _build_lexicons(counts: DataFrame, config: TrainingConfig) -> list[Lexicon]:
    """Build one lexicon per held-out fold, followed by one trained on all folds."""

    def sum_folds(label: str, held_out_fold: int) -> Column:
        return sum(
            F.col(f"{label}{fold}") for fold in range(_FOLDS) if fold != held_out_fold
        )

    splits = [
        (sum_folds("toxic", fold), sum_folds("clean", fold))
        for fold in range(_FOLDS + 1)
    ]
    totals = counts.agg(
        *(F.array(F.sum(toxic), F.sum(clean)) for toxic, clean in splits)
    ).first()
    totals = [((toxic or 0) + 1, (clean or 0) + 1) for toxic, clean in totals]

    def score_token(toxic: Column, clean: Column, toxic_share: float) -> Column:
        """Return the token's log-odds, or 0 if below the likelihood-ratio or log-odds threshold."""
        toxic_rate = toxic / toxic_share
        clean_rate = clean / (1 - toxic_share)
        log_odds = F.log((toxic_rate + config.prior) / (clean_rate + config.prior))
        llr_terms = (
            F.coalesce(observed * F.log(F.try_divide(rate, toxic + clean)), F.lit(0.0))
            for observed, rate in ((toxic, toxic_rate), (clean, clean_rate))
        )
        is_significant = 2 * sum(llr_terms) >= config.least_statistic
        return F.when(
            is_significant & (log_odds >= config.least_log_odds), log_odds
        ).otherwise(0.0)

    scores = (
        score_token(*split, toxic / (toxic + clean))
        for split, (toxic, clean) in zip(splits, totals)
    )
    toxic, clean = splits[-1]
    rows = (
        counts.select(
            "token", F.array(*scores).alias("scores"), toxic.alias("toxic"), clean
        )
        .where(F.array_max("scores") > 0)
        .orderBy(F.desc("toxic"), "token")
        .limit(config.vocabulary)
        .collect()
    )
    tokens = np.array([row[0] for row in rows], np.int64).view(np.uint64)
    log_odds = np.array([row[1] for row in rows]).reshape(len(rows), len(splits))
    lexicon_counts = np.array([row[2:] for row in rows]).reshape(len(rows), 2)[
        log_odds[:, -1] > 0
    ]
    background_toxic, background_clean = 1 - lexicon_counts.sum(axis=0) / totals[-1]
    background_score = min(math.log(background_toxic / background_clean), -1e-3)
    return [
        Lexicon(tokens[col > 0], col[col > 0], background_score) for col in log_odds.T
    ]


def _calibrate(
    rows: list[tuple], class_weights: list[float], config: TrainingConfig
) -> Calibration:
    """Fit a Gumbel distribution to clean examples, then a logistic regression on the evidence."""
    labels = np.array([toxic for toxic, _, _ in rows], int)
    lengths = np.array([length for _, length, _ in rows], float)
    max_scores = np.array([max(scores, default=0.0) for _, _, scores in rows])
    null_dist = Gumbel.fit(
        max_scores[labels == 0], lengths[labels == 0], config.least_log_odds
    )
    calibration = Calibration(null_dist, config.significance)

    evidence = [calibration.evidence(scores, length) for _, length, scores in rows]
    features = np.column_stack([np.ones(len(rows)), evidence])
    weights = np.array(class_weights)[labels]
    # Weak L2 regularization toward always predicting clean keeps the fit finite on separable data.
    prior_coefs = np.array([-1.0, 0.0])
    l2_penalty = 0.01
    coefs = prior_coefs
    for _ in range(100):
        probs = _sigmoid(features @ coefs)
        gradient = features.T @ (weights * (labels - probs)) - l2_penalty * (
            coefs - prior_coefs
        )
        hessian = (
            features.T * (weights * probs * (1 - probs))
        ) @ features + l2_penalty * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        coefs = coefs + step / max(1.0, np.abs(step).max())
    return replace(
        calibration, intercept=float(coefs[0]), slope=max(0.0, float(coefs[1]))
    )


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2

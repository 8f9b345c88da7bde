"""Maximal scoring segments of a sequence and their statistical significance."""

import math
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class _Candidate(NamedTuple):
    first: int
    last: int
    total_before: float
    total_after: float
    # Index of the nearest earlier candidate with a lower total_before, or -1 if there is none.
    lower: int


def maximal_segments(scores: Iterable[float]) -> list[tuple[int, int, float]]:
    """Return the first index, last index and sum of every maximal scoring segment.

    These are the highest-scoring segment and, recursively, the highest-scoring segments on either
    side of it, as long as their sums are positive. Uses the single-pass, linear-time algorithm of
    Ruzzo and Tompa (1999).
    """
    candidates: list[_Candidate] = []
    total = 0.0
    for index, score in enumerate(scores):
        first, total_before = index, total
        total += score
        if score <= 0:
            continue
        lower = len(candidates) - 1
        while True:
            while lower >= 0 and candidates[lower].total_before >= total_before:
                lower = candidates[lower].lower
            if lower < 0 or candidates[lower].total_after >= total:
                break
            merged = candidates[lower]
            del candidates[lower:]
            first = merged.first
            total_before = merged.total_before
            lower = merged.lower
        candidates.append(_Candidate(first, index, total_before, total, lower))
    return [
        (seg.first, seg.last, seg.total_after - seg.total_before) for seg in candidates
    ]


@dataclass(frozen=True)
class Gumbel:
    """Null distribution of a sequence's maximum segment score (Karlin and Altschul, 1990).

    Among ``n`` items, ``rate * n * exp(-decay * s)`` segments are expected to score ``s`` or more.
    """

    rate: float
    decay: float

    @classmethod
    def fit(
        cls, best_scores: np.ndarray, lengths: np.ndarray, floor: float
    ) -> "Gumbel":
        """Fit by maximum likelihood. A best score of 0 means the sequence has no segment.

        ``floor`` is the minimum possible segment score. A pseudo-observation is added at that
        score so the fit is defined even with no segments. The decay is capped at 1: exact log-odds
        decay at that rate, and estimated ones can only decay more slowly.
        """
        best_scores, lengths = np.append(best_scores, floor), np.append(lengths, 1.0)
        hits = np.count_nonzero(best_scores)
        thresholds = np.maximum(best_scores, floor)
        decays = np.geomspace(0.01, 1.0, 200)
        rates = np.array(
            [hits / (lengths * np.exp(-decay * thresholds)).sum() for decay in decays]
        )
        best_index = np.argmax(
            hits * np.log(rates * decays) - decays * best_scores.sum()
        )
        return cls(float(rates[best_index]), float(decays[best_index]))

    def surprise(self, score: float, length: int) -> float:
        """Return the negative log p-value of a segment score in a sequence of ``length`` items."""
        log_expected = math.log(self.rate * length) - self.decay * score
        if log_expected < -30:
            return -log_expected
        return -math.log(-math.expm1(-math.exp(log_expected)))

"""Shingling, MinHash signatures, and an inverted-index similarity join within one block."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cabflow.llm.byte_arrays import (
    iter_chunks,
    concat_aranges,
    flatten_bytes,
    mask_to_spans,
    mix64,
    hash_spans,
    run_start_mask,
)

_SHINGLE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class MinHashConfig:
    """Settings for matching texts whose shingles have a Jaccard similarity of at least ``percent``.

    ``coordinates`` is the signature length. ``miss`` bounds the false negative probability for a
    pair exactly at the threshold; more similar pairs are missed far less often.
    """

    percent: int = 80
    shingle_words: int = 5
    coordinates: int = 96
    miss: float = 1e-6

    @cached_property
    def matches(self) -> int:
        """Minimum number of matching coordinates for a pair to get an exact comparison."""
        n, p = self.coordinates, self.percent / 100
        cdf = accumulate(
            math.comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n + 1)
        )
        return max(1, sum(probability <= self.miss for probability in cdf))

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted 64-bit hashes, after ASCII lowercasing.

        A text shorter than ``shingle_words`` has one shingle, and a text without words has none.
        """
        padding = self.shingle_words - 1
        for chunk in iter_chunks(texts):
            data, bounds = flatten_bytes(pc.ascii_lower(chunk))
            starts, ends = mask_to_spans(
                (data != 0x20) & ((data < 0x09) | (data > 0x0D)), bounds
            )
            counts = np.diff(np.searchsorted(starts, bounds))
            offsets = np.cumsum(counts + padding) - (counts + padding)
            words = np.zeros(len(starts) + padding * (len(chunk) + 1), np.uint64)
            words[np.repeat(offsets, counts) + concat_aranges(counts)] = hash_spans(
                data, starts, ends
            )
            shingles = np.zeros(len(words) - padding, np.uint64)
            for pos, multiplier in enumerate(_odd_multipliers(self.shingle_words)):
                shingles += words[pos : pos + len(shingles)] * multiplier
            shingles = mix64(shingles)
            for offset, count in zip(offsets.tolist(), counts.tolist()):
                doc_shingles = np.sort(
                    shingles[offset : offset + min(count, max(count - padding, 1))]
                )
                yield doc_shingles[run_start_mask(doc_shingles)]

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature, hashing each coordinate with its minimum shingle."""
        if not len(shingles):
            return np.zeros(0, np.int64)
        min_shingles = shingles[:0]
        for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
            candidates = np.concatenate(
                [min_shingles, shingles[start : start + _SHINGLE_BATCH_SIZE]]
            )
            min_shingles = candidates[
                (self._rankings * candidates.astype(np.uint32)).argmin(axis=1)
            ]
        return (min_shingles * self._coordinate_keys).view(np.int64)

    @cached_property
    def _coordinate_keys(self) -> np.ndarray:
        return _odd_multipliers(self.coordinates)

    @cached_property
    def _rankings(self) -> np.ndarray:
        return self._coordinate_keys.astype(np.uint32)[:, None]


def _odd_multipliers(count: int) -> np.ndarray:
    """Return fixed pseudorandom odd multipliers, which permute hashes without collisions."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | 1


class BlockIndex:
    """An inverted index from each (coordinate, value) pair to the block members that have it."""

    def __init__(self, shingle_sets: Sequence[np.ndarray], config: MinHashConfig):
        self._likeness = config
        self._signatures = np.stack(
            [config.signature(shingles) for shingles in shingle_sets]
        )
        _, list_ids, self._list_sizes = np.unique(
            self._signatures, return_inverse=True, return_counts=True
        )
        self._lists = list_ids.reshape(self._signatures.shape).astype(np.int32)
        self._list_starts = np.cumsum(self._list_sizes) - self._list_sizes
        self._postings = (
            np.argsort(list_ids, axis=None, kind="stable") // config.coordinates
        )

        # Map shingles to dense ids and drop those that occur in only one member.
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        _, shingle_ids, doc_freqs = np.unique(
            np.concatenate(shingle_sets), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs[shingle_ids] > 1
        starts = np.cumsum(self._sizes) - self._sizes
        self._shared_sizes = np.add.reduceat(is_shared, starts, dtype=np.int64)
        self._shared = np.split(
            shingle_ids[is_shared], np.cumsum(self._shared_sizes)[:-1]
        )
        self._marks = np.zeros(len(doc_freqs), bool)

    def links(
        self, probe_mask: np.ndarray, target_mask: np.ndarray, labels: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        """Yield enough edges between the masked probes and targets to connect all matching pairs.

        Members with the same component label are already connected and are not compared. Each edge
        merges two components, so a near-duplicate cluster costs about one comparison per member.
        """
        target_mask = target_mask.copy()
        labels = labels.copy()
        for probe in np.flatnonzero(probe_mask):
            target_mask[probe] = False
            candidates = self._colliding(probe, target_mask & (labels != labels[probe]))
            if len(candidates):
                neighbors = candidates[self._confirmed(probe, candidates)]
                merged_labels, first_indexes = np.unique(
                    labels[neighbors], return_index=True
                )
                labels[np.isin(labels, merged_labels)] = labels[probe]
                yield from ((probe, neighbor) for neighbor in neighbors[first_indexes])

    def _colliding(self, probe: int, eligible: np.ndarray) -> np.ndarray:
        """Return the eligible members that match the probe in enough coordinates.

        Any such member is in at least one of the probe's shortest posting lists (the prefix), so
        only those are merged. The long lists are not scanned: only candidates that can still reach
        the threshold are looked up in them (Li, Lu and Lu, 2008).
        """
        min_matches = self._likeness.matches
        list_ids = self._lists[probe]
        max_overlap = np.minimum(self._shared_sizes, self._shared_sizes[probe])
        eligible = eligible & self._similar(
            max_overlap, self._sizes + self._sizes[probe]
        )
        if not eligible.any():
            return np.zeros(0, np.int64)

        by_size = np.argsort(self._list_sizes[list_ids], kind="stable")
        prefix, suffix = np.split(by_size, [len(list_ids) - min_matches + 1])
        starts = self._list_starts[list_ids[prefix]]
        sizes = self._list_sizes[list_ids[prefix]]
        postings = self._postings[np.repeat(starts, sizes) + concat_aranges(sizes)]
        counts = np.bincount(postings, minlength=len(eligible))
        candidates = np.flatnonzero(eligible & (counts > 0))
        counts = counts[candidates]
        while len(suffix) and len(candidates):
            batch, suffix = suffix[:24], suffix[24:]
            counts += (self._lists[candidates[:, None], batch] == list_ids[batch]).sum(
                axis=1
            )
            can_match = counts + len(suffix) >= min_matches
            candidates = candidates[can_match]
            counts = counts[can_match]
        return candidates

    def _confirmed(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates that match the probe by exact Jaccard similarity."""
        self._marks[self._shared[probe]] = True
        hits = self._marks[
            np.concatenate([self._shared[member] for member in candidates.tolist()])
        ]
        self._marks[self._shared[probe]] = False
        sizes = self._shared_sizes[candidates]
        overlap = np.add.reduceat(hits, np.cumsum(sizes) - sizes, dtype=np.int64)
        return self._similar(overlap, self._sizes[candidates] + self._sizes[probe])

    def _similar(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self._likeness.percent * (size_sum - overlap)

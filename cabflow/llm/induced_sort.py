"""Suffix array and longest common prefix (LCP) construction for one shard, by induced sorting.

This implements SA-IS (Nong, Zhang and Chan, 2009) in its external-memory form (Bingmann, Fischer
and Osipov, 2013). A suffix is *S-type* (``rises``) if it is smaller than the next suffix and
*L-type* otherwise. An *LMS* suffix (``is_valley``) is an S-type suffix preceded by an L-type one.
Given the sorted LMS suffixes, an ascending pass sorts the L-type suffixes and a descending pass
sorts the S-type ones. The LMS suffixes are themselves sorted by ranking the LMS substrings and
recursing on the reduced string of ranks.

Each pass reads suffixes from a disk-backed queue and streams its output, so neither the suffix
array nor the LCP array is ever fully in memory. The text at each recursion level is held in memory.
"""

from collections.abc import Iterable, Iterator
from contextlib import closing

import numpy as np

from cabflow.llm.byte_arrays import concat_aranges, run_start_mask
from cabflow.llm.suffix_queue import SpillConfig, SuffixQueue

# Sorted suffix positions, and the LCP length of each suffix with its predecessor.
Batch = tuple[np.ndarray, np.ndarray]

# LCP lengths are stored in a single byte.
MAX_DEPTH = 254

_BATCH = 1 << 16


def sort_suffixes(
    symbols: np.ndarray, max_lcp: int, spill: SpillConfig
) -> Iterator[Batch]:
    """Stream all suffixes in descending order, with LCP lengths capped at ``max_lcp``."""
    if not len(symbols):
        return iter(())
    text = _RecursionLevel(symbols, spill)
    return text.induce(text.sorted_valleys(max_lcp), max_lcp)


class _RecursionLevel:
    """The text and suffix types at one level of the SA-IS recursion."""

    def __init__(self, symbols: np.ndarray, spill: SpillConfig):
        self.symbols, self.spill = symbols, spill
        self.alphabet = int(symbols.max()) + 1
        self.rises = np.zeros(len(symbols), bool)
        # Length of the run of equal symbols starting at each position.
        self.repeats = np.ones(len(symbols), np.uint8)
        for end in range(len(symbols), 1, -_BATCH):
            self._classify(max(0, end - 1 - _BATCH), end)
        self.is_valley = np.append(False, self.rises[1:] > self.rises[:-1])

    def _classify(self, start: int, end: int) -> None:
        """Compute suffix types and run lengths for a range whose last position is already known."""
        symbols = self.symbols[start:end]
        run_ends = np.append(
            np.flatnonzero(symbols[:-1] != symbols[1:]), len(symbols) - 1
        )
        lengths = np.diff(run_ends, prepend=-1)
        is_s_type = np.append(
            symbols[run_ends[:-1]] < symbols[run_ends[:-1] + 1], self.rises[end - 1]
        )
        run_ends[-1] += int(self.repeats[end - 1]) - 1
        self.rises[start:end] = np.repeat(is_s_type, lengths)
        repeats = np.repeat(run_ends, lengths) + 1 - np.arange(len(symbols))
        self.repeats[start:end] = np.minimum(repeats, MAX_DEPTH)

    def histogram(self, mask: np.ndarray) -> np.ndarray:
        """Count the suffixes selected by ``mask``, grouped by first symbol."""
        counts = np.zeros(self.alphabet, np.int64)
        np.add.at(counts, self.symbols[mask], 1)
        return counts

    def induce(self, lms_batches: Iterable[Batch], max_lcp: int) -> Iterator[Batch]:
        """Induce all suffixes in descending order from LMS suffixes in the same order."""

        def filter_l_type(batches: Iterable[Batch]) -> Iterator[Batch]:
            for suffixes, lcp in batches:
                is_l_type = ~self.rises[suffixes]
                yield suffixes[is_l_type], lcp[is_l_type]

        return _induce_pass(
            self,
            filter_l_type(_induce_pass(self, lms_batches, max_lcp, True)),
            max_lcp,
            False,
        )

    def sorted_valleys(self, max_lcp: int) -> Iterator[Batch]:
        """Yield LMS suffixes in descending order, with LCPs derived from the reduced string."""
        lms_positions = np.flatnonzero(self.is_valley).astype(np.int32)
        if not len(lms_positions):
            return
        ranks = self._name_stretches(lms_positions)
        if ranks.max() + 1 < len(ranks):
            sorted_batches = sort_suffixes(ranks, max_lcp, self.spill)
        else:
            sorted_batches = _with_zero_lcp(np.argsort(ranks)[::-1])

        prev_suffix = len(self.symbols)
        for lms_indexes, reduced_lcp in sorted_batches:
            suffixes = lms_positions[lms_indexes]
            known_lcp = np.minimum(
                lms_positions[lms_indexes + reduced_lcp] - suffixes, max_lcp
            )
            predecessors = np.append(prev_suffix, suffixes[:-1])
            prev_suffix = suffixes[-1]
            yield suffixes, self._extend(suffixes, predecessors, known_lcp, max_lcp)

    def _name_stretches(self, lms_positions: np.ndarray) -> np.ndarray:
        """Rank each LMS substring, which spans from one LMS position to the next, inclusive.

        Inducing from LMS suffixes ordered only by their first symbol sorts the LMS substrings.
        """
        lms_by_symbol = lms_positions[
            np.argsort(self.symbols[lms_positions], kind="stable")[::-1]
        ]
        # The last LMS substring reaches the end of the text, so it is always unique.
        lengths = np.append(np.diff(lms_positions) + 1, 0)
        lms_cumsum = np.cumsum(self.is_valley, dtype=np.int32)
        ranks = np.empty(len(lms_positions), np.int32)
        num_distinct, prev_start, prev_length = 0, 0, -1
        for suffixes, _ in self.induce(_with_zero_lcp(lms_by_symbol), 0):
            starts = suffixes[self.is_valley[suffixes]]
            if not len(starts):
                continue
            lms_indexes = lms_cumsum[starts] - 1
            batch_lengths = lengths[lms_indexes]
            predecessors = np.append(prev_start, starts[:-1])
            is_new = batch_lengths != np.append(prev_length, batch_lengths[:-1])
            compare_lengths = np.where(is_new, 0, batch_lengths)
            pair_ids = np.repeat(np.arange(len(starts)), compare_lengths)
            offsets = concat_aranges(compare_lengths)
            differs = (
                self.symbols[starts[pair_ids] + offsets]
                != self.symbols[predecessors[pair_ids] + offsets]
            )
            is_new[pair_ids[differs]] = True
            ranks[lms_indexes] = num_distinct + np.cumsum(is_new)
            num_distinct = ranks[lms_indexes[-1]]
            prev_start = starts[-1]
            prev_length = batch_lengths[-1]
        return num_distinct - ranks

    def _extend(
        self,
        suffixes: np.ndarray,
        predecessors: np.ndarray,
        lcp: np.ndarray,
        max_lcp: int,
    ) -> np.ndarray:
        """Extend known LCPs one symbol at a time into the first mismatching LMS substring."""
        limits = np.minimum(
            len(self.symbols) - np.maximum(suffixes, predecessors), max_lcp
        )
        active = np.flatnonzero(lcp < limits)
        while len(active):
            offsets = lcp[active]
            matches = (
                self.symbols[suffixes[active] + offsets]
                == self.symbols[predecessors[active] + offsets]
            )
            active = active[matches]
            lcp[active] += 1
            active = active[lcp[active] < limits[active]]
        return lcp.astype(np.uint8)


def _induce_pass(
    text: _RecursionLevel, seeds: Iterable[Batch], max_lcp: int, ascending: bool
) -> Iterator[Batch]:
    """Pop each suffix ``i`` in order, and push suffix ``i - 1`` if this pass induces its type.

    The ascending pass induces L-type suffixes from LMS seeds. The descending pass induces S-type
    suffixes from L-type seeds. Seeds arrive in the opposite order to the pass. Within each
    first-symbol bucket, induced suffixes are visited before seeds.
    """
    symbols = text.symbols
    is_induced, is_seed = (
        (~text.rises, text.is_valley) if ascending else (text.rises, ~text.rises)
    )
    induced_counts = text.histogram(is_induced)
    seed_counts = text.histogram(is_seed)
    direction = 1 if ascending else -1
    induced_cumsum = np.cumsum(induced_counts[::direction])[::direction]
    seed_offsets = np.cumsum(seed_counts[::direction])[::direction] - seed_counts
    free_slots = induced_cumsum - induced_counts + seed_offsets
    remaining_seeds = int(seed_counts.sum())
    size = remaining_seeds + int(induced_counts.sum())
    is_source = np.append(False, is_induced[:-1])

    with closing(SuffixQueue(size, text.spill)) as queue:
        lcp_tracker = _LcpTracker(text, is_induced, max_lcp)
        for suffixes, lcp in _shift_lcp(seeds):
            seed_ranks = np.arange(
                remaining_seeds - 1, remaining_seeds - 1 - len(suffixes), -1
            )
            remaining_seeds -= len(suffixes)
            buckets = symbols[suffixes]
            first_in_bucket = np.flatnonzero(seed_ranks == seed_offsets[buckets])
            lcp[first_in_bucket] = lcp_tracker.across_seam(suffixes[first_in_bucket])
            queue.push(seed_ranks + induced_cumsum[buckets], suffixes, lcp)
        if ascending:
            # The empty suffix sorts first and induces the last suffix of the text.
            last_suffix = np.array([len(symbols) - 1])
            queue.push(
                free_slots[symbols[last_suffix]], last_suffix, np.zeros(1, np.uint8)
            )
            free_slots[symbols[last_suffix]] += 1
            lcp_tracker.start_from_empty(symbols[-1])

        output_buffer, num_emitted = [], 0
        while queue.popped < size:
            suffixes, lcp = queue.pop()
            sources = is_source[suffixes].nonzero()[0]
            induced_suffixes = suffixes[sources] - 1
            buckets = symbols[induced_suffixes]
            order = buckets.argsort(kind="stable")
            buckets, indexes = buckets[order], np.arange(len(order))
            is_bucket_start = run_start_mask(buckets)
            slots = (
                free_slots[buckets]
                + indexes
                - np.maximum.accumulate(indexes * is_bucket_start)
            )
            np.add.at(free_slots, buckets, 1)
            induced_lcp = lcp_tracker.induced(
                lcp, sources[order], buckets, is_bucket_start
            )
            queue.push(slots, induced_suffixes[order], induced_lcp)

            output_buffer.append((suffixes, lcp))
            if queue.popped - num_emitted >= _BATCH or queue.popped == size:
                yield tuple(np.concatenate(column) for column in zip(*output_buffer))
                output_buffer, num_emitted = [], queue.popped


class _LcpTracker:
    """Computes LCPs during one induction pass (Fischer, 2011). Disabled if ``max_lcp`` is 0."""

    def __init__(self, text: _RecursionLevel, is_induced: np.ndarray, max_lcp: int):
        self._text = text
        self._depth = max_lcp
        self._swept = 0
        # For each bucket, the slot after the suffix that most recently induced into it.
        self._since = np.full(text.alphabet, -1, np.int64)
        # For each length, the most recent slot with an LCP of at most that length.
        self._last_at_most = np.full(max_lcp + 1, -1, np.int64)
        self._longest_run = np.zeros(text.alphabet, np.uint8)
        if max_lcp:
            np.maximum.at(
                self._longest_run, text.symbols[is_induced], text.repeats[is_induced]
            )

    def start_from_empty(self, bucket: int) -> None:
        self._since[bucket] = 0

    def across_seam(self, seeds: np.ndarray) -> np.ndarray:
        """Return the LCP between each bucket's first seed and its last induced suffix.

        Their common prefix can only be a run of the bucket's symbol.
        """
        longest_runs = self._longest_run[self._text.symbols[seeds]]
        return np.minimum(
            np.minimum(longest_runs, self._text.repeats[seeds]), self._depth
        )

    def induced(
        self,
        lcp: np.ndarray,
        sources: np.ndarray,
        buckets: np.ndarray,
        is_bucket_start: np.ndarray,
    ) -> np.ndarray:
        """Compute the LCPs of newly induced suffixes and advance past the current batch.

        The LCP of adjacent suffixes in a bucket is one plus the minimum LCP between their sources.
        ``sources`` holds indexes into the batch's ``lcp`` array, grouped by target bucket.
        """
        if not self._depth:
            return np.zeros(len(sources), np.uint8)
        starts = np.zeros_like(sources)
        starts[1:] = sources[:-1] + 1
        starts[is_bucket_start] = 0
        min_lcp = _range_minima(lcp, starts, sources)

        start_slots = self._since[buckets[is_bucket_start]]
        min_lcp[is_bucket_start] = np.minimum(
            min_lcp[is_bucket_start], self._last_at_most.searchsorted(start_slots)
        )
        induced_lcp = np.minimum(min_lcp + 1, self._depth)
        induced_lcp[is_bucket_start] *= start_slots >= 0

        np.maximum.at(self._since, buckets, sources + (self._swept + 1))
        np.maximum.at(
            self._last_at_most, lcp, np.arange(self._swept, self._swept + len(lcp))
        )
        np.maximum.accumulate(self._last_at_most, out=self._last_at_most)
        self._swept += len(lcp)
        return induced_lcp


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum value in each inclusive range, using a sparse table."""
    table = np.empty((len(values).bit_length(), len(values)), values.dtype)
    table[0] = row = values
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        row = np.minimum(row[:-half], row[half:], out=table[level, : len(row) - half])
    levels = np.frexp(ends - starts + 1)[1] - 1
    return np.minimum(table[levels, starts], table[levels, ends + 1 - (1 << levels)])


def _shift_lcp(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Shift LCPs so that each refers to the suffix's successor instead of its predecessor."""
    carry = np.zeros(0, np.int32)
    for suffixes, lcp in batches:
        if len(suffixes):
            yield np.append(carry, suffixes[:-1]), lcp[1 - len(carry) :]
            carry = suffixes[-1:]
    yield carry, np.zeros(len(carry), np.uint8)


def _with_zero_lcp(suffixes: np.ndarray) -> Iterator[Batch]:
    for start in range(0, len(suffixes), _BATCH):
        batch = suffixes[start : start + _BATCH]
        yield batch, np.zeros(len(batch), np.uint8)

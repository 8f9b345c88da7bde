"""Disk-backed priority queue for induced suffix sorting."""

import uuid
from collections import defaultdict
from contextlib import suppress
from dataclasses import dataclass

import numpy as np
from pyarrow.fs import FileSystem

from cabflow.llm.byte_arrays import run_start_mask

_ENTRY_DTYPE = np.dtype(
    [("slot", np.int32), ("suffix", np.int32), ("common", np.uint8)]
)
_MAX_BATCH_SIZE = 1 << 16


@dataclass(frozen=True)
class SpillConfig:
    """Spill settings: keep about ``2 * tuples`` entries in memory and the rest under ``uri``."""

    uri: str
    tuples: int


class SuffixQueue:
    """Priority queue of suffixes and their longest common prefix (LCP) lengths, ordered by slot.

    Every slot below ``size`` is pushed exactly once, so no priority comparisons are needed. Slots
    are divided into pages, and the current page is an in-memory array. Entries for later pages are
    buffered and spilled to a file, grouped by page, whenever the buffer is full.
    """

    def __init__(self, size: int, spill: SpillConfig):
        self._size = size
        self._spill = spill
        self._page_size = min(size, spill.tuples)
        self._suffixes = np.full(self._page_size, -1, np.int32)
        self._common = np.zeros(self._page_size, np.uint8)
        self._page_start, self._lookahead = 0, 256
        self._waiting = defaultdict(list)
        self._waiting_count = 0
        self._files, self._extents = [], defaultdict(list)
        self.popped = 0

    def push(self, slots: np.ndarray, suffixes: np.ndarray, lcp: np.ndarray) -> None:
        page_end = self._page_start + self._page_size
        if page_end < self._size and (is_deferred := slots >= page_end).any():
            self._defer(slots[is_deferred], suffixes[is_deferred], lcp[is_deferred])
            slots = slots[~is_deferred]
            suffixes = suffixes[~is_deferred]
            lcp = lcp[~is_deferred]
        page_offsets = slots - self._page_start
        self._suffixes[page_offsets] = suffixes
        self._common[page_offsets] = lcp

    def pop(self) -> tuple[np.ndarray, np.ndarray]:
        """Pop the next batch of entries, stopping before any slot that has not been pushed yet."""
        if self.popped == self._page_start + self._page_size:
            self._turn_page()
        start = self.popped - self._page_start
        missing = self._suffixes[start : start + self._lookahead] < 0
        count = int(missing.argmax()) or len(missing)
        self._lookahead = min(_MAX_BATCH_SIZE, 256 + 4 * count)
        self.popped += count
        return (
            self._suffixes[start : start + count],
            self._common[start : start + count],
        )

    def close(self) -> None:
        """Delete this queue's spill files."""
        for fs, path in self._files:
            with suppress(FileNotFoundError):
                fs.delete_file(path)

    def _defer(self, slots: np.ndarray, suffixes: np.ndarray, lcp: np.ndarray) -> None:
        pages = slots // self._page_size
        order = np.argsort(pages, kind="stable")
        entries = np.empty(len(slots), _ENTRY_DTYPE)
        pages = pages[order]
        for name, values in zip(_ENTRY_DTYPE.names, (slots, suffixes, lcp)):
            entries[name] = values[order]
        starts = np.flatnonzero(run_start_mask(pages)).tolist()
        for start, end in zip(starts, [*starts[1:], len(entries)]):
            self._waiting[int(pages[start])].append(entries[start:end].tobytes())
        self._waiting_count += len(entries)
        if self._waiting_count >= self._spill.tuples:
            self._write_out()

    def _write_out(self) -> None:
        spill_file = fs, path = FileSystem.from_uri(
            f"{self._spill.uri}/{uuid.uuid4().hex}.queue"
        )
        self._files.append(spill_file)
        offset = 0
        with fs.open_output_stream(path) as stream:
            for page, chunks in self._waiting.items():
                length = stream.write(b"".join(chunks))
                self._extents[page].append((spill_file, length, offset))
                offset += length
        self._waiting.clear()
        self._waiting_count = 0

    def _turn_page(self) -> None:
        self._page_start += self._page_size
        self._suffixes = np.full(self._page_size, -1, np.int32)
        self._common = np.zeros(self._page_size, np.uint8)
        page = self._page_start // self._page_size
        chunks = self._waiting.pop(page, [])
        self._waiting_count -= sum(map(len, chunks)) // _ENTRY_DTYPE.itemsize
        for (fs, path), length, offset in self._extents.pop(page, []):
            with fs.open_input_file(path) as stream:
                chunks.append(stream.read_at(length, offset))
        entries = np.frombuffer(b"".join(chunks), _ENTRY_DTYPE)
        self.push(entries["slot"], entries["suffix"], entries["common"])

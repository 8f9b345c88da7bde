"""Exact substring deduplication with suffix arrays (based on Lee et al., 2022).

A *window* is a substring of ``length`` bytes. A single suffix array can't cover a large corpus, so
windows are partitioned into shards such that identical windows are always co-located:

1. A window's *anchor* is its minimizer: the minimum hash of its shorter substrings. A window whose
   anchor occurs only once in the corpus can't be a duplicate and is skipped.
2. The remaining windows are partitioned by ``home``, a key derived from one of the locations of
   their anchor. Consecutive windows of a repeated passage share this key, so they are shuffled as
   a single *piece* of text.
3. A hot (``crowded``) anchor is its own partition key. Its pieces are deduplicated before
   sharding, as are identical documents. If its distinct pieces are still too large for a shard,
   they are exploded into individual windows and distributed across all tasks.

Each shard's suffixes are then sorted with an external induced sort. Adjacent suffixes with a common
prefix of ``length`` bytes are identical windows, and all but the earliest are removed.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cabflow.llm.byte_arrays import (
    iter_chunks,
    flatten_bytes,
    mask_to_spans,
    sliding_uint64,
    mix64,
    run_start_mask,
)
from cabflow.llm.documents import (
    pack_row,
    document_key,
    join_documents,
    unpack_row,
    text_or_empty,
)
from cabflow.llm.induced_sort import MAX_DEPTH, Batch, sort_suffixes
from cabflow.llm.suffix_queue import SpillConfig
from cabflow.operators.sizing import join_lookup
from cabflow.sources.filesystem import (
    Folder,
    materialize,
    materialize_and_clean_up,
    new_work_folder,
)

# Number of windows scanned for anchors at a time, so a hash's position fits in its low bits.
_STRIDE = 1 << 16
_POSITION_MASK = np.uint64(2 * _STRIDE - 1)

# Bytes of text per batch in which anchors are counted before the shuffle.
_BATCH_BYTES = 8 << 20

# Long documents are split into buckets of this size, each with its own partition key.
_BUCKET_BYTES = 1 << 16


@dataclass(frozen=True)
class SubstringDedupConfig:
    """Deduplication settings. Only ``length`` affects the result; the rest tune execution."""

    length: int = 100
    # An anchor is treated as a hot key if it occurs more often than this.
    crowd: int = 32
    shard_bytes: int = 4 << 20
    queue_tuples: int = 1 << 22

    def __post_init__(self):
        if not 8 <= self.length <= MAX_DEPTH:
            raise ValueError(f"length must lie between 8 and {MAX_DEPTH}")

    @property
    def anchor_bytes(self) -> int:
        """A power of two near ``length / 3``, so chance matches are rare and anchors are sparse."""
        return 1 << max(3, (self.length // 3).bit_length() - 1)


def remove_repeated_substrings(
    docs: DataFrame, config: SubstringDedupConfig = SubstringDedupConfig()
) -> DataFrame:
    """Remove every byte covered by a window that duplicates an earlier window.

    Windows are ordered by document, then by offset. They may overlap, never cross documents, and
    are matched against the original input. Adds ``removed_spans``, the maximal ranges of removed
    UTF-8 bytes as ``start`` and exclusive ``end``, and ``kept_bytes``, which is binary because a
    span may end inside a character.

    Null text is treated as empty. Rows with the same id and text count as one document and are not
    deduplicated against each other. Different texts with the same id are ordered by ascending
    hash, and null ids sort last. Long texts are split across shards. Existing columns with the
    same names are overwritten, and empty input gives empty output.
    """
    keyed = pack_row(docs, doc=document_key(), data=text_or_empty().cast("binary"))
    texts = keyed.select("doc", "data").filter(F.length("data") >= config.length)
    spans = materialize_and_clean_up(
        docs.sparkSession,
        lambda: _merge_into_spans(_find_repeated_windows(texts, config), config.length),
    )
    empty_spans = F.array().cast(spans.schema["removed_spans"].dataType)
    joined = join_documents(keyed, spans, "left")
    removed = F.coalesce("removed_spans", empty_spans)
    remove_spans_udf = F.arrow_udf(_remove_spans, "binary")
    return unpack_row(
        joined, removed_spans=removed, kept_bytes=remove_spans_udf("data", removed)
    )


def _find_repeated_windows(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Return runs of duplicate windows as ``doc`` and the ``first`` and ``last`` start offsets."""
    doc_digests = texts.select(
        "doc",
        F.lit(0).alias("first"),
        (F.length("data") - config.length).alias("last"),
        F.unhex(F.sha2("data", 256)).alias("digest"),
    )
    duplicate_docs = materialize(
        _split_exact_duplicates(materialize(doc_digests), "digest")[1]
    )
    unique_docs = join_documents(texts, duplicate_docs.select("doc"), "left_anti")
    pieces = materialize(
        _pieces(unique_docs.withColumn("owner", F.xxhash64("doc")), config)
    )

    hot_pieces, duplicate_pieces = _split_exact_duplicates(
        pieces.filter("crowded"), "home", "data"
    )
    key_sizes = hot_pieces.groupBy("home").agg(F.sum(F.length("data")).alias("load"))
    oversized = materialize(key_sizes.filter(F.col("load") > config.shard_bytes // 4))
    hot_pieces = join_lookup(
        hot_pieces, oversized, ["home"], "left", spread_by=["doc", "first"]
    )
    windows = _explode_windows(
        hot_pieces.filter(F.col("load").isNotNull()), config.length
    )
    _, duplicate_windows = _split_exact_duplicates(windows, "data")

    columns = ["home", "doc", "first", "data"]
    shardable = hot_pieces.filter(F.col("load").isNull()).select(columns)
    matches = _search_shards(
        pieces.filter("not crowded").select(columns).union(shardable), config
    )
    return (
        matches.union(duplicate_docs).union(duplicate_pieces).union(duplicate_windows)
    )


def _split_exact_duplicates(
    pieces: DataFrame, *key_cols: str
) -> tuple[DataFrame, DataFrame]:
    """Return the earliest piece for each key and the window ranges of its later duplicates."""
    range_cols = ["doc", "first", "last"]
    earliest = pieces.groupBy(*key_cols).agg(
        F.min(F.struct(*range_cols)).alias("place")
    )
    earliest = materialize(earliest.select("place.*", *key_cols))
    return earliest, pieces.select(range_cols).join(
        earliest.select(range_cols), range_cols, "left_anti"
    )


def _explode_windows(pieces: DataFrame, length: int) -> DataFrame:
    starts = pieces.select(
        "*", F.posexplode(F.sequence("first", "last")).alias("skipped", "start")
    )
    return starts.select(
        "doc",
        F.col("start").alias("first"),
        F.col("start").alias("last"),
        F.substring("data", F.col("skipped") + 1, length).alias("data"),
    )


def _pieces(texts: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Extract the text of each run of candidate duplicate windows with the same ``home`` key."""

    def emit_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_hashes = batch["owner"].to_numpy()
            for chunk in iter_chunks(batch["data"], _BATCH_BYTES):
                yield _postings(doc_hashes, chunk, config)
                doc_hashes = doc_hashes[len(chunk) :]

    postings = texts.select("owner", "data").mapInArrow(
        emit_postings,
        "anchor long, owner long, first int, last int, count int, salt int",
    )
    by_anchor = Window.partitionBy("anchor", "salt")
    bucket_hash = F.xxhash64("owner", F.floor(F.col("first") / _BUCKET_BYTES))
    is_hot = F.col("count") > config.crowd
    partition_key = F.when(is_hot, F.col("anchor")).otherwise(F.col("home"))
    run = F.struct(
        "first", "last", partition_key.alias("home"), is_hot.alias("crowded")
    )
    runs_by_doc = (
        postings.withColumns(
            {
                "count": F.sum("count").over(by_anchor),
                "home": F.min(bucket_hash).over(by_anchor),
            }
        )
        .filter("count > 1")
        .groupBy("owner")
        .agg(F.sort_array(F.collect_set(run)).alias("runs"))
        .select("owner", _merge_adjacent_runs(F.col("runs")).alias("runs"))
    )

    def with_data(run: Column) -> Column:
        size = run["last"] - run["first"] + config.length
        return run.withField("data", F.substring("data", run["first"] + 1, size))

    # Use a sort-merge join: the runs are a few percent of the text size, never worth broadcasting.
    joined = texts.join(materialize(runs_by_doc).hint("merge"), "owner")
    return joined.select("doc", F.inline(F.transform("runs", with_data)))


def _merge_adjacent_runs(runs: Column) -> Column:
    """Merge adjacent runs in a sorted array if they share a ``home`` key and are not hot."""

    def is_boundary(left: Column, right: Column) -> Column:
        adjacent = (left["last"] + 1 == right["first"]) & (
            left["home"] == right["home"]
        )
        return ~F.coalesce(adjacent & ~left["crowded"], F.lit(False))

    heads = F.filter(runs, lambda run, i: is_boundary(F.get(runs, i - 1), run))
    tails = F.filter(runs, lambda run, i: is_boundary(run, F.get(runs, i + 1)))
    return F.zip_with(
        heads, tails, lambda head, tail: head.withField("last", tail["last"])
    )


def _postings(
    doc_hashes: np.ndarray, batch: pa.Array, config: SubstringDedupConfig
) -> pa.RecordBatch:
    """Return one row per run of windows sharing an anchor, with the anchor's ``count`` in the run.

    If an anchor is hot within this batch alone, its rows are flagged with a count of ``crowd + 1``
    and all but one are salted. No task then gets more than ``crowd`` rows per anchor per batch.
    """
    data, bounds = flatten_bytes(batch)
    strides = range(0, len(data) - config.length + 1, _STRIDE)
    runs = (_find_anchored_runs(data, bounds, start, config) for start in strides)
    anchors, doc_indices, firsts, lasts, counts = map(np.concatenate, zip(*runs))

    order = np.argsort(anchors)
    is_start = run_start_mask(anchors[order])
    totals = np.add.reduceat(counts[order], np.flatnonzero(is_start))
    is_hot = (totals > config.crowd)[np.cumsum(is_start) - 1]
    counts[order[is_hot]] = config.crowd + 1
    doc_hashes = doc_hashes[doc_indices]
    salts = np.zeros(len(anchors), np.int32)
    salted = order[is_hot & ~is_start]
    salts[salted] = (doc_hashes[salted] + firsts[salted]).astype(np.int32)

    columns = [anchors.view(np.int64), doc_hashes, firsts, lasts, counts, salts]
    return pa.record_batch(
        columns, names=["anchor", "owner", "first", "last", "count", "salt"]
    )


def _find_anchored_runs(
    data: np.ndarray, bounds: np.ndarray, start: int, config: SubstringDedupConfig
) -> tuple[np.ndarray, ...]:
    """Return the anchor, document index, first and last offset, and count per run in a stride."""
    chunk = data[start : start + _STRIDE + config.length - 1]
    hashes = mix64(sliding_uint64(chunk)[:-7].copy())
    width = 8
    while width < config.anchor_bytes:
        hashes = hashes[:-width] * (0x9E3779B97F4A7C15 + 2 * width) + hashes[width:]
        width *= 2

    minimizers = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, config.length - config.anchor_bytes + 1 - width):
        minimizers = np.minimum(minimizers[:-step], minimizers[step:])
        width += step

    # In periodic text, windows share an anchor value at different positions. They are still grouped
    # into runs, with the run length capped so that the resulting pieces stay alike.
    is_start = run_start_mask(minimizers)
    changes = np.flatnonzero(is_start)
    anchors = hashes[minimizers[changes] & _POSITION_MASK]
    is_start[changes] = run_start_mask(anchors) | run_start_mask(
        changes // config.length
    )
    edges = (
        bounds[slice(*np.searchsorted(bounds, [start, start + len(chunk) + 1]))] - start
    )
    edges = np.concatenate([edges, edges - config.length + 1])
    is_start[edges[(edges >= 0) & (edges < len(is_start))]] = True

    firsts = np.flatnonzero(is_start)
    lasts = np.append(firsts[1:], len(is_start)) - 1
    doc_indices = np.searchsorted(bounds, start + firsts, "right") - 1
    in_bounds = start + lasts + config.length <= bounds[doc_indices + 1]
    firsts, lasts, doc_indices = (
        firsts[in_bounds],
        lasts[in_bounds],
        doc_indices[in_bounds],
    )
    first_changes, last_changes = (
        np.searchsorted(changes, pos, "right") - 1 for pos in (firsts, lasts)
    )
    offsets = start - bounds[doc_indices]
    int_columns = (
        doc_indices,
        offsets + firsts,
        offsets + lasts,
        last_changes - first_changes + 1,
    )
    return anchors[first_changes], *(column.astype(np.int32) for column in int_columns)


def _search_shards(pieces: DataFrame, config: SubstringDedupConfig) -> DataFrame:
    """Hash-partition the pieces into shards by ``home`` and find the duplicate windows in each."""
    spark = pieces.sparkSession
    [total_bytes] = pieces.agg(F.sum(F.length("data"))).first()
    n_shards = max(1, math.ceil((total_bytes or 0) / config.shard_bytes))
    spill_dir = Folder(spark, new_work_folder(spark, "queues")).create()
    spill = SpillConfig(spill_dir.uri(), config.queue_tuples)

    def search_shard(shard: pa.Table) -> pa.Table:
        keys = [field.to_numpy() for field in shard["doc"].flatten()]
        order = np.lexsort(keys[::-1])
        doc_ranks = np.empty(len(order), np.int64)
        doc_ranks[order] = np.cumsum(
            np.any([run_start_mask(key[order]) for key in keys], axis=0)
        )

        data, bounds = flatten_bytes(shard["data"].combine_chunks())
        offsets = shard["first"].to_numpy() - bounds[:-1]
        is_duplicate = _duplicate_window_mask(
            data, bounds, (doc_ranks << 32) + offsets, config.length, spill
        )
        starts, ends = mask_to_spans(is_duplicate, bounds)
        rows = np.searchsorted(bounds, starts, "right") - 1
        firsts, lasts = (
            (offsets[rows] + pos).astype(np.int32) for pos in (starts, ends - 1)
        )
        return pa.table(
            {"doc": shard["doc"].take(rows), "first": firsts, "last": lasts}
        )

    sharded = pieces.withColumn(
        "shard", F.pmod(F.xxhash64("home"), F.lit(n_shards)).cast("int")
    )
    schema = pieces.select("doc", "first", F.col("first").alias("last")).schema
    by_shard = sharded.drop("home").repartitionById(n_shards, "shard").groupBy("shard")
    return materialize(by_shard.applyInArrow(search_shard, schema))


def _duplicate_window_mask(
    data: np.ndarray,
    bounds: np.ndarray,
    offsets: np.ndarray,
    length: int,
    spill: SpillConfig,
) -> np.ndarray:
    """Return a mask of the windows that duplicate an earlier window in the corpus.

    Adding a piece's entry in ``offsets`` to a position in ``data`` gives its corpus position.
    """
    is_duplicate = np.zeros(len(data), bool)
    for suffixes, is_start in _group_equal_windows(
        sort_suffixes(data, length, spill), length
    ):
        piece_indices = np.searchsorted(bounds, suffixes, "right") - 1
        is_window = suffixes + length <= bounds[piece_indices + 1]
        positions = np.where(
            is_window, suffixes + offsets[piece_indices], np.iinfo(np.int64).max
        )
        earliest = np.minimum.reduceat(positions, np.flatnonzero(is_start))[
            np.cumsum(is_start) - 1
        ]
        is_duplicate[suffixes[is_window & (positions > earliest)]] = True
    return is_duplicate


def _group_equal_windows(batches: Iterable[Batch], length: int) -> Iterator[Batch]:
    """Rebatch sorted suffixes so that groups sharing a ``length``-byte prefix are never split.

    Yields each batch of suffixes with a mask marking the start of each group.
    """
    suffixes = np.zeros(0, np.int32)
    is_start = np.zeros(0, bool)
    for new_suffixes, lcp in batches:
        suffixes = np.append(suffixes, new_suffixes)
        is_start = np.append(is_start, lcp < length)
        if last_group_start := len(is_start) - 1 - is_start[::-1].argmax():
            yield suffixes[:last_group_start], is_start[:last_group_start]
            suffixes = suffixes[last_group_start:]
            is_start = is_start[last_group_start:]
    yield suffixes, is_start


def _merge_into_spans(windows: DataFrame, length: int) -> DataFrame:
    """Merge each document's overlapping or adjacent window runs into sorted byte spans."""
    spans = windows.select(
        "doc", F.col("first").alias("start"), (F.col("last") + length).alias("end")
    ).distinct()
    by_doc = Window.partitionBy("doc").orderBy("start", "end")
    prev_max_end = F.max("end").over(by_doc.rowsBetween(Window.unboundedPreceding, -1))
    return (
        spans.withColumn(
            "opens", (F.col("start") > F.coalesce(prev_max_end, F.lit(-1))).cast("int")
        )
        .withColumn("span", F.sum("opens").over(by_doc))
        .groupBy("doc", "span")
        .agg(
            F.struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "bounds"
            )
        )
        .groupBy("doc")
        .agg(F.sort_array(F.collect_list("bounds")).alias("removed_spans"))
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    def drop_spans(data: bytes, removed: list[dict]) -> bytes:
        starts = [0, *(span["end"] for span in removed)]
        ends = [*(span["start"] for span in removed), len(data)]
        return b"".join(data[start:end] for start, end in zip(starts, ends))

    for texts, spans in batches:
        spans_per_doc = (removed.as_py() for removed in spans)
        for chunk in iter_chunks(texts):
            yield pa.array(
                list(map(drop_spans, chunk.to_pylist(), spans_per_doc)), pa.binary()
            )

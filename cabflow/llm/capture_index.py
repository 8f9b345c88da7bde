"""A globally sorted index of WARC captures, built with an external merge sort.

Each archive's captures are written as a sorted run, a CDXJ file in the shared folder. Sampled lines
divide the key space into range partitions, and each run's blocks are shuffled to their partitions.
A loser tree then merges each partition, keeping one block per run in memory. A partition boundary
can fall within one URL's captures, so a hot URL is spread across multiple tasks.
"""

import json
import re
import uuid
import zlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator, Sequence
from itertools import accumulate, batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cabflow.llm.ordering import long_array, get_shuffle_partitions
from cabflow.llm.warc import CAPTURE_SCHEMA, list_archive_files, read_records, iter_rows
from cabflow.sources.filesystem import Folder, materialize, new_work_folder

_RUN_SCHEMA = pa.schema({"run": pa.string(), "samples": pa.list_(pa.string())})
_BLOCK_SCHEMA = pa.schema(
    {"part": pa.int32(), "after": pa.string(), "last": pa.bool_(), "lines": pa.string()}
)
_MERGED_SCHEMA = pa.schema(
    {"part": pa.int32(), "place": pa.int64(), "line": pa.string()}
)

_SAMPLES_PER_PARTITION = 16

_URL = re.compile(
    r"(?:[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?(?:www\d*\.)?(?P<host>[^/?#]*?)(?P<port>:\d*)?"
    r"(?=[/?#]|$))?(?P<path>[^?#]*)(?:\?(?P<query>[^#]*))?"
)


def url_key(url: str) -> str:
    """Return a SURT-style sort key that groups URLs by site, such as ``org,example)/a?x=1&y=2``.

    Canonicalization ignores case, scheme, user info, ``www``, default ports, trailing slashes,
    query parameter order and the fragment. A URL without a host is treated as a path.
    """
    parts = _URL.match(url.lower())
    host = ",".join(reversed((parts["host"] or "").strip(".").split(".")))
    port = "" if parts["port"] in (None, ":", ":80", ":443") else parts["port"]
    query = "?" + "&".join(sorted(parts["query"].split("&"))) if parts["query"] else ""
    return f"{host}{port}){parts['path'].rstrip('/') or '/'}{query}"


def merge_runs(runs: Sequence[Iterator[str]]) -> Iterator[str]:
    """Merge sorted runs with a loser tree, using one comparison per tree level for each line.

    Node ``i`` has children ``2i`` and ``2i + 1``, and stores the run that lost its comparison. The
    last ``len(runs)`` nodes are the leaves, one per run.
    """
    if not runs:
        return
    num_runs = len(runs)
    heads = [next(run, None) for run in runs]

    def sorts_before(i: int, j: int) -> bool:
        return heads[i] is not None and (heads[j] is None or heads[i] < heads[j])

    winners = [0] * num_runs + list(range(num_runs))
    losers = [0] * num_runs
    for node in range(num_runs - 1, 0, -1):
        left, right = winners[2 * node : 2 * node + 2]
        winners[node], losers[node] = (
            (right, left) if sorts_before(right, left) else (left, right)
        )

    winner = winners[1]
    while heads[winner] is not None:
        yield heads[winner]
        heads[winner] = next(runs[winner], None)
        node = (num_runs + winner) // 2
        while node:
            if sorts_before(losers[node], winner):
                losers[node], winner = winner, losers[node]
            node //= 2


def index_captures(
    spark: SparkSession, folder: str, buffer_lines: int = 200_000
) -> DataFrame:
    """Index all WARC records in ``folder`` as ``rank``, ``url_key`` and ``CAPTURE_SCHEMA`` fields.

    Ranks are zero-based and ordered by URL key and timestamp, so each URL's history is a contiguous
    range. Ties are broken by comparing the remaining fields as text, and duplicate records each
    get their own rank. A merge task buffers about ``buffer_lines`` lines at a time.
    """
    files = list_archive_files(spark, folder)
    num_runs, num_records = files.agg(F.count("*"), F.sum("records")).first()
    num_partitions = get_shuffle_partitions(files)
    runs = _write_sorted_runs(
        files,
        stride=max(1, (num_records or 0) // (num_partitions * _SAMPLES_PER_PARTITION)),
    )

    samples = sorted(
        chain.from_iterable(row[0] for row in runs.select("samples").collect())
    )
    splitters = samples[_SAMPLES_PER_PARTITION::_SAMPLES_PER_PARTITION]
    run_uris = runs.select("run").repartitionByRange(max(num_runs, 1), "run")
    blocks = _split_runs_into_blocks(
        run_uris, splitters, min(1024, max(1, buffer_lines // max(num_runs, 1)))
    )
    partitioned_blocks = blocks.repartitionById(len(splitters) + 1, "part")

    # A run needs its next block once the last line of its previous block has been merged. Sorting
    # by that line delivers blocks in exactly the order the loser tree requests them.
    sorted_blocks = partitioned_blocks.sortWithinPartitions("part", "after")
    merged = materialize(
        sorted_blocks.mapInArrow(_merge_partitions, from_arrow_schema(_MERGED_SCHEMA))
    )

    sizes = dict(merged.groupBy("part").count().collect())
    rank_offsets = accumulate(
        (sizes.get(partition, 0) for partition in range(len(splitters))), initial=0
    )
    fields = F.split("line", " ", 3)
    return merged.select(
        (F.get(long_array(rank_offsets), F.col("part")) + F.col("place")).alias("rank"),
        fields[0].alias("url_key"),
        F.from_json(fields[2], from_arrow_schema(CAPTURE_SCHEMA)).alias("capture"),
    ).select("rank", "url_key", "capture.*")


def summarize_capture_histories(index: DataFrame) -> DataFrame:
    """Return the first rank, capture count and date range for each URL key."""
    return index.groupBy("url_key").agg(
        F.min("rank").alias("first_rank"),
        F.count("*").alias("captures"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )


def _format_index_line(record: dict) -> str:
    """Format a record as a CDXJ line: URL key, timestamp and JSON fields.

    The line is all ASCII, and the space delimiter sorts before any character in a key.
    """
    timestamp = re.sub(r"\D", "", record["date"])
    fields = json.dumps(
        {name: value for name, value in record.items() if name != "payload"}
    )
    return f"{url_key(record['url'])} {timestamp} {fields}"


def _write_sorted_runs(files: DataFrame, stride: int) -> DataFrame:
    """Sort each archive's captures into a ``run`` file, and sample one in ``stride`` lines."""
    spark = files.sparkSession
    folder_uri = Folder(spark, new_work_folder(spark, "runs")).create().uri()

    def sort_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file in iter_rows(batches):
            lines = sorted(map(_format_index_line, read_records(file["uri"])))
            run_uri = f"{folder_uri}/{uuid.uuid4().hex}.cdxj.zst"
            fs, path = FileSystem.from_uri(run_uri)
            with fs.open_output_stream(path) as stream:
                stream.write("\n".join(lines).encode())
            samples = [
                line for line in lines if zlib.crc32(line.encode()) % stride == 0
            ]
            yield pa.record_batch([[run_uri], [samples]], schema=_RUN_SCHEMA)

    return materialize(files.mapInArrow(sort_files, from_arrow_schema(_RUN_SCHEMA)))


def _split_runs_into_blocks(
    runs: DataFrame, splitters: list[str], block_lines: int
) -> DataFrame:
    """Split runs by partition, then into blocks. ``after`` is the previous block's last line."""

    def iter_blocks(lines: list[str]) -> Iterator[dict]:
        for partition, partition_lines in groupby(
            lines, lambda line: bisect_right(splitters, line)
        ):
            blocks = list(batched(partition_lines, block_lines))
            prev_line = None
            for block in blocks:
                is_last = block is blocks[-1]
                yield {
                    "part": partition,
                    "after": prev_line,
                    "last": is_last,
                    "lines": "\n".join(block),
                }
                prev_line = block[-1]

    def split_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in iter_rows(batches):
            fs, path = FileSystem.from_uri(row["run"])
            with fs.open_input_stream(path) as stream:
                lines = stream.read().decode().splitlines()
            yield pa.RecordBatch.from_pylist(list(iter_blocks(lines)), _BLOCK_SCHEMA)

    return runs.mapInArrow(split_runs, from_arrow_schema(_BLOCK_SCHEMA))


def _merge_partitions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for partition, blocks in groupby(iter_rows(batches), itemgetter("part")):
        for indexed_lines in batched(
            enumerate(merge_runs(_blocks_to_runs(blocks))), 4096
        ):
            positions, lines = zip(*indexed_lines)
            yield pa.record_batch(
                [[partition] * len(lines), positions, lines], schema=_MERGED_SCHEMA
            )


def _blocks_to_runs(blocks: Iterable[dict]) -> list[Iterator[str]]:
    """Return a line iterator for each run in a partition. All share the same block stream."""
    first_blocks, remaining_blocks = [], iter(blocks)
    for block in remaining_blocks:
        if block["after"] is not None:
            remaining_blocks = chain([block], remaining_blocks)
            break
        first_blocks.append(block)

    def iter_run_lines(block: dict) -> Iterator[str]:
        yield from block["lines"].split("\n")
        while not block["last"]:
            block = next(remaining_blocks)
            yield from block["lines"].split("\n")

    return [iter_run_lines(block) for block in first_blocks]

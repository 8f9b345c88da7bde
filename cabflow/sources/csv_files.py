"""Read CSV files as numbered lines. Large files are read in parallel across input splits."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cabflow.operators.sizing import join_lookup
from cabflow.sources.filesystem import Folder, materialize
from cabflow.sources.sinks import cached
from cabflow.sources.tables import get_max_batch_bytes

_SPLIT_KEY = ("file_path", "split_start")

_log = logging.getLogger(__name__)

# Maps a file's full path to its reported file name.
FileNaming = Callable[[Column], Column]


def base_name(path: Column) -> Column:
    return F.substring_index(path, "/", -1)


def file_name_from_folder(path: Column) -> Column:
    """Extract the name of a file delivered in its own ``file_name=<name>.d`` directory.

    This layout supports any name, even one that Spark would treat as hidden or as an archive.
    Special characters are percent-encoded, as in Spark's partitioned writer.
    """
    return _percent_decode(F.regexp_extract(path, r"/file_name=([^/]*)\.d/[^/]+$", 1))


class SkippedFileReporter:
    """Logs one warning for each file in a directory that Spark skips because of its name."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)
        self._reported = set()

    def report(self) -> None:
        for name in sorted(set(self._folder.hidden_names()) - self._reported):
            self._reported.add(name)
            _log.warning(
                "%s/%s is skipped: its name starts with _ or .", self._folder.path, name
            )


@contextmanager
def open_csv_lines(spark: SparkSession, path: str) -> Iterator[DataFrame]:
    """Yield the numbered lines of a file, directory or glob, valid within the ``with`` block."""
    SkippedFileReporter(spark, path).report()
    # Numbering takes two passes; caching ensures both see the same splits.
    with cached(_with_split_metadata(spark.read.text(path, lineSep="\n"))) as lines:
        yield number_lines(lines)


def watch_csv_folder(spark: SparkSession, path: str) -> DataFrame:
    """Stream lines from files arriving under a directory. Pass each batch to ``number_lines``."""
    # By default Spark skips files last modified more than a week before the newest one.
    reader = spark.readStream.options(
        maxBytesPerTrigger=get_max_batch_bytes(spark), maxFileAge="36500d"
    )
    return _with_split_metadata(
        reader.text(path, lineSep="\n", recursiveFileLookup=True)
    )


def number_lines(lines: DataFrame, file_name_fn: FileNaming = base_name) -> DataFrame:
    """Return ``file_name``, 1-based ``line_no`` and ``line_text`` for whole files in read order.

    A line's number is its position in its split plus the line count of the file's earlier
    splits, so only one row per split is sorted.
    """
    indexed = lines.withColumn("_row", F.monotonically_increasing_id())
    splits = indexed.groupBy(*_SPLIT_KEY).agg(
        F.max("_row").alias("_last"), F.count("*").alias("_size")
    )
    last_line_no = F.sum("_size").over(
        Window.partitionBy("file_path").orderBy("split_start")
    )
    split_offsets = materialize(
        splits.select(*_SPLIT_KEY, (last_line_no - F.col("_last")).alias("_shift"))
    )
    return join_lookup(indexed, split_offsets, _SPLIT_KEY, spread_by=["_row"]).select(
        file_name_fn(_percent_decode(F.col("file_path"))).alias("file_name"),
        (F.col("_row") + F.col("_shift")).alias("line_no"),
        "line_text",
    )


def _percent_decode(encoded: Column) -> Column:
    """Percent-decode a path, preserving plus signs that form decoding would turn into spaces."""
    return F.url_decode(F.replace(encoded, F.lit("+"), F.lit("%2B")))


def _with_split_metadata(lines: DataFrame) -> DataFrame:
    line = F.col("value")
    line_without_cr = F.when(
        line.endswith("\r"), F.left(line, F.length(line) - 1)
    ).otherwise(line)
    return lines.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("split_start"),
        line_without_cr.alias("line_text"),
    )

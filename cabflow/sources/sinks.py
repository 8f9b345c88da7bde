"""Sinks that print rows or forward them to other sinks."""

import sys
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabflow.functions.times import LOCAL_ZONE
from cabflow.sources.stores import AppendLog, CommitLog, Sink

_BRANCH_COL = "fork_branch"


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@dataclass(frozen=True)
class ConsoleSink:
    """Prints each row as untruncated JSON with local timestamps, prefixed with ``title``.

    Lines go to standard output one partition at a time. For large outputs, set ``folder`` to have
    the executors write text files there instead, with one subdirectory per batch.
    """

    title: str
    folder: str | None = None

    def write(self, rows: DataFrame, label: str | None = None) -> bool:
        row_json = F.to_json(
            F.struct("*"), {"ignoreNullFields": "false", "timeZone": LOCAL_ZONE}
        )
        lines = rows.select(F.concat(F.lit(f"{self.title} "), row_json))
        if self.folder is not None:
            return CommitLog(rows.sparkSession, self.folder).commit(
                lines.write.text, label
            )
        for (line,) in lines.toLocalIterator():
            sys.stdout.write(f"{line}\n")
        sys.stdout.flush()
        return True


@dataclass(frozen=True)
class TransformSink:
    """Transforms each batch before writing it to another sink."""

    transform: Callable[[DataFrame], DataFrame]
    sink: Sink

    def write(self, rows: DataFrame, label: str | None = None) -> bool:
        return self.sink.write(self.transform(rows), label)


class FanOutSink:
    """Caches each batch and writes it to several sinks sequentially."""

    def __init__(self, *sinks: Sink):
        self.sinks = sinks

    def write(self, rows: DataFrame, label: str | None = None) -> bool:
        with cached(rows):
            written = [sink.write(rows, label) for sink in self.sinks]
        return any(written)


class SinkBranch(NamedTuple):
    """A sink, its columns and its routing condition. ``None`` matches all remaining rows."""

    sink: Sink
    columns: Sequence[str]
    condition: Column | None = None


class RoutingSink:
    """Routes each row to the first matching branch.

    If all sinks are append logs on the same file system, a single partitioned write serves them
    all, so their files share one schema. Otherwise the rows are cached and written to each sink
    sequentially. Either way the rows are computed once.
    """

    def __init__(self, *branches: SinkBranch):
        self.branches = branches

    def write(self, rows: DataFrame, label: str | None = None) -> bool:
        branch_exprs = (
            (
                F.lit(index)
                if branch.condition is None
                else F.when(branch.condition, index)
            )
            for index, branch in enumerate(self.branches)
        )
        routed_df = rows.withColumn(_BRANCH_COL, F.coalesce(*branch_exprs))
        outputs = [
            (
                branch.sink,
                routed_df.filter(F.col(_BRANCH_COL) == index).select(*branch.columns),
            )
            for index, branch in enumerate(self.branches)
        ]
        if not self._are_neighbouring_logs():
            with cached(routed_df):
                return any(
                    [sink.write(branch_df, label) for sink, branch_df in outputs]
                )
        if all(log.has(label) for log, _ in outputs):
            return False
        staging_dir = self.branches[0].sink.folder / f"_fork-{uuid.uuid4().hex}"
        routed_df.dropna(subset=_BRANCH_COL).write.partitionBy(_BRANCH_COL).parquet(
            staging_dir.path
        )
        written = [
            log.adopt(
                (staging_dir / f"{_BRANCH_COL}={index}").create(), branch_df, label
            )
            for index, (log, branch_df) in enumerate(outputs)
        ]
        return any(written)

    def _are_neighbouring_logs(self) -> bool:
        sinks = [branch.sink for branch in self.branches]
        return all(
            isinstance(sink, AppendLog)
            and sink.folder.shares_file_system(sinks[0].folder)
            for sink in sinks
        )

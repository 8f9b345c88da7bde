"""Plain Parquet result tables with atomic, idempotent writes for safe retries and replays.

Each write is staged in a hidden directory and then renamed to its commit number. A write whose
label is already committed is skipped. Write cost does not depend on the number of earlier commits.
A store supports one writer at a time and, like a streaming checkpoint, requires a file system
with atomic directory renames.
"""

import datetime
import json
import re
import uuid
from collections import deque
from collections.abc import Callable, Collection, Mapping, Sequence
from contextlib import suppress
from typing import Any, Protocol

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cabflow.sources.filesystem import Folder

# A date or an ISO date string. Strings also cover years outside Python's date range.
Day = datetime.date | str

_LABEL_FILE = "_label"

# The writer periodically records its commit number as a starting point for finding the latest.
_HINT_FILE = "_recent"
_HINT_INTERVAL = 32


class Sink(Protocol):
    """A destination for batches of rows, such as a store, a topic or the console."""

    def write(self, rows: DataFrame, label: str | None = None) -> bool:
        """Write the rows, or return False without reading them if ``label`` is committed."""


class CommitLog:
    """A sequence of numbered, labelled commits in one directory.

    Each commit stores its own label, and the next commit indexes that label under ``_labels``.
    A stream labels its batches ``<query>@<batch>`` and can only replay the last one, so such a
    label is not indexed if the next commit comes from the same query.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.path = self.folder.path
        self._labels = self.folder / "_labels"
        self._last_seen: int | None = None

    def commits(self) -> list[str]:
        """Return all commit directory names, oldest first. This lists the whole store."""
        return self.folder.names()

    def has(self, label: str | None) -> bool:
        return self._is_taken(label, self.note(_LABEL_FILE))

    def newest(self) -> str | None:
        """Return the latest commit's directory name by scanning forward from a recent commit."""
        if (commit_no := self._recent_number()) is None:
            return None
        while self._holds(commit_no + 1):
            commit_no += 1
        self._last_seen = commit_no
        return _commit_name(commit_no)

    def next_number(self) -> int:
        return int(self.newest() or -1) + 1

    def commit(
        self,
        write_files: Callable[[str], None],
        label: str | None,
        notes: Mapping[str, str] | None = None,
    ) -> bool:
        """Stage data with ``write_files``, add ``notes`` as metadata files, and commit."""
        if label is not None and not re.fullmatch(r"\w[\w.@-]*", label):
            raise ValueError(f"a label is a word that may also hold '.@-': {label!r}")
        previous_label = self.note(_LABEL_FILE)
        if self._is_taken(label, previous_label):
            return False
        query, batch_separator, _ = previous_label.rpartition("@")
        if previous_label and not (
            batch_separator and (label or "").startswith(f"{query}@")
        ):
            (self._labels / previous_label).create()

        commit_no = self.next_number()
        staging_dir = self.folder.create() / f"_pending-{uuid.uuid4().hex}"
        write_files(staging_dir.path)
        for name, text in {_LABEL_FILE: label or "", **(notes or {})}.items():
            staging_dir.write_text(name, text)
        staging_dir.move_to(self.folder / _commit_name(commit_no))
        if commit_no and commit_no % _HINT_INTERVAL == 0:
            self.folder.write_text(_HINT_FILE, str(commit_no), replace=True)
        return True

    def _is_taken(self, label: str | None, latest_label: str) -> bool:
        return label is not None and (
            label == latest_label or (self._labels / label).exists()
        )

    def _holds(self, commit_no: int | None) -> bool:
        return (
            commit_no is not None and (self.folder / _commit_name(commit_no)).exists()
        )

    def _recent_number(self) -> int | None:
        """Return a recent commit number.

        Falls back to a full listing only if the store has few commits or expires old ones.
        """
        if self._holds(self._last_seen):
            return self._last_seen
        if (self.folder / _HINT_FILE).exists():
            # The writer may be replacing the hint file concurrently.
            with suppress(Py4JJavaError, ValueError):
                if self._holds(commit_no := int(self.folder.read_text(_HINT_FILE))):
                    return commit_no
        return max(map(int, self.commits()), default=None)

    def note(self, name: str) -> str:
        """Read a metadata file from the latest commit, or return "" if there are no commits."""
        latest = self.newest()
        return (self.folder / latest).read_text(name) if latest else ""


def _commit_name(commit_no: int) -> str:
    return f"{commit_no:010d}"


class _ParquetStore(CommitLog):
    """Records each commit's schema and base parts, so opening the table runs no Spark job."""

    _COMMIT_FILE = "_commit.json"

    def _describe(self, rows: DataFrame, beneath: Sequence[str] = ()) -> dict[str, str]:
        metadata = {"schema": rows.schema.jsonValue(), "beneath": beneath}
        return {self._COMMIT_FILE: json.dumps(metadata)}

    def _description(self, commit: str) -> dict[str, Any]:
        return json.loads((self.folder / commit).read_text(self._COMMIT_FILE))

    def _read_parts(self, parts: Sequence[str]) -> DataFrame:
        if (latest := self.newest()) is None:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        reader = self.spark.read.schema(
            StructType.fromJson(self._description(latest)["schema"])
        )
        return reader.parquet(*(f"{self.path}/{part}" for part in parts))


class AppendLog(_ParquetStore):
    """An append-only table."""

    def write(
        self,
        rows: DataFrame,
        label: str | None = None,
        notes: Mapping[str, str] | None = None,
    ) -> bool:
        return self.commit(
            rows.write.parquet, label, {**self._describe(rows), **(notes or {})}
        )

    def adopt(
        self, source_dir: Folder, rows: DataFrame, label: str | None = None
    ) -> bool:
        """Commit rows already written to ``source_dir``, which must be on the same file system."""
        notes = self._describe(rows)
        return self.commit(
            lambda path: source_dir.move_to(Folder(self.spark, path)), label, notes
        )

    def read(self) -> DataFrame:
        return self._read_parts(self.live_commits())

    def follow(self, rows: DataFrame) -> DataFrame:
        """Stream this table with the schema of ``rows``. No commit is split across batches."""
        reader = self.spark.readStream.schema(rows.schema)
        return reader.parquet(self.folder.create().path, recursiveFileLookup=True)

    def live_commits(self) -> list[str]:
        """Return the commits that make up the current table. Older ones may be expired."""
        return self.commits()


class SnapshotTable(AppendLog):
    """A table that is fully overwritten by each write.

    With ``keep``, this instance retains only that many of its latest snapshots, so readers must
    finish before theirs expires. Snapshots from earlier runs are never deleted.
    """

    def __init__(self, spark: SparkSession, path: str, keep: int | None = None):
        if keep is not None and keep < 1:
            raise ValueError("a snapshot must keep at least its newest write")
        super().__init__(spark, path)
        self.keep = keep
        self._own_writes: deque[Folder] = deque()

    def commit(
        self,
        write_files: Callable[[str], None],
        label: str | None,
        notes: Mapping[str, str] | None = None,
    ) -> bool:
        commit_dir = self.folder / _commit_name(self.next_number())
        written = super().commit(write_files, label, notes)
        if written and self.keep is not None:
            self._own_writes.append(commit_dir)
            if len(self._own_writes) > self.keep:
                self._own_writes.popleft().remove()
        return written

    def live_commits(self) -> list[str]:
        return [latest] if (latest := self.newest()) else []


class KeyedTable(_ParquetStore):
    """A merge-on-read table with one row per key. Upsert cost depends only on the incoming rows.

    Commits are stored separately, and reads return the latest row per key. When there are more
    than ``compact_every`` live commits, recent ones are compacted to bound read amplification.
    """

    _VERSION = "_version"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_every: int = 30,
    ):
        super().__init__(spark, path)
        self.keys = keys
        self.compact_every = compact_every

    def write(self, rows: DataFrame, label: str | None = None) -> bool:
        """Upsert rows, which must have distinct keys. Key matching is null-safe."""
        written = self._add_version(rows, label, beneath=self.live_commits())
        if len(commits := self.live_commits()) > self.compact_every:
            # Rewrite a commit only once the combined size of later commits reaches its own.
            sizes = [(self.folder / commit).size_in_bytes() for commit in commits]
            start = next(
                (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])), 0
            )
            # Sort by key to enable data skipping for selective key lookups.
            compacted_df = self._newest_rows(commits[start:]).sortWithinPartitions(
                *self.keys
            )
            self._add_version(compacted_df, None, beneath=commits[:start])
        return written

    def read(self) -> DataFrame:
        return self._newest_rows(self.live_commits())

    def live_commits(self) -> list[str]:
        """Return the commits that make up the current table. Others may be expired."""
        latest = self.newest()
        return [*self._description(latest)["beneath"], latest] if latest else []

    def _newest_rows(self, commits: Sequence[str]) -> DataFrame:
        rows = self._read_parts(commits)
        columns = [name for name in rows.columns if name != self._VERSION]
        if len(commits) > 1:
            value_columns = (name for name in columns if name not in self.keys)
            rows = rows.groupBy(*self.keys).agg(
                *(F.max_by(name, self._VERSION).alias(name) for name in value_columns)
            )
        return rows.select(columns)

    def _add_version(
        self, rows: DataFrame, label: str | None, beneath: Sequence[str]
    ) -> bool:
        rows = rows.withColumn(self._VERSION, F.lit(self.next_number()).cast("long"))
        return self.commit(rows.write.parquet, label, self._describe(rows, beneath))


class DayPartitionedTable(_ParquetStore):
    """A table partitioned by ``local_day``. Each write atomically overwrites whole partitions."""

    def write(
        self, rows: DataFrame, label: str | None = None, days: Collection[Day] = ()
    ) -> bool:
        """Overwrite the partitions present in ``rows`` and clear any others listed in ``days``."""

        def write_files(path: str) -> None:
            output_df = rows.withColumn("day", F.col("local_day"))
            # Rebalancing writes one file per small partition and splits large ones across tasks.
            output_df.hint("rebalance", "day").write.partitionBy("day").parquet(path)
            for day in days:
                Folder(self.spark, f"{path}/day={day}").create()

        return self.commit(
            write_files, label, self._describe(rows, beneath=self.live_parts())
        )

    def read(self, days: Collection[Day] | None = None) -> DataFrame:
        """Read the table, pruning to the partitions in ``days`` if given."""
        return self._read_parts(self.live_parts(days))

    def live_parts(self, days: Collection[Day] | None = None) -> list[str]:
        """Return the current partition directory for each day. Others may be expired."""
        if (latest := self.newest()) is None:
            return []
        parts = {
            part.partition("/")[2]: part
            for part in self._description(latest)["beneath"]
        }
        parts |= {day: f"{latest}/{day}" for day in (self.folder / latest).names()}
        selected = (
            parts.keys()
            if days is None
            else parts.keys() & {f"day={day}" for day in days}
        )
        return [parts[day] for day in sorted(selected)]

"""Inputs and outputs for a single plan run."""

import logging
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession

from cabflow.functions.times import local_day
from cabflow.schemas import RIDE_TOPIC, WINDOW_STATS_TOPIC
from cabflow.sources.filesystem import new_work_folder
from cabflow.sources.registry import TableRegistry
from cabflow.sources.stores import (
    AppendLog,
    DayPartitionedTable,
    KeyedTable,
    SnapshotTable,
)
from cabflow.sources.tables import read_table, stream_table, table_path
from cabflow.sources.topics import FolderTopic
from cabflow.streaming.replay import Replay
from cabflow.streaming.runner import Output, StreamOptions, run

_log = logging.getLogger(__name__)

_RETAINED_SNAPSHOTS = 3


class Workspace:
    """Reads inputs from a data directory and writes named outputs to a per-run work directory."""

    def __init__(self, spark: SparkSession, data_dir: str, plan_name: str):
        self.spark = spark
        self.data_dir = data_dir
        self.root = new_work_folder(spark, plan_name)
        self.checkpoints = self.path("checkpoints")
        _log.info("%s writes to %s", plan_name, self.root)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    def stream(self, name: str) -> DataFrame:
        return stream_table(self.spark, self.data_dir, name)

    def replay(self, df: DataFrame, batch_key: Column | None = None) -> Replay:
        """Create a replay batched by ``batch_key`` (default: the local day of ``received_at``)."""
        return Replay(
            df,
            local_day("received_at") if batch_key is None else batch_key,
            self.path("replay"),
        )

    @cached_property
    def registry(self) -> TableRegistry:
        """The schema registry seeded from the data directory. New schemas are written to a copy."""
        seed_path = table_path(self.data_dir, "schema_versions")
        return TableRegistry(self.spark, self.path("registry"), seed_path)

    @property
    def ride_topic(self) -> FolderTopic:
        """The captured ride topic."""
        return FolderTopic(
            self.spark, RIDE_TOPIC, table_path(self.data_dir, "ride_messages")
        )

    @property
    def stats_topic(self) -> FolderTopic:
        """The captured topic of 30-minute route statistics."""
        source_path = table_path(self.data_dir, "window_stat_messages")
        return FolderTopic(self.spark, WINDOW_STATS_TOPIC, source_path)

    def new_topic(self, name: str) -> FolderTopic:
        return FolderTopic(self.spark, name, self.path(f"topics/{name}"))

    @property
    def quarantine(self) -> AppendLog:
        return self.log("quarantine")

    def log(self, name: str) -> AppendLog:
        return AppendLog(self.spark, self.path(name))

    def snapshot(self, name: str) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(name), keep=_RETAINED_SNAPSHOTS)

    def keyed_table(self, name: str, keys: Sequence[str]) -> KeyedTable:
        return KeyedTable(self.spark, self.path(name), keys)

    def day_table(self, name: str) -> DayPartitionedTable:
        return DayPartitionedTable(self.spark, self.path(name))

    def drain(self, outputs: Iterable[Output]) -> None:
        """Run streaming outputs from their checkpoints until all available input is processed."""
        run(outputs, StreamOptions(self.checkpoints, trigger=None))

    def keep_current(
        self, name: str, aggregate: DataFrame, keys: Sequence[str]
    ) -> DataFrame:
        """Upsert a streaming aggregate's changed rows into a keyed table and return its contents."""
        table = self.keyed_table(name, keys)
        self.drain([Output(name, aggregate, "update", table)])
        return table.read()

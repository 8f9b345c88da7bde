"""Statistics tables that are updated incrementally, without rescanning the full history."""

import datetime
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.functions.times import local_day, on_local_days
from cabflow.operators.messages import read_window_stats
from cabflow.operators.published_stats import rollup_daily_stats, get_latest_stats
from cabflow.operators.ride_stats import (
    flatten_window,
    merge_route_totals,
    route_stats_from_totals,
    compute_route_totals,
    compute_window_stats,
)
from cabflow.schemas import DROPOFF_TIME
from cabflow.sources.registry import SchemaRegistry
from cabflow.sources.sinks import cached
from cabflow.sources.stores import DayPartitionedTable, Sink, SnapshotTable


def backfill_window_stats(
    rides: DataFrame,
    table: DayPartitionedTable,
    days: Collection[datetime.date] | None = None,
) -> None:
    """Recompute half-hour route statistics for the given local days only (default: all days)."""
    if days is not None:
        rides = rides.filter(on_local_days(DROPOFF_TIME, days))
    stats = flatten_window(compute_window_stats(rides))
    table.write(
        stats.select(local_day("window_start").alias("local_day"), "*"), days=days or ()
    )


class RouteStatsTable:
    """Route statistics aggregated over daily loads. A load is the rides received on one local day.

    Each table version is committed atomically with a manifest of the loads it includes.
    """

    _LOADS_FILE = "_loads.txt"

    def __init__(self, spark: SparkSession, path: str):
        self._totals = SnapshotTable(spark, path)

    def read(self) -> DataFrame:
        """Return per-route statistics, with the first and last load containing each route."""
        return route_stats_from_totals(self._totals.read())

    def loads(self) -> set[datetime.date]:
        """Return the days that have already been merged."""
        return set(
            map(
                datetime.date.fromisoformat, self._totals.note(self._LOADS_FILE).split()
            )
        )

    def merge(
        self, rides: DataFrame, days: Collection[datetime.date]
    ) -> set[datetime.date]:
        """Merge the loads for ``days``, skipping any already merged, and return the new days."""
        merged_days = self.loads()
        new_days = set(days) - merged_days
        if not new_days and self._totals.newest():
            return new_days
        totals = compute_route_totals(
            rides.filter(on_local_days("received_at", new_days)),
            local_day(F.min("received_at")).alias("first_load"),
            local_day(F.max("received_at")).alias("last_load"),
        )
        if merged_days:
            load_aggs = F.min("first_load").alias("first_load"), F.max(
                "last_load"
            ).alias("last_load")
            totals = merge_route_totals(self._totals.read(), totals, *load_aggs)
        manifest = "\n".join(day.isoformat() for day in sorted(merged_days | new_days))
        self._totals.write(totals, notes={self._LOADS_FILE: manifest})
        return new_days


@dataclass(frozen=True)
class StatsCompactor:
    """A sink that upserts messages from a statistics topic into ``table``.

    The table stores the latest message per window and route along with its position in the topic,
    so the result is independent of arrival order and batching. An upsert rewrites only the affected
    day partitions. If ``daily`` is given, its rollups for those days are recomputed.
    """

    registry: SchemaRegistry
    topic: str
    table: DayPartitionedTable
    quarantine: Sink
    daily: DayPartitionedTable | None = None

    def write(self, df: DataFrame, label: str | None = None) -> bool:
        stats, malformed = read_window_stats(df, self.registry, self.topic)
        self.quarantine.write(malformed, label)
        with cached(get_latest_stats(flatten_window(stats))) as incoming:
            (days,) = incoming.select(
                F.collect_set("local_day").cast("array<string>")
            ).first()
            if self.table.live_parts(days):
                incoming = get_latest_stats(incoming.unionByName(self.table.read(days)))
            self.table.write(incoming, label)
        if self.daily is not None:
            self.daily.write(rollup_daily_stats(self.table.read(days)), label)
        return True

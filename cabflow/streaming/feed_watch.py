"""Monitor vendor feeds for late rides, inactivity and reversals.

These jobs expect rides in ``received_at`` order. Results do not depend on batch boundaries.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cabflow.functions.rides import is_positive
from cabflow.functions.times import (
    HOUR_SECONDS,
    WATERMARK_SECONDS,
    add_seconds,
    seconds_between,
)
from cabflow.operators.history import last_arrival
from cabflow.operators.lateness import unusable_time_reason
from cabflow.operators.sizing import join_lookup
from cabflow.operators.skew import with_preceding_max
from cabflow.operators.split import split_by_reason
from cabflow.schemas import DROPOFF_TIME, TRIP_KEY
from cabflow.sources.filesystem import materialize
from cabflow.sources.sinks import SinkBranch, RoutingSink, FanOutSink, TransformSink
from cabflow.sources.stores import AppendLog, Sink, SnapshotTable
from cabflow.streaming.runner import Output

_WATERMARK_COL = "vendor_front"
_PAYMENT_KEY = (*TRIP_KEY, "total_amount")


def divert_late_rides(
    rides: DataFrame,
    watermarks: SnapshotTable,
    on_time: Sink,
    late: Sink,
    quarantine: Sink,
    grace_seconds: int = WATERMARK_SECONDS,
) -> list[Output]:
    """Route rides that end more than ``grace_seconds`` before their vendor's watermark to ``late``.

    The watermark is the latest dropoff time previously received from the vendor. It is persisted
    between batches in ``watermarks``, because a stateful operator keyed by vendor would process
    the largest vendor's entire feed in a single task.
    """
    router = _LateRideRouter(watermarks, on_time, late, quarantine, grace_seconds)
    # The router uses each batch several times; FanOutSink caches it so the source is read once.
    return [Output("late_rides", rides, "append", FanOutSink(router))]


@dataclass(frozen=True)
class _LateRideRouter:
    fronts: SnapshotTable
    on_time: Sink
    late: Sink
    quarantine: Sink
    grace_seconds: int

    def write(self, rows: DataFrame, label: str | None = None) -> bool:
        # Watermarks are committed last, so a partially written batch is retried with the old ones.
        if self.fronts.has(label):
            return False
        reason = F.when(F.col("vendor_id").isNull(), "null_vendor")
        valid_df, invalid_df = split_by_reason(
            rows, reason.otherwise(unusable_time_reason(DROPOFF_TIME))
        )
        if self.fronts.newest():
            valid_df = valid_df.unionByName(
                self.fronts.read(), allowMissingColumns=True
            )
        lateness_df = (
            with_preceding_max(
                valid_df,
                ["vendor_id"],
                ["record_id"],
                "received_at",
                DROPOFF_TIME,
                _WATERMARK_COL,
            )
            .dropna(subset="record_id")
            .withColumn("behind_sec", seconds_between(DROPOFF_TIME, _WATERMARK_COL))
        )
        is_late = add_seconds(DROPOFF_TIME, self.grace_seconds) < F.col(_WATERMARK_COL)
        RoutingSink(
            SinkBranch(
                self.quarantine, [*rows.columns, "reason"], F.col("reason").isNotNull()
            ),
            SinkBranch(self.late, lateness_df.columns, is_late),
            SinkBranch(self.on_time, rows.columns),
        ).write(lateness_df.unionByName(invalid_df, allowMissingColumns=True), label)
        return self.fronts.write(_compute_vendor_watermarks(valid_df), label)


def _compute_vendor_watermarks(rides: DataFrame) -> DataFrame:
    """Return the maximum dropoff times seen so far, in at most two rows per vendor.

    The latest arrival timestamp gets its own row, because the next batch may contain more rides
    with the same timestamp.
    """
    before_last_arrival = F.timestamp_micros(F.unix_micros(last_arrival(rides)) - 1)
    return (
        rides.withColumn("received_at", F.greatest("received_at", before_last_arrival))
        .groupBy("vendor_id", "received_at")
        .agg(F.max(DROPOFF_TIME).alias(DROPOFF_TIME))
    )


def detect_vendor_inactivity(
    rides: DataFrame, alerts: Sink, gap_seconds: int = 600
) -> list[Output]:
    """Write all past and ongoing feed gaps over ``gap_seconds`` to ``alerts`` on each trigger.

    Ongoing gaps are measured against the latest arrival, not the wall clock. State is one row per
    vendor session, which amounts to one per alert.
    """
    sessions = rides.groupBy(
        "vendor_id", F.session_window("received_at", f"{gap_seconds} seconds")
    ).agg(F.max("received_at").alias("last_seen"))

    def find_gaps(sessions_df: DataFrame) -> DataFrame:
        vendor_window = Window.partitionBy("vendor_id").orderBy("last_seen")
        gap_end = F.coalesce(
            "resumed_at", sessions_df.select(F.max("last_seen")).scalar()
        )
        return (
            sessions_df.filter(F.col("vendor_id").isNotNull())
            .withColumn(
                "resumed_at", F.lead("session_window.start").over(vendor_window)
            )
            .filter(gap_end > add_seconds("last_seen", gap_seconds))
            .withColumn("silent_sec", seconds_between("last_seen", gap_end))
            .select("vendor_id", "last_seen", "resumed_at", "silent_sec")
        )

    # The sessions are read twice; FanOutSink caches them so the stateful aggregation runs once.
    return [
        Output(
            "vendor_spells",
            sessions,
            "complete",
            FanOutSink(TransformSink(find_gaps, alerts)),
        )
    ]


def match_reversals(
    rides: DataFrame,
    log: Sink,
    within_hours: int = 24,
    num_salts: int = 4,
    memory: str | None = None,
) -> list[Output]:
    """Log each reversal on arrival, and again for every charge that it cancels.

    Uses a stream-stream join that evicts charges after ``within_hours``. An outer join would delay
    unmatched reversals until later rides advance the watermark, and lose those at the end of the
    stream. Logging arrivals lets ``resolve_reversals`` report them immediately.

    The join key is salted on both sides. Each side hashes to one of its own ``num_salts`` values
    and is replicated across all of the other side's, so every pair matches exactly once and skew
    from duplicates on either side is reduced by a factor of ``num_salts``.

    Salting stores every charge in the join state ``num_salts`` times, though few are ever reversed.
    If a ``memory`` directory is given, charges are buffered in a table there and enter the join
    only once a reversal matches their trip and amount. Each batch rewrites that table, so this
    option is intended for large batches.
    """
    outputs, retention_seconds = [], WATERMARK_SECONDS
    if memory is not None:
        retention_seconds += within_hours * HOUR_SECONDS
        payments = rides.select("record_id", "received_at", *_PAYMENT_KEY)
        candidate_log = AppendLog(rides.sparkSession, f"{memory}/admitted")
        pending_table = SnapshotTable(rides.sparkSession, f"{memory}/waiting", keep=2)
        prefilter = _ChargePrefilter(pending_table, candidate_log, retention_seconds)
        outputs.append(
            Output("screened_charges", payments, "append", prefilter, is_followed=True)
        )
        rides = candidate_log.follow(payments)

    def prepare_join_side(
        rows: DataFrame, side: str, other_side: str, delay_seconds: int
    ) -> DataFrame:
        return rows.select(
            F.col("record_id").alias(f"{side}_id"),
            F.col("received_at").alias(f"{side}_at"),
            *TRIP_KEY,
            F.abs("total_amount").alias("refunded_amount"),
            F.pmod(F.hash("record_id"), F.lit(num_salts)).alias(f"{side}_line"),
            F.explode(F.sequence(F.lit(0), F.lit(num_salts - 1))).alias(
                f"{other_side}_line"
            ),
        ).withWatermark(f"{side}_at", f"{delay_seconds} seconds")

    charges = prepare_join_side(
        rides.filter(is_positive("total_amount")),
        "charge",
        "reversal",
        retention_seconds,
    )
    reversals = prepare_join_side(
        _filter_reversals(rides), "reversal", "charge", WATERMARK_SECONDS
    )
    deadline = F.col("charge_at") + F.make_interval(hours=F.lit(within_hours))
    matches = (
        reversals.join(
            charges, [*TRIP_KEY, "refunded_amount", "charge_line", "reversal_line"]
        )
        .filter(F.col("reversal_at").between(F.col("charge_at"), deadline))
        .select(
            "reversal_id",
            "charge_id",
            "refunded_amount",
            seconds_between("charge_at", "reversal_at").alias("delay_sec"),
        )
    )
    arrivals = reversals.filter("charge_line = 0").select(
        "reversal_id", "refunded_amount"
    )
    entries = matches.unionByName(arrivals, allowMissingColumns=True)
    return [*outputs, Output("reversals", entries, "append", log)]


def _filter_reversals(rides: DataFrame) -> DataFrame:
    return rides.filter(F.col("total_amount") < 0)


@dataclass(frozen=True)
class _ChargePrefilter:
    """Forwards each reversal immediately, and each charge once, on its first matching reversal."""

    waiting: SnapshotTable
    admitted: Sink
    wait_seconds: int

    def write(self, rows: DataFrame, label: str | None = None) -> bool:
        # The buffer is committed last, so a partially written batch is retried with the old one.
        if self.waiting.has(label):
            return False
        payments = (
            rows.unionByName(self.waiting.read()) if self.waiting.newest() else rows
        )
        refunds = _filter_reversals(payments).withColumn(
            "total_amount", -F.col("total_amount")
        )
        refund_keys = materialize(refunds.select(*_PAYMENT_KEY).distinct())
        charges = join_lookup(payments, refund_keys, _PAYMENT_KEY, "left_semi")
        self.admitted.write(_filter_reversals(rows).unionByName(charges), label)
        # Buffer reversals too: the next batch may contain their charge with the same timestamp.
        cutoff = add_seconds(last_arrival(payments), -self.wait_seconds)
        recent_df = payments.filter(F.col("received_at") >= cutoff)
        return self.waiting.write(
            join_lookup(recent_df, refund_keys, _PAYMENT_KEY, "left_anti"), label
        )


def resolve_reversals(log_df: DataFrame) -> DataFrame:
    """Return the matches in a reversal log, plus a null-charge row for each unmatched reversal."""
    matched_df = log_df.filter(F.col("charge_id").isNotNull())
    unmatched_df = log_df.filter(F.col("charge_id").isNull()).join(
        matched_df.select("reversal_id").distinct(), "reversal_id", "left_anti"
    )
    return matched_df.unionByName(unmatched_df)

"""Plans that read, rewrite and audit the captured topics."""

from functools import partial
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.jobs.migrate import ORIGIN_HEADERS, rekey_topic, upgrade_topic
from cabflow.jobs.read_back import consume_as_groups, result_decoding, ride_decoding
from cabflow.jobs.stats_tables import StatsCompactor
from cabflow.operators import messages, published_stats, topic_health
from cabflow.operators.ride_stats import flatten_window
from cabflow.plans.workspace import Workspace
from cabflow.schemas import (
    DROPOFF_TIME,
    MESSAGE_POSITION,
    RIDE_EXTRAS_SCHEMA,
    RIDE_FIELDS,
    RIDE_TOPIC,
    ROUTE,
    WINDOW_BOUNDS,
    WINDOW_METRICS,
    WINDOW_STATS_TOPIC,
)
from cabflow.sources.tables import read_table
from cabflow.streaming.runner import Output

# Consumer group under which the ride reader commits its offsets.
CONSUMER_GROUP = "ride-console"


def read_back_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the key and value of every ride message using its writer schema."""
    workspace = Workspace(spark, data_dir, "read_back_rides")
    rides, rejected = messages.read_rides(
        workspace.ride_topic.read(), workspace.registry, RIDE_TOPIC
    )
    workspace.quarantine.write(rejected)
    return rides.select(*MESSAGE_POSITION, "key_vendor_id", *RIDE_FIELDS)


def read_back_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode every message in the statistics topic, including republished results."""
    workspace = Workspace(spark, data_dir, "read_back_window_stats")
    raw_messages = workspace.stats_topic.read()
    stats, rejected = messages.read_window_stats(
        raw_messages, workspace.registry, WINDOW_STATS_TOPIC
    )
    workspace.quarantine.write(rejected)
    return flatten_window(
        stats.select(*MESSAGE_POSITION, "window", *ROUTE, *WINDOW_METRICS)
    )


def resume_ride_read_back(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume reading rides from the consumer group's committed offsets, and commit new offsets."""
    workspace = Workspace(spark, data_dir, "resume_ride_read_back")
    sink = workspace.log("rides")
    consume_as_groups(
        workspace.ride_topic,
        ride_decoding(workspace.registry, RIDE_TOPIC),
        {CONSUMER_GROUP: sink},
        workspace.table("consumer_commits"),
        workspace.quarantine,
        new_commits=workspace.log("commits"),
    )
    return sink.read().drop("key_vendor_id")


def read_topics_as_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Consume each consumer group's backlog on both topics, and report each message's outcome."""
    workspace = Workspace(spark, data_dir, "read_topics_as_groups")
    commits = workspace.table("consumer_commits")
    groups = sorted(
        name for (name,) in commits.select("group_name").distinct().collect()
    )
    reports = []
    for topic, make_decoder, time_field, amount_field in (
        (workspace.ride_topic, ride_decoding, DROPOFF_TIME, "total_amount"),
        (
            workspace.stats_topic,
            result_decoding,
            "window.start",
            "avg_window_total_amount",
        ),
    ):
        group_dirs = {
            group: f"delivered/group={quote(group, safe='')}" for group in groups
        }
        outcomes = consume_as_groups(
            topic,
            make_decoder(workspace.registry, topic.name),
            {
                group: workspace.log(f"{group_dir}/{topic.name}")
                for group, group_dir in group_dirs.items()
            },
            commits,
            workspace.quarantine,
            new_commits=workspace.log("commits"),
        )
        fields_by_alias = dict(zip(ROUTE, ROUTE)) | {
            "event_time": time_field,
            "amount": amount_field,
        }
        record_cols = (
            F.when(F.col("outcome") == "delivered", F.col(f"record.{field}")).alias(
                alias
            )
            for alias, field in fields_by_alias.items()
        )
        topic_col = F.lit(topic.name).alias("topic")
        reports.append(
            outcomes.select(
                "group_name", topic_col, *MESSAGE_POSITION, "outcome", *record_cols
            )
        )
    return reports[0].union(reports[1])


def decode_all_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode a topic with mixed schema versions into one table with the fields of all versions."""
    workspace = Workspace(spark, data_dir, "decode_all_schema_versions")
    raw_messages = workspace.ride_topic.read()
    decode = partial(
        messages.read_all_versions, registry=workspace.registry, topic=RIDE_TOPIC
    )
    workspace.quarantine.write(
        messages.drop_redeliveries(decode(raw_messages).rejected)
    )
    return decode(messages.drop_redeliveries(raw_messages)).accepted.select(
        *MESSAGE_POSITION,
        "schema_id",
        "version_no",
        *RIDE_FIELDS,
        *RIDE_EXTRAS_SCHEMA.names,
    )


def upgrade_ride_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the ride topic to the latest schema so consumers that assume it don't lose rides."""
    workspace = Workspace(spark, data_dir, "upgrade_ride_messages")
    upgraded_topic = workspace.new_topic(f"{RIDE_TOPIC}_upgraded")
    upgrade_topic(
        workspace.ride_topic, upgraded_topic, workspace.registry, workspace.quarantine
    )
    return upgraded_topic.read(ORIGIN_HEADERS).select(
        *(F.col(f"old_{name}").alias(name) for name in MESSAGE_POSITION),
        "old_schema_id",
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    )


def rekey_ride_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rekey the ride topic by route into a new 12-partition topic, and return its messages."""
    workspace = Workspace(spark, data_dir, "rekey_ride_topic")
    rekeyed_topic = workspace.new_topic(f"{RIDE_TOPIC}_by_route").create()
    rekey_topic(
        workspace.ride_topic, rekeyed_topic, workspace.registry, workspace.quarantine
    )
    return rekeyed_topic.read(ORIGIN_HEADERS).select(
        *(F.col(f"old_{name}").alias(name) for name in MESSAGE_POSITION),
        F.col("partition_id").alias("new_partition"),
        F.col("msg_offset").alias("new_offset"),
        "msg_timestamp",
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    )


def compact_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the statistics topic in two batches into a table of the latest record per key."""
    workspace = Workspace(spark, data_dir, "compact_window_stats")
    table = workspace.day_table("window_stats")
    compactor = StatsCompactor(
        workspace.registry, WINDOW_STATS_TOPIC, table, workspace.quarantine
    )
    raw_messages = workspace.stats_topic.read()
    (cutoff_seconds,) = raw_messages.select(
        F.avg(F.unix_seconds("msg_timestamp")).cast("long")
    ).first()
    is_before_cutoff = F.col("msg_timestamp") < F.timestamp_seconds(
        F.lit(cutoff_seconds)
    )
    for batch in (
        raw_messages.filter(is_before_cutoff),
        raw_messages.filter(~is_before_cutoff),
    ):
        compactor.write(batch)
    return table.read().select(
        *WINDOW_BOUNDS,
        *ROUTE,
        *WINDOW_METRICS,
        F.col("msg_timestamp").alias("published_at"),
    )


def stream_rollup_published_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the statistics topic and roll up each 30-minute window's latest results by day."""
    workspace = Workspace(spark, data_dir, "stream_rollup_published_stats")
    windowed = workspace.day_table("window_stats")
    daily = workspace.day_table("daily_stats")
    compactor = StatsCompactor(
        workspace.registry, WINDOW_STATS_TOPIC, windowed, workspace.quarantine, daily
    )
    workspace.drain(
        [Output("rollup", workspace.stats_topic.read_stream(), "append", compactor)]
    )
    return daily.read()


def window_stats_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each window's statistics last changed, and how many messages are redundant."""
    workspace = Workspace(spark, data_dir, "window_stats_revisions")
    deduplicated = messages.drop_redeliveries(workspace.stats_topic.read())
    stats = messages.read_window_stats(
        deduplicated, workspace.registry, WINDOW_STATS_TOPIC
    ).accepted
    return published_stats.count_revisions(flatten_window(stats))


def frame_schema_id_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which schema IDs are in use on each topic, and whether they are registered."""
    schema_versions = read_table(spark, data_dir, "schema_versions")
    return topic_health.count_schema_ids(
        _read_ride_and_stat_messages(spark, data_dir), schema_versions
    )


def misread_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the dropped, corrupted and spurious rides caused by always using the latest schema."""
    workspace = Workspace(spark, data_dir, "misread_messages")
    return topic_health.audit_latest_schema_decoding(
        workspace.ride_topic.read(), workspace.registry, RIDE_TOPIC
    )


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each partition for offset gaps, redeliveries and out-of-order timestamps."""
    return topic_health.audit_offsets(_read_ride_and_stat_messages(spark, data_dir))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag on every partition of the topics it reads."""
    commits = read_table(spark, data_dir, "consumer_commits")
    return topic_health.consumer_lag(
        commits, _read_ride_and_stat_messages(spark, data_dir)
    )


def partition_key_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure partition skew from keying by vendor, and count keys that don't match their payload."""
    workspace = Workspace(spark, data_dir, "partition_key_skew")
    return topic_health.compute_key_skew(
        workspace.ride_topic.read(), workspace.registry, RIDE_TOPIC
    )


def _read_ride_and_stat_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    ride_messages = read_table(spark, data_dir, "ride_messages")
    return ride_messages.unionByName(
        read_table(spark, data_dir, "window_stat_messages")
    )

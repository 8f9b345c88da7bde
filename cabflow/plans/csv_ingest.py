"""Plans that ingest supplier CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.jobs.csv_load import load_csv, load_whole_files
from cabflow.jobs.publish import ride_publisher
from cabflow.operators.csv_rides import parse_ride_lines, split_parsed_lines
from cabflow.operators.messages import drop_redeliveries, read_rides
from cabflow.operators.topic_health import reconcile
from cabflow.plans.ride_topic import last_published_stats, publish_window_stats
from cabflow.plans.workspace import Workspace
from cabflow.schemas import CSV_LINE_SCHEMA, LINE_POSITION, RIDE_TOPIC
from cabflow.sources.tables import read_table
from cabflow.streaming.ride_app import topic_feed


def csv_typed_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load CSV lines into a typed ride table and quarantine malformed lines."""
    workspace = Workspace(spark, data_dir, "csv_typed_load")
    ride_sink = workspace.log("rides")
    load_csv(workspace.table("ride_csv_lines"), ride_sink, workspace.quarantine)
    return ride_sink.read()


def csv_reject_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each rejected CSV line with its first validation error, for the supplier to fix."""
    lines = read_table(spark, data_dir, "ride_csv_lines")
    return split_parsed_lines(parse_ride_lines(lines)).rejected


def csv_strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load or reject each file as a whole, and report its loaded ride count and total amount."""
    workspace = Workspace(spark, data_dir, "csv_strict_load")
    ride_sink = workspace.log("rides")
    statuses = load_whole_files(
        workspace.table("ride_csv_lines"), ride_sink, workspace.quarantine
    )
    totals = (
        ride_sink.read()
        .groupBy("file_name")
        .agg(
            F.count("*").alias("loaded_rides"),
            F.sum("total_amount").alias("loaded_total"),
        )
    )
    return statuses.join(totals, "file_name", "left").fillna(
        0, ["loaded_rides", "loaded_total"]
    )


def publish_rides_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each well-formed CSV line as a framed Avro ride, keyed by vendor."""
    workspace = Workspace(spark, data_dir, "publish_rides_from_csv")
    topic = workspace.new_topic(RIDE_TOPIC)
    load_csv(
        workspace.table("ride_csv_lines"),
        ride_publisher(topic, workspace.registry),
        workspace.quarantine,
    )
    return topic.read(headers=[CSV_LINE_SCHEMA[name] for name in LINE_POSITION]).select(
        *LINE_POSITION,
        "topic",
        F.hex("msg_key").alias("key_hex"),
        F.hex("msg_value").alias("value_hex"),
    )


def csv_to_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: CSV, ride topic, streaming aggregation, stats topic and consumer."""
    workspace = Workspace(spark, data_dir, "csv_to_window_stats")
    topic = workspace.new_topic(RIDE_TOPIC)
    load_csv(
        workspace.table("ride_csv_lines"),
        ride_publisher(topic, workspace.registry),
        workspace.quarantine,
    )
    stats_topic = publish_window_stats(workspace, topic_feed(topic, workspace.registry))
    return last_published_stats(workspace, stats_topic)


def reconcile_csv_with_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile CSV rides with the ride topic, flagging missing rides and count mismatches."""
    workspace = Workspace(spark, data_dir, "reconcile_csv_with_topic")
    csv_rides = split_parsed_lines(
        parse_ride_lines(workspace.table("ride_csv_lines"))
    ).accepted
    messages = drop_redeliveries(workspace.ride_topic.read())
    return reconcile(
        csv_rides, read_rides(messages, workspace.registry, RIDE_TOPIC).accepted
    )

"""Tests for topics, schema registries, and the batch jobs that produce and consume messages."""

import io
import json
import urllib.error
import urllib.request
import zlib

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import LongType

from cabflow.jobs.migrate import ORIGIN_HEADERS, rekey_topic, upgrade_topic
from cabflow.jobs.read_back import at_or_after_offsets, consume_as_groups, ride_decoding
from cabflow.operators.messages import read_rides
from cabflow.operators.topic_health import audit_offsets
from cabflow.schemas import MESSAGE_SCHEMA, RIDE_TOPIC, build_schema
from cabflow.sources.registry import HttpRegistry, TableRegistry
from cabflow.sources.topics import KafkaTopic, from_kafka_records, to_kafka_records
from cabflow.streaming import ingest
from tests import builders, edge_cases
from tests.builders import (
    MINUTES_PER_DAY,
    LATEST_ID,
    OLD_ID,
    timestamp_at,
    encode_framed,
    make_message,
    make_record_schema,
    ride,
)
from tests.checks import FailingSink, group_rows, get_physical_plan, collect_rows

FIRST, SECOND = (
    json.dumps(make_record_schema("Count", count=avro_type))
    for avro_type in ("int", "long")
)


@pytest.fixture
def registry_service(monkeypatch):
    """Mock the schema registry REST API in memory and return a dummy base URL."""
    entries = []

    def fake_urlopen(request, timeout):
        subject, *subpath = request.full_url.partition("/subjects/")[2].split("/")
        versions = [entry for entry in entries if entry["subject"] == subject]
        body = request.data and json.loads(request.data)
        if body and subpath:
            response = {"id": len(entries) + 1}
            entries.append(
                response | body | {"subject": subject, "version": len(versions) + 1}
            )
        elif not versions:
            raise urllib.error.HTTPError(
                request.full_url, 404, "no such subject", None, None
            )
        elif body:
            response = next(
                entry for entry in versions if entry["schema"] == body["schema"]
            )
        else:
            response = (
                versions[int(subpath[1]) - 1]
                if subpath[1:]
                else [entry["version"] for entry in versions]
            )
        return io.BytesIO(json.dumps(response).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    return "http://registry.invalid/"


@pytest.mark.parametrize("kind", ["table", "service"])
def test_schema_ids_are_consistent_across_registry_clients(
    spark, tmp_path, registry_service, kind
):
    client_a, client_b = (
        (
            TableRegistry(spark, str(tmp_path))
            if kind == "table"
            else HttpRegistry(registry_service)
        )
        for _ in range(2)
    )
    with pytest.raises(LookupError):
        client_a.latest("counts-value")
    v1 = client_a.register("counts-value", FIRST)
    v2 = client_b.register("counts-value", SECOND)
    assert [(v.schema_id, v.version_no) for v in (v1, v2)] == [(1, 1), (2, 2)]
    assert client_a.latest("counts-value") == v2
    assert client_b.register("counts-value", FIRST.replace("Count", "Renamed")) == v1


def test_registry_copies_seed_table_without_modifying_it(work):
    assert work.registry.latest("rides_avro-value").schema_id == LATEST_ID
    assert work.registry.register("counts-value", FIRST).schema_id == LATEST_ID + 1
    assert work.table("schema_versions").count() == len(builders.REGISTRY_ROWS)
    assert work.snapshot("registry").read().count() == len(builders.REGISTRY_ROWS) + 1


def test_messages_round_trip_through_kafka_connector_schema(spark):
    sent_df = spark.createDataFrame([(b"v", 7)], "msg_value binary, line_no long")
    broker_metadata = {
        "topic": "t",
        "partition": 1,
        "offset": 2,
        "timestamp": timestamp_at(),
        "timestampType": 0,
    }
    records_df = to_kafka_records(sent_df).withColumns(
        {k: F.lit(v) for k, v in broker_metadata.items()}
    )
    received_df = from_kafka_records(
        records_df, build_schema(line_no=LongType(), absent=LongType())
    )
    assert received_df.columns[:-2] == MESSAGE_SCHEMA.names
    expected = make_message(2, b"v", topic="t", partition_id=1, line_no=7, absent=None)
    assert collect_rows(received_df) == [expected]


def test_kafka_stream_reads_from_earliest_offset_in_bounded_batches(spark, monkeypatch):
    captured_options = {}

    def fake_load(_, **options):
        captured_options.update(options)
        metadata_ddl = "topic string, partition int, offset long, timestamp timestamp, timestampType int"
        return spark.createDataFrame([], f"key binary, value binary, {metadata_ddl}")

    monkeypatch.setattr(DataStreamReader, "load", fake_load)
    topic = KafkaTopic(spark, "rides", "broker.invalid:9092", {"minPartitions": "64"})
    assert topic.read_stream().schema == MESSAGE_SCHEMA
    assert int(captured_options.pop("maxOffsetsPerTrigger")) > 0
    assert captured_options == {
        "format": "kafka",
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "rides",
        "startingOffsets": "earliest",
        "minPartitions": "64",
    }


def test_copied_topic_shares_source_schemas_and_ids(work):
    for _ in range(2):
        work.registry.share(RIDE_TOPIC, "copy")
    schema_ids = [version.schema_id for version in work.registry.versions("copy-value")]
    assert schema_ids == [OLD_ID, builders.WIDE_ID, LATEST_ID]
    assert work.registry.latest("copy-key").schema_id == builders.KEY_ID


def test_read_rides_decodes_or_rejects_every_non_null_value(spark, work):
    # The last three values are intentionally invalid.
    values = [
        encode_framed(ride()),
        encode_framed(ride(), OLD_ID),
        None,
        b"",
        encode_framed(ride())[:-1],
    ]
    rows = [make_message(offset, value) for offset, value in enumerate(values)]
    messages_df = builders.make_dataframe(spark, "ride_messages", rows)
    rides_df, rejected_df = read_rides(messages_df, work.registry, RIDE_TOPIC)
    assert rides_df.select("msg_offset").collect() == [(0,)]
    reasons = dict(rejected_df.select("msg_offset", "reason").collect())
    assert reasons == {1: "missing_field", 3: "short_frame", 4: "bad_body"}


def test_upgrade_topic_is_idempotent(work, tmp_path):
    builders.add_parquet_file(tmp_path, "ride_messages", edge_cases.ride_messages())
    first_target = work.new_topic(RIDE_TOPIC)
    second_target = work.new_topic("twice")
    upgrade_topic(work.ride_topic, first_target, work.registry, work.quarantine)
    upgrade_topic(
        first_target, second_target, work.registry, work.log("second_quarantine")
    )
    first_values, second_values = (
        sorted(topic.read().select("msg_value").collect())
        for topic in (first_target, second_target)
    )
    assert first_values == second_values
    assert (
        len(first_values) + work.quarantine.read().count()
        == work.ride_topic.read().distinct().count()
    )
    assert work.log("second_quarantine").read().isEmpty()


def test_caught_up_consumer_has_no_pending_messages(spark, work, tmp_path):
    builders.add_parquet_file(tmp_path, "ride_messages", edge_cases.ride_messages())
    commits_df = builders.make_dataframe(
        spark, "consumer_commits", edge_cases.commits()
    )
    delivered = []
    for run in ("first", "second"):
        ride_log, reject_log, commit_log = (
            work.log(f"{run}/{log}") for log in ("rides", "rejects", "commits")
        )
        decode = ride_decoding(work.registry, RIDE_TOPIC)
        consume_as_groups(
            work.ride_topic,
            decode,
            {"ride-console": ride_log},
            commits_df,
            reject_log,
            commit_log,
        )
        commits_df = commit_log.read()
        delivered.append([not log.read().isEmpty() for log in (ride_log, reject_log)])
    assert delivered == [[True, True], [False, False]]


def test_offsets_are_not_committed_when_sink_fails(spark, work, tmp_path):
    builders.add_parquet_file(
        tmp_path, "ride_messages", [make_message(0, encode_framed(ride()))]
    )
    empty_commits_df = builders.make_dataframe(spark, "consumer_commits", [])
    commit_log = work.log("commits")
    decode = ride_decoding(work.registry, RIDE_TOPIC)
    with pytest.raises(RuntimeError, match=FailingSink.MESSAGE):
        consume_as_groups(
            work.ride_topic,
            decode,
            {"a": FailingSink()},
            empty_commits_df,
            work.quarantine,
            commit_log,
        )
    assert commit_log.newest() is None


def test_offset_filter_is_pushed_down_with_many_partitions(work, tmp_path):
    rows = [
        make_message(offset, None, partition_id=partition)
        for partition in (0, 299, 300)
        for offset in (4, 5)
    ]
    builders.add_parquet_file(tmp_path, "ride_messages", rows)
    unread_df = work.ride_topic.read().filter(
        at_or_after_offsets(dict.fromkeys(range(300), 5))
    )
    assert "GreaterThanOrEqual(msg_offset,5)" in get_physical_plan(unread_df)
    positions = sorted(unread_df.select("partition_id", "msg_offset").collect())
    assert positions == [(0, 5), (299, 5), (300, 4), (300, 5)]


def test_writes_partition_by_key_in_order_with_contiguous_offsets(spark, work):
    for start_id in (0, 500):
        numbers_df = spark.range(start_id, start_id + 500, numPartitions=4)
        key_expr = "cast(string(nullif(least(id % 9, 4), 0)) AS binary) AS msg_key"
        work.new_topic("numbers").write(
            numbers_df.selectExpr(key_expr, "x'00' AS msg_value", "id")
        )
    topic = work.new_topic("numbers")
    rows = collect_rows(topic.read(build_schema(id=LongType())).orderBy("msg_offset"))
    keyed_rows = (row for row in rows if row["msg_key"])
    assert all(
        row["partition_id"] == zlib.crc32(row["msg_key"]) % 12 for row in keyed_rows
    )
    assert len(rows) == 1000
    for partition_rows in group_rows(rows, lambda row: row["partition_id"]).values():
        assert [row["msg_offset"] for row in partition_rows] == list(
            range(len(partition_rows))
        )
        assert [row["id"] for row in partition_rows] == sorted(
            row["id"] for row in partition_rows
        )
    assert (
        audit_offsets(topic.read())
        .filter("missing_count + redelivered_count > 0")
        .isEmpty()
    )


def test_ingest_deduplicates_redeliveries_and_preserves_landing_day(
    spark, work, tmp_path
):
    day1_message = make_message(40, encode_framed(ride()), partition_id=3)
    day2_message = make_message(
        47,
        encode_framed(ride()),
        partition_id=3,
        msg_timestamp=timestamp_at(MINUTES_PER_DAY),
    )
    builders.add_parquet_file(
        tmp_path,
        "ride_messages",
        [day1_message, day2_message, day1_message, make_message(41, b"")],
    )
    valid_topic = work.new_topic("valid")
    landing_table = ingest.LandingTable(spark, work.path("landed"))
    work.drain(
        ingest.route_dead_letters(
            work.ride_topic, work.registry, valid_topic, work.quarantine
        )
    )
    latest_version = work.registry.latest("rides_avro-value")
    work.drain(
        ingest.land_rides(valid_topic.read_stream(), latest_version, landing_table)
    )
    landed_df = landing_table.read().selectExpr(
        "partition_id", "msg_offset", "string(landing_day)"
    )
    assert sorted(landed_df.collect()) == [(3, 40, "2025-03-03"), (3, 47, "2025-03-04")]


def test_unsupported_schema_version_only_affects_messages_using_it(
    spark, work, tmp_path
):
    schema_text = json.dumps(
        make_record_schema("Ride", vendor_id="int", photo=["null", "bytes"])
    )
    version = dict(
        schema_id=99, subject="rides_avro-value", version_no=5, schema_text=schema_text
    )
    builders.add_parquet_file(tmp_path, "schema_versions", [version])
    rows = [
        make_message(0, encode_framed(ride())),
        make_message(1, b"\0\0\0\0\x63\2\0"),
    ]
    messages_df = builders.make_dataframe(spark, "ride_messages", rows)
    rides_df, rejected_df = read_rides(messages_df, work.registry, RIDE_TOPIC)
    assert rides_df.select("msg_offset").collect() == [(0,)]
    assert rejected_df.select("schema_id", "reason").collect() == [
        (99, "unknown_schema")
    ]
    work.registry.share(RIDE_TOPIC, "copy")
    assert work.registry.register("copy-value", FIRST).version_no == 5


def test_rekey_topic_resumes_from_last_processed_offset(work, tmp_path):
    target_topic = work.new_topic("by_route").create()
    for offsets in ((3, 5), (8, 9), ()):
        new_messages = [
            make_message(offset, encode_framed(ride())) for offset in offsets * 2
        ]
        new_messages += [make_message(offset + 1, b"") for offset in offsets[1:]]
        builders.add_parquet_file(tmp_path, "ride_messages", new_messages)
        rekey_topic(work.ride_topic, target_topic, work.registry, work.quarantine)
    rekeyed_df = target_topic.read(ORIGIN_HEADERS).select(
        "msg_offset", "old_msg_offset"
    )
    assert sorted(rekeyed_df.collect()) == [(0, 3), (1, 5), (2, 8), (3, 9)]
    assert sorted(work.quarantine.read().select("msg_offset").collect()) == [
        (6,),
        (10,),
    ]

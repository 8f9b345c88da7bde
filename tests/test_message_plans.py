"""Test plans that read or write Avro messages against per-message reference results."""

import datetime
import itertools
import zlib
from collections import Counter
from functools import cached_property

import pytest

from cabflow.plans import csv_ingest, topic_readers
from cabflow.schemas import (
    DROPOFF_TIME,
    LINE_POSITION,
    MESSAGE_POSITION,
    RIDE_FIELDS,
    ROUTE,
    WINDOW_BOUNDS,
    WINDOW_METRICS,
)
from tests import brute_force, plain_avro
from tests.brute_force import flat
from tests.builders import INT, make_record_schema
from tests.checks import Rows, assert_same_rows, group_rows, pick, read_table_rows

RIDE_KEY = "rides_avro-key"
RIDE_VALUE = "rides_avro-value"
STATS_VALUE = "trip_stats_window-value"


def as_hex(value: bytes | None) -> str | None:
    return None if value is None else value.hex().upper()


def once(messages: Rows) -> Rows:
    return list(
        {(row["partition_id"], row["msg_offset"]): row for row in messages}.values()
    )


def encode_framed_hex(schema_id: int, row: dict, **fields: object) -> str:
    return as_hex(
        plain_avro.add_frame_header(
            schema_id, plain_avro.encode(row, make_record_schema("Row", **fields))
        )
    )


class Tables:
    """In-memory tables from a data directory, with helpers that mirror the jobs' decoding."""

    def __init__(self, data_dir: str):
        self.dir = data_dir
        self.registry = plain_avro.Registry(
            read_table_rows(data_dir, "schema_versions")
        )
        self.messages = read_table_rows(data_dir, "ride_messages")
        self.rides = read_table_rows(data_dir, "rides")
        self.csv_rides = brute_force.csv_rides(
            read_table_rows(data_dir, "ride_csv_lines")
        )
        self.streamed_rides = list(map(self.unchecked_ride, self.messages))

    def unchecked_ride(self, message: dict) -> dict:
        payload = message["msg_value"] and message["msg_value"][5:]
        latest_schema = self.registry.latest(RIDE_VALUE)["schema"]
        return pick(plain_avro.decode(payload, latest_schema), RIDE_FIELDS)

    def readable(self, messages: Rows, required_fields: tuple[str, ...] = ()) -> Rows:
        decoded = (
            (row, self.registry.read(row["msg_value"], RIDE_VALUE)) for row in messages
        )
        return [
            row | ride
            for row, ride in decoded
            if ride and set(required_fields) <= set(ride)
        ]

    def key_vendor(self, message: dict) -> int | None:
        return (self.registry.read(message["msg_key"], RIDE_KEY) or {}).get("vendor_id")

    @cached_property
    def stats(self) -> Rows:
        rows = read_table_rows(self.dir, "window_stat_messages")
        decoded = (
            (row, self.registry.read(row["msg_value"], STATS_VALUE)) for row in rows
        )
        return [row | flat(stats) for row, stats in decoded if stats]

    @cached_property
    def stat_histories(self) -> list[Rows]:
        """Deduplicated messages grouped by window and route, oldest first."""
        sort_columns = ("msg_timestamp", *MESSAGE_POSITION)
        sorted_stats = sorted(
            once(self.stats), key=lambda row: tuple(pick(row, sort_columns).values())
        )
        key_columns = (*WINDOW_BOUNDS, *ROUTE)
        return list(
            group_rows(
                sorted_stats, lambda row: tuple(pick(row, key_columns).values())
            ).values()
        )


@pytest.fixture(scope="module")
def tables(data_dir):
    return Tables(data_dir)


def build_expected_union(rides: Rows, dropoff_window_rides: Rows) -> Rows:
    columns = ("avg_duration_sec", "avg_total_amount", "trip_count")
    results = {
        "rides": [{"trip_count": len(rides)}],
        "trip_stats": brute_force.route_stats(rides),
        "trip_pick_up_count_window": brute_force.count_pickups(rides),
        "trip_drop_off_count_window": brute_force.count_dropoffs(dropoff_window_rides),
        "trip_stats_window": brute_force.compute_window_stats(dropoff_window_rides),
    }
    expected = []
    for name, rows in results.items():
        for row in rows:
            metrics = [
                None,
                None,
                *(v for k, v in row.items() if k not in ("window", *ROUTE)),
            ]
            keys = pick(flat(row), ("window_start", *ROUTE))
            expected.append(
                {"result_name": name, **keys, **dict(zip(columns, metrics[-3:]))}
            )
    return expected


def test_read_back_rides(spark, tables):
    columns = (*MESSAGE_POSITION, "key_vendor_id", *RIDE_FIELDS)
    expected = [
        pick(row | {"key_vendor_id": tables.key_vendor(row)}, columns)
        for row in tables.readable(tables.messages, RIDE_FIELDS)
    ]
    assert_same_rows(topic_readers.read_back_rides(spark, tables.dir), expected)


def test_read_back_window_stats(spark, tables):
    columns = (*MESSAGE_POSITION, *WINDOW_BOUNDS, *ROUTE, *WINDOW_METRICS)
    expected = [pick(row, columns) for row in tables.stats]
    assert_same_rows(topic_readers.read_back_window_stats(spark, tables.dir), expected)


def test_resume_ride_read_back(spark, tables):
    commits = read_table_rows(tables.dir, "consumer_commits")
    committed_offsets = {
        commit["partition_id"]: commit["next_offset"]
        for commit in sorted(
            commits, key=lambda row: (row["committed_at"], row["next_offset"])
        )
        if (commit["group_name"], commit["topic"]) == ("ride-console", "rides_avro")
    }
    expected = [
        pick(row, (*MESSAGE_POSITION, *RIDE_FIELDS))
        for row in tables.readable(once(tables.messages), RIDE_FIELDS)
        if row["msg_offset"]
        >= committed_offsets.get(row["partition_id"], row["msg_offset"])
    ]
    assert_same_rows(topic_readers.resume_ride_read_back(spark, tables.dir), expected)


def test_read_topics_as_groups(spark, tables):
    commits = read_table_rows(tables.dir, "consumer_commits")
    committed_offsets = {
        (commit["group_name"], commit["topic"], commit["partition_id"]): commit[
            "next_offset"
        ]
        for commit in sorted(
            commits, key=lambda row: (row["committed_at"], row["next_offset"])
        )
    }

    def build_expected_row(row: dict) -> dict:
        record = tables.registry.read(row["msg_value"], f"{row['topic']}-value") or {}
        outcome = "skipped" if row["msg_value"] is None else "rejected"
        values = [None] * 4
        for required_fields, time_col, amount_col in (
            (RIDE_FIELDS, DROPOFF_TIME, "total_amount"),
            (["window"], "window_start", "avg_window_total_amount"),
        ):
            if set(required_fields) <= set(record):
                outcome = "delivered"
                values = pick(flat(record), (*ROUTE, time_col, amount_col)).values()
        fields = dict(zip((*ROUTE, "event_time", "amount"), values))
        return pick(row, ("topic", *MESSAGE_POSITION)) | {"outcome": outcome} | fields

    messages = once(tables.messages) + once(
        read_table_rows(tables.dir, "window_stat_messages")
    )
    groups = {commit["group_name"] for commit in commits}
    expected = [
        {"group_name": group} | row
        for row in map(build_expected_row, messages)
        for group in groups
        if row["msg_offset"]
        >= committed_offsets.get((group, row["topic"], row["partition_id"]), -(2**63))
    ]
    assert_same_rows(topic_readers.read_topics_as_groups(spark, tables.dir), expected)


def test_rekey_ride_topic(spark, tables):
    expected, next_offsets = [], Counter()
    decoded = tables.readable(once(tables.messages))
    for row in sorted(
        decoded, key=lambda row: tuple(pick(row, MESSAGE_POSITION).values())
    ):
        key = encode_framed_hex(
            tables.registry.next_id, row, **dict.fromkeys(ROUTE, INT)
        )
        partition = zlib.crc32(bytes.fromhex(key)) % 12
        new_position = {
            "new_partition": partition,
            "new_offset": next_offsets[partition],
        }
        content = {"key_hex": key, "value_hex": as_hex(row["msg_value"])}
        timestamp = pick(row, ["msg_timestamp"])
        expected.append(
            pick(row, MESSAGE_POSITION) | new_position | timestamp | content
        )
        next_offsets[partition] += 1
    assert_same_rows(topic_readers.rekey_ride_topic(spark, tables.dir), expected)


def test_decode_all_schema_versions(spark, tables):
    fields = (*RIDE_FIELDS, "airport_fee", "meter_note")
    columns = (*MESSAGE_POSITION, "schema_id", "version_no", *fields)
    expected = [
        pick(row | tables.registry.named_by(row["msg_value"], RIDE_VALUE), columns)
        for row in tables.readable(once(tables.messages))
    ]
    assert_same_rows(
        topic_readers.decode_all_schema_versions(spark, tables.dir), expected
    )


def test_upgrade_ride_messages(spark, tables):
    surcharge_defaults = {"improvement_surcharge": 0.0, "congestion_surcharge": 0.0}
    expected = [
        {
            **pick(row, MESSAGE_POSITION),
            "old_schema_id": int.from_bytes(row["msg_value"][1:5]),
            "key_hex": as_hex(row["msg_key"]),
            "value_hex": as_hex(
                tables.registry.write(surcharge_defaults | row, RIDE_VALUE)
            ),
        }
        for row in tables.readable(once(tables.messages))
    ]
    assert_same_rows(topic_readers.upgrade_ride_messages(spark, tables.dir), expected)


def test_partition_key_skew(spark, tables):
    messages = once(tables.messages)
    groups = group_rows(
        messages, lambda row: (row["partition_id"], tables.key_vendor(row))
    )
    expected = [
        {
            "partition_id": partition,
            "key_vendor_id": vendor,
            "message_count": len(group),
            "value_bytes": sum(len(row["msg_value"] or b"") for row in group),
            "topic_share": len(group) / len(messages),
            "mismatch_count": sum(
                vendor not in (None, ride["vendor_id"])
                for ride in tables.readable(group)
            ),
        }
        for (partition, vendor), group in groups.items()
    ]
    assert_same_rows(topic_readers.partition_key_skew(spark, tables.dir), expected)


def test_misread_messages(spark, tables):
    def classify_message(row: dict) -> tuple:
        version = tables.registry.named_by(row["msg_value"], RIDE_VALUE)
        writer_record = tables.registry.read(row["msg_value"], RIDE_VALUE)
        unchecked_record = tables.unchecked_ride(row)
        if unchecked_record["vendor_id"] is None:
            outcome = "lost" if writer_record else "ignored"
        elif writer_record:
            outcome = (
                "exact"
                if str(pick(writer_record, RIDE_FIELDS)) == str(unchecked_record)
                else "garbled"
            )
        else:
            outcome = "invented"
        return version and version["schema_id"], outcome

    expected = [
        {
            **dict(zip(("schema_id", "outcome"), key)),
            "message_count": len(group),
            "last_seen": max(row["msg_timestamp"] for row in group),
        }
        for key, group in group_rows(tables.messages, classify_message).items()
    ]
    assert_same_rows(topic_readers.misread_messages(spark, tables.dir), expected)


def test_compact_window_stats(spark, tables):
    expected = [
        pick(latest, (*WINDOW_BOUNDS, *ROUTE, *WINDOW_METRICS))
        | {"published_at": latest["msg_timestamp"]}
        for *_, latest in tables.stat_histories
    ]
    assert_same_rows(topic_readers.compact_window_stats(spark, tables.dir), expected)


def test_window_stats_revisions(spark, tables):
    entries = []
    for history in tables.stat_histories:
        entries.append(history[0] | {"kind": "route"})
        for previous, current in itertools.pairwise(history):
            # Compare as strings so that NaN equals NaN.
            is_repeat = str(pick(previous, WINDOW_METRICS)) == str(
                pick(current, WINDOW_METRICS)
            )
            entries.append(current | {"kind": "repeat" if is_repeat else "revision"})
    expected = [
        {
            **pick(group[0], WINDOW_BOUNDS),
            "message_count": len(group),
            **{
                f"{kind}_count": sum(row["kind"] == kind for row in group)
                for kind in ("route", "revision", "repeat")
            },
            "settled_at": max(
                row["msg_timestamp"] for row in group if row["kind"] != "repeat"
            ),
        }
        for group in group_rows(
            entries, lambda row: (row["window_start"], row["window_end"])
        ).values()
    ]
    assert_same_rows(topic_readers.window_stats_revisions(spark, tables.dir), expected)


def test_stream_rollup_published_stats(spark, tables):
    def weighted_mean(windows: Rows, column: str) -> float | None:
        pairs = [
            (w[column], w["window_trip_count"] or 0)
            for w in windows
            if w[column] is not None
        ]
        total_weight = sum(count for _, count in pairs)
        return (
            sum(mean * count for mean, count in pairs) / total_weight
            if total_weight
            else None
        )

    latest_stats = (history[-1] for history in tables.stat_histories)
    daily_groups = group_rows(
        latest_stats,
        lambda w: (brute_force.local_day(w["window_start"]), *brute_force.route(w)),
    )
    expected = [
        {
            **dict(zip(("local_day", *ROUTE), key)),
            "window_count": len(windows),
            "trip_count": sum(window["window_trip_count"] or 0 for window in windows),
            "avg_duration_sec": weighted_mean(
                windows, "avg_window_trip_duration_in_sec"
            ),
            "avg_total_amount": weighted_mean(windows, "avg_window_total_amount"),
        }
        for key, windows in daily_groups.items()
    ]
    assert_same_rows(
        topic_readers.stream_rollup_published_stats(spark, tables.dir), expected
    )


def test_publish_rides_from_csv(spark, tables):
    expected = [
        {
            **pick(ride, LINE_POSITION),
            "topic": "rides_avro",
            "key_hex": as_hex(tables.registry.write(ride, RIDE_KEY)),
            "value_hex": as_hex(tables.registry.write(ride, RIDE_VALUE)),
        }
        for ride in tables.csv_rides
    ]
    assert_same_rows(csv_ingest.publish_rides_from_csv(spark, tables.dir), expected)


def test_csv_to_window_stats(spark, tables):
    expected = list(map(flat, brute_force.compute_window_stats(tables.csv_rides)))
    assert_same_rows(csv_ingest.csv_to_window_stats(spark, tables.dir), expected)


def test_reconcile_csv_with_topic(spark, tables):
    def get_match_key(ride: dict) -> tuple:
        return tuple(ride[name] for name in RIDE_FIELDS)

    csv_counts = Counter(map(get_match_key, tables.csv_rides))
    topic_counts = Counter(
        map(get_match_key, tables.readable(once(tables.messages), RIDE_FIELDS))
    )
    expected = []
    for ride in tables.csv_rides:
        csv_count = csv_counts[get_match_key(ride)]
        topic_count = topic_counts[get_match_key(ride)]
        status = (
            "ok"
            if topic_count == csv_count
            else "surplus" if topic_count > csv_count else "short"
        )
        status = status if topic_count else "missing"
        counts = {
            "csv_copies": csv_count,
            "topic_copies": topic_count,
            "status": status,
        }
        expected.append(pick(ride, LINE_POSITION) | counts)
    assert_same_rows(csv_ingest.reconcile_csv_with_topic(spark, tables.dir), expected)

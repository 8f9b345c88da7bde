"""Builders for small synthetic test tables."""

import datetime
import json
from collections.abc import Iterable
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from cabflow.schemas import (
    DROPOFF_TIME,
    PICKUP_TIME,
    RIDE_FIELDS,
    RIDE_SCHEMA,
    RIDE_TOPIC,
)
from cabflow.sources.tables import TABLE_SCHEMAS
from tests import plain_avro

LOCAL_TZ = datetime.timezone(datetime.timedelta(hours=5, minutes=30))

# Monday at 00:00 local time.
START = datetime.datetime(2025, 3, 3, tzinfo=LOCAL_TZ)
MINUTES_PER_DAY = 24 * 60


def timestamp_at(minutes: float = 0, seconds: float = 0) -> datetime.datetime:
    """Return the UTC timestamp at the given offset from ``START``."""
    return (START + datetime.timedelta(minutes=minutes, seconds=seconds)).astimezone(
        datetime.UTC
    )


def ride(
    end: float = 20, minutes: float = 10, route: tuple = (1, 2), **changes: Any
) -> dict:
    """Build a valid ride that ends and is received ``end`` minutes after ``START``."""
    trip = (
        1,
        timestamp_at(end - minutes),
        timestamp_at(end),
        1,
        2.5,
        1,
        "N",
        *route,
        1,
    )
    amounts = (9.0, 0.5, 0.5, 2.0, 0.0, 0.25, 14.75, 2.5)
    return {
        "received_at": timestamp_at(end),
        **dict(zip(RIDE_FIELDS, (*trip, *amounts))),
        **changes,
    }


def with_record_ids(rides: Iterable[dict]) -> list[dict]:
    return [{"record_id": record_id, **row} for record_id, row in enumerate(rides)]


def make_csv_line(**overrides: str) -> str:
    """Build the CSV line for a valid ride, with optional field overrides."""
    values = (
        ride()
        | {PICKUP_TIME: "2025-03-03 00:10:00", DROPOFF_TIME: "2025-03-03 00:20:00"}
        | overrides
    )
    return ",".join(str(values[name]) for name in RIDE_FIELDS)


def make_csv_file(name: str, lines: Iterable[str]) -> list[dict]:
    """Build rows for the CSV lines table: a header followed by ``lines``."""
    return [
        {"file_name": name, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate([",".join(RIDE_FIELDS), *lines], start=1)
    ]


def make_message(offset: int, value: bytes | None, **changes: Any) -> dict:
    return {
        "msg_offset": offset,
        "partition_id": 0,
        "topic": RIDE_TOPIC,
        "msg_key": None,
        "msg_value": value,
        "msg_timestamp": timestamp_at(),
        "timestamp_type": 0,
        **changes,
    }


def make_record_schema(name: str, **fields: Any) -> dict:
    """Build an Avro record schema."""
    return {
        "type": "record",
        "name": name,
        "fields": [
            {"name": field, "type": avro_type} for field, avro_type in fields.items()
        ],
    }


AVRO_TIMESTAMP = {"type": "long", "logicalType": "timestamp-millis"}
AVRO_WINDOW = [make_record_schema("window", start=AVRO_TIMESTAMP, end=AVRO_TIMESTAMP)]
INT = ["int", "null"]
LONG = ["long", "null"]
FLOAT = ["float", "null"]

_RIDE_TYPES = {
    field.name: (
        AVRO_TIMESTAMP
        if field.name in (PICKUP_TIME, DROPOFF_TIME)
        else field.dataType.simpleString()
    )
    for field in RIDE_SCHEMA
}
KEY_ID = 3
OLD_ID = 7
WIDE_ID = 300
LATEST_ID = 0x80000001
STATS_ID = 12
SCHEMAS = {
    KEY_ID: make_record_schema("Key", vendor_id="int"),
    OLD_ID: make_record_schema(
        "Ride", **{k: v for k, v in _RIDE_TYPES.items() if "surcharge" not in k}
    ),
    WIDE_ID: make_record_schema(
        "Ride",
        **_RIDE_TYPES,
        airport_fee=["null", "float"],
        meter_note=["null", "string"],
    ),
    LATEST_ID: make_record_schema("Ride", **_RIDE_TYPES),
    STATS_ID: make_record_schema(
        "Stats",
        window=AVRO_WINDOW,
        pu_location_id=INT,
        do_location_id=INT,
        avg_window_trip_duration_in_sec=FLOAT,
        avg_window_total_amount=FLOAT,
        window_trip_count=LONG,
    ),
}
REGISTRY_ROWS = [
    dict(
        schema_id=key,
        subject=subject,
        version_no=version,
        schema_text=json.dumps(SCHEMAS[key]),
    )
    for key, subject, version in (
        (LATEST_ID, "rides_avro-value", 4),
        (KEY_ID, "rides_avro-key", 1),
        (OLD_ID, "rides_avro-value", 1),
        (LATEST_ID, "rides_avro-value", 2),
        (WIDE_ID, "rides_avro-value", 3),
        (KEY_ID, "rides_replay-key", 1),
        (LATEST_ID, "rides_replay-value", 9),
        (STATS_ID, "trip_stats_window-value", 1),
    )
]


def encode_framed(record: dict, schema_id: int = LATEST_ID) -> bytes:
    return plain_avro.add_frame_header(
        schema_id, plain_avro.encode(record, SCHEMAS[schema_id])
    )


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, to_arrow_schema(TABLE_SCHEMAS[table_name]))


def make_dataframe(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def add_parquet_file(data_dir: Path, table_name: str, rows: list[dict]) -> str:
    """Append one Parquet file to a table under ``data_dir`` and return the table's path."""
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(path.iterdir()))}.parquet"
    # Write, then rename, so a running stream never sees a partial file.
    pq.write_table(make_arrow_table(table_name, rows), data_dir / file_name)
    (data_dir / file_name).rename(path / file_name)
    return str(path)

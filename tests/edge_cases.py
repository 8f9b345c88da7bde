"""Small synthetic tables dense in ties, nulls, boundary values and corrupt records.

Values are sampled from short lists with a fixed seed so that every threshold is hit exactly.
The malformed lines and messages are intentional.
"""

import datetime
import math
import random
from pathlib import Path

from cabflow.schemas import (
    DROPOFF_TIME,
    PICKUP_TIME,
    RIDE_FIELDS,
    RIDE_FLOAT_FIELDS,
    WINDOW_STATS_TOPIC,
)
from tests import builders, plain_avro
from tests.builders import (
    MINUTES_PER_DAY,
    timestamp_at,
    make_csv_line,
    encode_framed,
    make_message,
)

_ZONES = [1, 1, 1, 1, 2, 2, 3, 4, 5, 999, -7]
_EDGE_CASE_AMOUNTS = [
    0.0,
    -0.0,
    2.675,
    0.125,
    0.005,
    700.0,
    math.nan,
    math.inf,
    -math.inf,
]
_MICROSECOND = datetime.timedelta(microseconds=1)


def _seconds(seconds: float) -> datetime.timedelta:
    return datetime.timedelta(seconds=seconds)


def _make_random_ride(rng: random.Random) -> dict:
    midnight = rng.choice([0, 1, 2, 4, 6, 7, 8]) * MINUTES_PER_DAY
    dropoff_minute = midnight + rng.choice([-30, -1, 0, 1, 10, 20, 30, 31, 60])
    ride = builders.ride(dropoff_minute, route=(rng.choice(_ZONES), rng.choice(_ZONES)))
    ride["received_at"] += _seconds(
        rng.choice([0, 0, 0, 60, 60.001, 600, -5, 3 * 86_400])
    )
    ride[DROPOFF_TIME] -= rng.choice([0, 0, 0, 1]) * _MICROSECOND
    if rng.random() < 0.04:
        ride[DROPOFF_TIME] = plain_avro.EPOCH + _seconds(
            rng.choice([-1800.5, -1, 0, 900, 3.5e9])
        )
    durations = [
        600,
        600,
        600,
        300,
        900,
        1800,
        1.9,
        0.999,
        0,
        -1.9,
        -600,
        10_800.9,
        10_801,
    ]
    ride[PICKUP_TIME] = ride[DROPOFF_TIME] - _seconds(rng.choice(durations))
    ride["vendor_id"] = rng.choice([1, 1, 2, 3])
    ride["store_and_fwd_flag"] = rng.choice(
        ["N", "N", "N", "Y", "", " N", "n", "Ｎ", "x" * 300]
    )
    ride["total_amount"] += rng.choice([0, 0, 0, 0.004, 0.01, 1, 5, 5.01])
    if rng.random() < 0.3:
        ride[rng.choice(RIDE_FLOAT_FIELDS)] = rng.choice(_EDGE_CASE_AMOUNTS)
    return ride


def rides() -> list[dict]:
    rng, rows = random.Random(1), []
    for _ in range(900):
        ride = _make_random_ride(rng)
        if rng.random() < 0.25:
            ride[rng.choice(RIDE_FIELDS)] = None
        if rng.random() < 0.01:
            ride |= dict.fromkeys(RIDE_FIELDS)
        rows.append(ride)
        while rng.random() < 0.2:
            delay = _seconds(rng.choice([0, 0, 30, -30, 86_400, 86_400.001]))
            rows.append(ride | {"received_at": ride["received_at"] + delay})
            if rng.random() < 0.5 and ride["total_amount"] is not None:
                rows[-1]["total_amount"] = -ride["total_amount"]
    rng.shuffle(rows)
    return builders.with_record_ids(rows)


def zones() -> list[dict]:
    columns = builders.TABLE_SCHEMAS["taxi_zones"].names
    rows = [
        (1, "Éast", "North", False, 0.0, 0.0, [2, None, 3], ["a", None, ""]),
        (2, "", "North", True, 3.0, -4.0, [], []),
        (3, None, "north ", None, None, 1.0, None, None),
        (4, "Quay", None, False, math.nan, -0.0, list(range(70)), ["ü" * 100]),
        (6, "Unused", "South", False, 1.0, 1.0, [1], ["x"]),
        ((1 << 32) + 5, "Far", "South", False, 1.0, 1.0, [1], ["x"]),
    ]
    return [dict(zip(columns, row)) for row in rows]


def ride_messages() -> list[dict]:
    rng, rows = random.Random(2), []
    # Start partition offsets just below multiples of large powers of two to cross block boundaries.
    offsets = {0: 0, 1: (1 << 32) - 40, 5: (1 << 20) - 3}
    for i in range(500):
        ride = _make_random_ride(rng) | {
            "airport_fee": rng.choice([None, 1.25]),
            "meter_note": rng.choice([None, "", "ü" * 200]),
        }
        if i % 40 == 0:
            ride = builders.ride(vendor_id=i % 3)
        schema_ids = [builders.LATEST_ID] * 4 + [builders.OLD_ID, builders.WIDE_ID]
        value = encode_framed(ride, rng.choice(schema_ids))
        key = encode_framed(ride, builders.KEY_ID)
        if rng.random() < 0.25:
            value = rng.choice(_make_corrupt_values(value))
        if rng.random() < 0.25:
            key = rng.choice(
                [
                    *_make_corrupt_values(key),
                    encode_framed({"vendor_id": 9}, builders.KEY_ID),
                ]
            )
        partition = rng.choice([0, 1, 1, 1, 5])
        offsets[partition] += rng.choice([1] * 12 + [2, 5, 70_000 if i > 200 else 1])
        sent_at = timestamp_at(i * 10 + rng.choice([0, 0, -10, -30]))
        row = make_message(
            offsets[partition], value, msg_key=key, msg_timestamp=sent_at
        )
        rows += [row | {"partition_id": partition}] * rng.choice([1] * 8 + [2, 3])
    rng.shuffle(rows)
    return rows


def _make_corrupt_values(value: bytes) -> list[bytes | None]:
    header, body = value[:5], value[5:]
    truncated = [None, b"", value[:4], header, value[:-1]]
    malformed = [
        b"\xff" + value[1:],
        b"\0\xff\xff\xff\xff" + body,
        header + b"\xff" * 40,
    ]
    return [*truncated, *malformed, value * 2]


def stat_messages() -> list[dict]:
    rng, rows = random.Random(3), []
    for offset in range(400):
        start = rng.choice([-30, 0, 30, MINUTES_PER_DAY])
        stats = {
            "window": {
                "start": timestamp_at(start),
                "end": timestamp_at(start + rng.choice([30, 30, 60])),
            },
            "pu_location_id": rng.choice([1, 2, None]),
            "do_location_id": rng.choice([1, None]),
            "avg_window_trip_duration_in_sec": rng.choice(
                [600.0] * 5 + [None, math.nan]
            ),
            "avg_window_total_amount": rng.choice([14.75] * 4 + [None, 3.1]),
            "window_trip_count": rng.choice([2] * 4 + [None, 0, 5]),
        }
        value = encode_framed(stats, builders.STATS_ID)
        row = make_message(
            offset,
            rng.choice(_make_corrupt_values(value)) if rng.random() < 0.1 else value,
            topic=WINDOW_STATS_TOPIC,
            partition_id=rng.randrange(3),
            msg_timestamp=timestamp_at(
                rng.choice([0, 1, 29, 30, 200, 2 * MINUTES_PER_DAY])
            ),
        )
        rows += [row] * rng.choice([1] * 8 + [2])
    rng.shuffle(rows)
    return rows


def commits() -> list[dict]:
    columns = builders.TABLE_SCHEMAS["consumer_commits"].names
    rows = [
        ("ride-console", "rides_avro", 1, 1 << 33, timestamp_at(0)),
        ("ride-console", "rides_avro", 1, (1 << 32) - 5, timestamp_at(1)),
        ("ride-console", "rides_avro", 1, (1 << 32) + 7, timestamp_at(1)),
        ("ride-console", "rides_avro", 1, (1 << 32) + 7, timestamp_at(1)),
        ("ride-console", "rides_avro", 5, 1 << 40, timestamp_at(0)),
        ("ride-console", "rides_avro", 77, 3, timestamp_at(0)),
        ("ride-console", "trip_stats_window", 0, 200, timestamp_at(5)),
        ("Ride-Console", "rides_avro", 0, 30, timestamp_at(9)),
        ("other", "rides_avro", 1, 1 << 32, timestamp_at(100 * 365 * MINUTES_PER_DAY)),
        ("other", "unknown_topic", 0, 1, timestamp_at(0)),
    ]
    return [dict(zip(columns, row)) for row in rows]


def csv_lines() -> list[dict]:
    values_by_column = {
        "vendor_id": [
            *("+1", " 01 ", '"2"', "0", "2147483647"),
            *("2147483648", "1.0", "١", "", "  ", "\t1"),
        ],
        PICKUP_TIME: [
            *("2024-02-29 23:59:59", "1969-12-31 00:00:00", "2025-02-30 00:00:00"),
            *("2025-03-03 24:00:00", "2025-03-03 00:00:60", "2025-3-3 00:10:00"),
            *(" 2025-03-03 00:10:00", "2025-03-03T00:10:00", "0000-01-01 00:00:00"),
        ],
        "total_amount": [
            *(
                "5.",
                ".5",
                "-0",
                "1475e-2",
                " 14.750 ",
                "1E+3",
                "1e39",
                "1e-60",
                ".",
                "1e",
            ),
            *("NaN", "Infinity", "1f", "0x10", '"1,204.50"', "1 2", '""'),
        ],
        "store_and_fwd_flag": [
            *("", " y ", '"a,b"', '"say ""hi"""'),
            *('"open', 'a"b', '"a"b"', '""', "Ｎ"),
        ],
        "congestion_surcharge": ['2.5,more,"cells', '"2.5', "2.5,", "", "2.5\r"],
    }
    edge_case_lines = [
        make_csv_line(**{name: value})
        for name, values in values_by_column.items()
        for value in values
    ]
    malformed_lines = [
        "",
        ",",
        make_csv_line().rpartition(",")[0],
        ",".join(RIDE_FIELDS),
        "," * 17,
    ]
    return [
        *builders.make_csv_file(
            "mixed.csv", [*edge_case_lines, *malformed_lines, *malformed_lines]
        ),
        *builders.make_csv_file(
            "clean +ü 100%.csv", [make_csv_line()] * 3 + [make_csv_line(vendor_id="2")]
        ),
        *builders.make_csv_file("_late.csv", [make_csv_line(), "nothing"]),
        *builders.make_csv_file(".a:b [1].csv.gz", [make_csv_line()]),
        *builders.make_csv_file("header_only.csv", []),
        *builders.make_csv_file("all_bad.csv", ["nothing"]),
        {"file_name": "no_header.csv", "line_no": 1, "line_text": make_csv_line()},
    ]


def write_tables(data_dir: Path) -> None:
    """Write each table as a directory of up to three Parquet files."""
    tables = {
        "rides": rides(),
        "taxi_zones": zones(),
        "ride_messages": ride_messages(),
        "window_stat_messages": stat_messages(),
        "consumer_commits": commits(),
        "ride_csv_lines": csv_lines(),
        "schema_versions": builders.REGISTRY_ROWS,
    }
    for name, rows in tables.items():
        for part in range(3):
            builders.add_parquet_file(data_dir, name, rows[part::3])

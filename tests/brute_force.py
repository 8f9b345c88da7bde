"""Row-by-row reference implementations of ride aggregates and CSV rules, in exact arithmetic."""

import csv
import datetime
import math
import re
from fractions import Fraction

import numpy as np

from cabflow.schemas import (
    DROPOFF_TIME,
    DROPOFF_ZONE,
    PICKUP_TIME,
    PICKUP_ZONE,
    RIDE_SCHEMA,
    ROUTE,
)
from tests.builders import LOCAL_TZ
from tests.checks import Rows, group_rows, pick
from tests.plain_avro import EPOCH

HALF_HOUR = datetime.timedelta(minutes=30)


def float32(number: Fraction | float | None) -> float | None:
    with np.errstate(over="ignore"):
        return None if number is None else float(np.float32(float(number)))


def duration(ride: dict) -> int | None:
    if ride[PICKUP_TIME] is None or ride[DROPOFF_TIME] is None:
        return None
    return math.trunc((ride[DROPOFF_TIME] - ride[PICKUP_TIME]).total_seconds())


def is_plausible(ride: dict) -> bool:
    return 1 <= (duration(ride) or 0) <= 10_800


def route(ride: dict) -> tuple:
    return ride[PICKUP_ZONE], ride[DROPOFF_ZONE]


def local_day(timestamp: datetime.datetime) -> datetime.date:
    return timestamp.astimezone(LOCAL_TZ).date()


def window(timestamp: datetime.datetime) -> dict:
    start = timestamp - (timestamp - EPOCH) % HALF_HOUR
    return {"start": start, "end": start + HALF_HOUR}


def flat(row: dict) -> dict:
    """Flatten a row's ``window`` struct into ``window_start`` and ``window_end``."""
    flattened = {}
    for name, value in row.items():
        window_fields = value if name == "window" else {}
        bounds = {
            f"window_{field}": timestamp for field, timestamp in window_fields.items()
        }
        flattened |= bounds or {name: value}
    return flattened


def mean(values: list) -> Fraction | float | None:
    non_null = [value for value in values if value is not None]
    if not all(map(math.isfinite, non_null)):
        return sum(non_null)
    return sum(map(Fraction, non_null)) / len(non_null) if non_null else None


def round_to_cents(amount: Fraction | float | None) -> Fraction | float | None:
    if not isinstance(amount, Fraction):
        return amount
    cents = math.floor(abs(amount) * 100 + Fraction(1, 2))
    return Fraction(cents if amount > 0 else -cents, 100)


def route_stats(rides: Rows) -> Rows:
    return [
        {
            **pick(group[0], ROUTE),
            "avg_trip_duration_in_sec": float32(mean(list(map(duration, group)))),
            "avg_total_amount": float32(mean([ride["total_amount"] for ride in group])),
            "trip_count": len(group),
        }
        for group in group_rows(rides, route).values()
    ]


def _group_by_window(
    rides: Rows, time_col: str, keys: tuple[str, ...]
) -> list[tuple[dict, Rows]]:
    timestamped_rides = (ride for ride in rides if ride[time_col] is not None)
    groups = group_rows(
        timestamped_rides,
        lambda ride: (window(ride[time_col])["start"], *pick(ride, keys).values()),
    )
    return [
        ({"window": window(g[0][time_col]), **pick(g[0], keys)}, g)
        for g in groups.values()
    ]


def count_pickups(rides: Rows) -> Rows:
    groups = _group_by_window(rides, PICKUP_TIME, (PICKUP_ZONE,))
    return [key | {"trip_pickup_count": len(group)} for key, group in groups]


def count_dropoffs(rides: Rows) -> Rows:
    groups = _group_by_window(rides, DROPOFF_TIME, (DROPOFF_ZONE,))
    return [key | {"trip_dropoff_count": len(group)} for key, group in groups]


def compute_window_stats(rides: Rows) -> Rows:
    return [
        {
            **key,
            "avg_window_trip_duration_in_sec": float32(
                mean(list(map(duration, group)))
            ),
            "avg_window_total_amount": float32(
                round_to_cents(mean([r["total_amount"] for r in group]))
            ),
            "window_trip_count": len(group),
        }
        for key, group in _group_by_window(rides, DROPOFF_TIME, ROUTE)
    ]


def csv_rides(lines: Rows) -> Rows:
    """Parse well-formed lines with Python's CSV reader into rides with file and line number."""
    rides = []
    for line in lines:
        # Python's reader would treat a carriage return as a line terminator.
        cells = next(csv.reader([line["line_text"].replace("\r", "?")]))
        try:
            ride = {
                field.name: _parse_cell(cells[index], field.dataType.typeName())
                for index, field in enumerate(RIDE_SCHEMA)
            }
        except (IndexError, ValueError):
            continue
        if line["line_no"] != 1:
            rides.append(pick(line, ("file_name", "line_no")) | ride)
    return rides


def _parse_cell(cell: str, type_name: str) -> object:
    if type_name == "string":
        return cell
    if type_name == "timestamp":
        timestamp = datetime.datetime.strptime(cell, "%Y-%m-%d %H:%M:%S")
        if timestamp.isoformat(" ") == cell:
            return timestamp.replace(tzinfo=LOCAL_TZ).astimezone(datetime.UTC)
    elif re.fullmatch("[-+0-9.eE ]+", cell):
        if type_name == "integer" and -(2**31) <= int(cell) < 2**31:
            return int(cell)
        if type_name == "float" and math.isfinite(float32(float(cell))):
            return float32(float(cell))
    raise ValueError(cell)

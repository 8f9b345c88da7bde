"""Confluent wire format: a zero magic byte and a big-endian schema id precede each Avro body."""

from pyspark.sql import Column
from pyspark.sql import functions as F

MAGIC_BYTE = 0
SCHEMA_ID_BYTES = 4
HEADER_BYTES = 1 + SCHEMA_ID_BYTES


def has_header(frame: Column | str) -> Column:
    """Check whether the frame is long enough to contain a header."""
    return F.length(frame) >= HEADER_BYTES


def _read_header_int(frame: Column | str, position: int, size: int) -> Column:
    digits = F.conv(F.hex(F.substring(frame, position, size)), 16, 10)
    return F.when(has_header(frame), digits.cast("long"))


def frame_magic(frame: Column | str) -> Column:
    """Return the magic byte (0 to 255), or null if the header is incomplete."""
    return _read_header_int(frame, 1, 1).cast("int")


def frame_schema_id(frame: Column | str) -> Column:
    """Return the unsigned schema id, or null if the header is incomplete. Ignores the magic byte."""
    return _read_header_int(frame, 2, SCHEMA_ID_BYTES)


def has_magic_byte(frame: Column | str) -> Column:
    """Check whether the frame starts with the expected magic byte."""
    return F.substring(frame, 1, 1) == F.lit(bytes([MAGIC_BYTE]))


def frame_body(frame: Column | str) -> Column:
    """Return the bytes after the header, or an empty value if the frame is too short."""
    return F.substr(frame, F.lit(HEADER_BYTES + 1))


def add_header(body: Column, schema_id: int) -> Column:
    """Prepend the header for ``schema_id`` to ``body``."""
    header = bytes([MAGIC_BYTE]) + schema_id.to_bytes(SCHEMA_ID_BYTES, "big")
    return F.concat(F.lit(header), body)

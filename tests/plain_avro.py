"""Scalar reference Avro codec for verifying the vectorized codec. The two share no code."""

import datetime
import io
import json
import struct
from typing import Any

EPOCH = datetime.datetime(1970, 1, 1, tzinfo=datetime.UTC)
MILLISECOND = datetime.timedelta(milliseconds=1)
_FORMATS = {"boolean": "<?", "float": "<f", "double": "<d"}


class DecodeError(Exception):
    pass


def encode_varint(value: int) -> bytes:
    zigzag = (value << 1) ^ (value >> 63)
    encoded = b""
    while zigzag > 0x7F:
        encoded += bytes([zigzag & 0x7F | 0x80])
        zigzag >>= 7
    return encoded + bytes([zigzag])


def encode(value: Any, schema: Any) -> bytes:
    if isinstance(schema, list):
        branch = next(
            i
            for i, member in enumerate(schema)
            if (member == "null") == (value is None)
        )
        return encode_varint(branch) + (
            b"" if value is None else encode(value, schema[branch])
        )
    if isinstance(schema, dict):
        if schema.get("logicalType") == "timestamp-millis":
            return encode_varint((value - EPOCH) // MILLISECOND)
        if schema["type"] == "record":
            return b"".join(
                encode(value.get(field["name"]), field) for field in schema["fields"]
            )
        if schema["type"] == "array":
            items = b"".join(encode(item, schema["items"]) for item in value)
            return (encode_varint(len(value)) + items if value else b"") + b"\0"
        return encode(value, schema["type"])
    if schema == "string":
        return encode_varint(len(value.encode())) + value.encode()
    return (
        struct.pack(_FORMATS[schema], value)
        if schema in _FORMATS
        else encode_varint(value)
    )


def decode(body: bytes | None, schema: Any) -> Any:
    """Return the decoded value, or None if the body is null or undecodable."""
    try:
        return None if body is None else _read(io.BytesIO(body), schema)
    except DecodeError:
        return None


def _read_bytes(stream: io.BytesIO, size: int) -> bytes:
    if not 0 <= size <= len(stream.getbuffer()) - stream.tell():
        raise DecodeError
    return stream.read(size)


def _read_varint(stream: io.BytesIO, bits: int) -> int:
    zigzag = 0
    for shift in range(0, bits, 7):
        (byte,) = _read_bytes(stream, 1)
        zigzag |= (byte & 0x7F) << shift
        if byte < 0x80:
            zigzag &= (1 << bits) - 1
            return (zigzag >> 1) ^ -(zigzag & 1)
    raise DecodeError


def _read(stream: io.BytesIO, schema: Any) -> Any:
    if isinstance(schema, list):
        branch = _read_varint(stream, 32)
        if not 0 <= branch < len(schema):
            raise DecodeError
        return None if schema[branch] == "null" else _read(stream, schema[branch])
    if isinstance(schema, dict):
        if schema.get("logicalType") == "timestamp-millis":
            return EPOCH + _read_varint(stream, 64) * MILLISECOND
        if schema["type"] == "record":
            return {field["name"]: _read(stream, field) for field in schema["fields"]}
        if schema["type"] == "array":
            items = []
            while count := _read_varint(stream, 64):
                if count < 0:
                    _read_varint(stream, 64)
                items += [_read(stream, schema["items"]) for _ in range(abs(count))]
            return items
        return _read(stream, schema["type"])
    if schema == "string":
        return _read_bytes(stream, _read_varint(stream, 64)).decode(errors="replace")
    if schema in _FORMATS:
        return struct.unpack(
            _FORMATS[schema], _read_bytes(stream, struct.calcsize(_FORMATS[schema]))
        )[0]
    return _read_varint(stream, 32 if schema == "int" else 64)


def add_frame_header(schema_id: int, body: bytes) -> bytes:
    return b"\0" + schema_id.to_bytes(4, "big") + body


class Registry:
    """In-memory schema registry, built from table rows, that reads and writes framed messages."""

    def __init__(self, rows: list[dict]):
        self.rows = [
            row | {"schema": json.loads(row["schema_text"])}
            for row in sorted(rows, key=lambda row: row["version_no"])
        ]
        self.next_id = max(row["schema_id"] for row in rows) + 1

    def latest(self, subject: str) -> dict:
        return [row for row in self.rows if row["subject"] == subject][-1]

    def named_by(self, value: bytes | None, subject: str) -> dict | None:
        """Return the subject's latest version matching the value's frame header, or None."""
        versions = (row for row in reversed(self.rows) if row["subject"] == subject)
        return next(
            (
                v
                for v in versions
                if (value or b"")[:5] == add_frame_header(v["schema_id"], b"")
            ),
            None,
        )

    def read(self, value: bytes | None, subject: str) -> dict | None:
        version = self.named_by(value, subject)
        return version and decode(value[5:], version["schema"])

    def write(self, record: dict, subject: str) -> bytes:
        latest = self.latest(subject)
        return add_frame_header(latest["schema_id"], encode(record, latest["schema"]))

"""Tests for Avro framing, schema derivation and codec compatibility with other implementations."""

import datetime
import json
import subprocess
import sys

import pyarrow as pa
import pytest
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from cabflow.functions import frames
from cabflow.functions.avro import decode_record, encode_record
from cabflow.functions.avro_schema import (
    UnsupportedTypeError,
    derive_schema,
    parse_layout,
    derive_required_schema,
)
from cabflow.schemas import RIDE_SCHEMA, WINDOW_STATS_SCHEMA
from tests import builders, plain_avro
from tests.builders import (
    INT,
    AVRO_TIMESTAMP,
    AVRO_WINDOW,
    timestamp_at,
    make_record_schema,
)
from tests.checks import pick, collect_rows

ALL_TYPES_SCHEMA = make_record_schema(
    "EveryType",
    number="int",
    big=["null", "long"],
    single="float",
    text=["string", "null"],
    flag="boolean",
    window=AVRO_WINDOW,
    numbers=[{"type": "array", "items": INT}, "null"],
    texts={"type": "array", "items": "string"},
    time=AVRO_TIMESTAMP,
    double="double",
)
LAYOUT = parse_layout(json.dumps(ALL_TYPES_SCHEMA))
ARROW_TYPE = to_arrow_type(LAYOUT.spark_type())
EXAMPLE = {
    "number": -64,
    "big": 1 << 62,
    "single": 1.5,
    "text": "Éast",
    "flag": True,
    "window": {"start": timestamp_at(), "end": timestamp_at(30)},
    "numbers": [64, None],
    "texts": [],
    "time": plain_avro.EPOCH - plain_avro.MILLISECOND,
    "double": -0.1,
}

ints = st.integers(-(1 << 31), (1 << 31) - 1)
millis = st.integers(-(1 << 45), 1 << 45)
times = millis.map(lambda ms: plain_avro.EPOCH + ms * plain_avro.MILLISECOND)
records = st.fixed_dictionaries(
    {
        "number": ints,
        "big": st.none() | st.integers(-(1 << 63), (1 << 63) - 1),
        "single": st.floats(width=32, allow_nan=False),
        "text": st.none() | st.text(),
        "flag": st.booleans(),
        "window": st.fixed_dictionaries({"start": times, "end": times}),
        "numbers": st.none() | st.lists(st.none() | ints),
        "texts": st.lists(st.text()),
        "time": times,
        "double": st.floats(allow_nan=False),
    }
)


junk_bytes = st.lists(
    st.sampled_from([0, 0, 1, 2, 2, 3, 4, 0x7F, 0x80, 0xFF]), max_size=16
).map(bytes)


def test_encoded_bytes_round_trip_through_java_avro(spark):
    df = spark.createDataFrame([EXAMPLE], LAYOUT.spark_type())
    schema_json = derive_schema(df.schema, "Example")
    (body,) = df.select(encode_record(parse_layout(schema_json))).first()

    jvm = spark.sparkContext._jvm
    avro = jvm.org.apache.avro
    output_stream = jvm.java.io.ByteArrayOutputStream()
    schema = avro.Schema.Parser().parse(schema_json)
    decoder = avro.io.DecoderFactory.get().binaryDecoder(bytes(body), None)
    datum = avro.generic.GenericDatumReader(schema).read(None, decoder)
    encoder = avro.io.EncoderFactory.get().directBinaryEncoder(output_stream, None)
    avro.generic.GenericDatumWriter(schema).write(datum, encoder)
    assert bytes(output_stream.toByteArray()) == bytes(body)
    assert json.loads(datum.toString()) | pick(EXAMPLE, ["window"]) == EXAMPLE | {
        "time": -1
    }


def test_timestamps_are_floored_to_milliseconds(spark):
    layout = parse_layout(json.dumps(make_record_schema("Timed", time=AVRO_TIMESTAMP)))
    df = spark.range(-1, 2000, 2000).select(F.timestamp_micros("id").alias("time"))
    decoded_df = df.select(
        decode_record(encode_record(layout), layout)["time"].alias("time")
    )
    offsets = [row["time"] - plain_avro.EPOCH for row in collect_rows(decoded_df)]
    assert offsets == [datetime.timedelta(milliseconds=ms) for ms in (-1, 1)]


def test_derived_schemas_match_registered_layouts():
    def get_registered_layout(schema_id: int) -> object:
        return parse_layout(json.dumps(builders.SCHEMAS[schema_id]))

    assert parse_layout(
        derive_schema(WINDOW_STATS_SCHEMA, "Any")
    ) == get_registered_layout(builders.STATS_ID)
    assert parse_layout(
        derive_required_schema(RIDE_SCHEMA, "Any")
    ) == get_registered_layout(builders.LATEST_ID)


@pytest.mark.parametrize(
    "column_type",
    ["date", "decimal(9,2)", "map<int,int>", "struct<a:int>", "array<timestamp>"],
)
def test_rejects_unsupported_column_types(spark, column_type):
    with pytest.raises(UnsupportedTypeError, match="'odd'"):
        derive_schema(StructType.fromDDL(f"fine int, odd {column_type}"), "Any")


@pytest.mark.parametrize(
    "avro_type", ["bytes", ["int", "string"], {"type": "map", "values": "int"}]
)
def test_rejects_unsupported_avro_types(avro_type):
    with pytest.raises(UnsupportedTypeError):
        parse_layout(json.dumps(make_record_schema("Odd", field=avro_type)))


def test_frame_headers(spark):
    # Some of these frames are intentionally malformed.
    expected = {
        None: (None, None, None),
        b"\0\0\0\1": (None, None, b""),
        b"\0\0\0\1\2": (0, 258, b""),
        b"\xff\xff\xff\xff\xffbody": (255, 0xFFFFFFFF, b"body"),
    }
    df = spark.createDataFrame([(value,) for value in expected], "value binary")
    extractors = (frames.frame_magic, frames.frame_schema_id, frames.frame_body)
    assert df.select(*(extract("value") for extract in extractors)).collect() == list(
        expected.values()
    )
    (framed,) = df.select(frames.add_header(F.lit(b"body"), 0x80000001)).first()
    assert framed == b"\0\x80\0\0\1body"

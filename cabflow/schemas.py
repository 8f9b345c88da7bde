"""Schemas, column groups and topic names for rides and related tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def build_schema(**column_types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Default topic names: the ride feed, its replay, and the four results computed from it.
RIDE_TOPIC = "rides_avro"
REPLAY_TOPIC = "rides_replay"
ROUTE_STATS_TOPIC = "trip_stats"
PICKUP_COUNTS_TOPIC = "trip_pick_up_count_window"
DROPOFF_COUNTS_TOPIC = "trip_drop_off_count_window"
WINDOW_STATS_TOPIC = "trip_stats_window"

# Ride fields, in the order used in CSV files and serialized messages.
RIDE_SCHEMA = build_schema(
    vendor_id=IntegerType(),
    tpep_pickup_datetime=TimestampType(),
    tpep_dropoff_datetime=TimestampType(),
    passenger_count=IntegerType(),
    trip_distance=FloatType(),
    rate_code_id=IntegerType(),
    store_and_fwd_flag=StringType(),
    pu_location_id=IntegerType(),
    do_location_id=IntegerType(),
    payment_type=IntegerType(),
    fare_amount=FloatType(),
    extra=FloatType(),
    mta_tax=FloatType(),
    tip_amount=FloatType(),
    tolls_amount=FloatType(),
    improvement_surcharge=FloatType(),
    total_amount=FloatType(),
    congestion_surcharge=FloatType(),
)
RIDE_KEY_SCHEMA = build_schema(vendor_id=IntegerType())

# Fields present in only some versions of the ride schema.
RIDE_EXTRAS_SCHEMA = build_schema(airport_fee=FloatType(), meter_note=StringType())

RIDE_FIELDS = tuple(RIDE_SCHEMA.names)
RIDE_FLOAT_FIELDS = tuple(
    field.name for field in RIDE_SCHEMA if field.dataType == FloatType()
)

PICKUP_TIME = "tpep_pickup_datetime"
DROPOFF_TIME = "tpep_dropoff_datetime"
PICKUP_ZONE = "pu_location_id"
DROPOFF_ZONE = "do_location_id"
ROUTE = (PICKUP_ZONE, DROPOFF_ZONE)

# Ride fields required to compute route statistics.
STATS_FIELDS = (PICKUP_TIME, DROPOFF_TIME, *ROUTE, "total_amount")

# Join key for matching a charge to its reversal.
TRIP_KEY = ("vendor_id", PICKUP_TIME, DROPOFF_TIME, *ROUTE)

# The amounts that should add up to total_amount.
CHARGE_FIELDS = tuple(
    name for name in RIDE_FLOAT_FIELDS if name not in ("trip_distance", "total_amount")
)

WINDOW_TYPE = build_schema(start=TimestampType(), end=TimestampType())
WINDOW_BOUNDS = ("window_start", "window_end")
WINDOW_METRICS = (
    "avg_window_trip_duration_in_sec",
    "avg_window_total_amount",
    "window_trip_count",
)
WINDOW_STATS_SCHEMA = build_schema(
    window=WINDOW_TYPE,
    pu_location_id=IntegerType(),
    do_location_id=IntegerType(),
    avg_window_trip_duration_in_sec=FloatType(),
    avg_window_total_amount=FloatType(),
    window_trip_count=LongType(),
)

LANDED_RIDE_SCHEMA = StructType(
    [*build_schema(record_id=LongType(), received_at=TimestampType()), *RIDE_SCHEMA]
)

LINE_POSITION = ("file_name", "line_no")
CSV_LINE_SCHEMA = build_schema(
    file_name=StringType(), line_no=LongType(), line_text=StringType()
)

MESSAGE_POSITION = ("partition_id", "msg_offset")
MESSAGE_SCHEMA = build_schema(
    msg_offset=LongType(),
    partition_id=IntegerType(),
    topic=StringType(),
    msg_key=BinaryType(),
    msg_value=BinaryType(),
    msg_timestamp=TimestampType(),
    timestamp_type=IntegerType(),
)

COMMIT_SCHEMA = build_schema(
    group_name=StringType(),
    topic=StringType(),
    partition_id=IntegerType(),
    next_offset=LongType(),
    committed_at=TimestampType(),
)

REGISTRY_SCHEMA = build_schema(
    schema_id=LongType(),
    subject=StringType(),
    version_no=IntegerType(),
    schema_text=StringType(),
)

ZONE_SCHEMA = build_schema(
    location_id=LongType(),
    zone_name=StringType(),
    district=StringType(),
    is_airport=BooleanType(),
    east_miles=DoubleType(),
    north_miles=DoubleType(),
    nearby_zones=ArrayType(IntegerType()),
    aliases=ArrayType(StringType()),
)

"""Column functions for encoding and decoding Avro payloads.

These run as Arrow UDFs, so they need no connector on the classpath and can decode a topic with
multiple writer schemas in a single pass.
"""

from collections.abc import Mapping

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import BinaryType, StructType

from cabflow.functions import avro_arrays, avro_schema
from cabflow.functions.avro_schema import Layout

# Pickle these modules with the UDFs, so executors don't need this package installed.
cloudpickle.register_pickle_by_value(avro_arrays)
cloudpickle.register_pickle_by_value(avro_schema)


def decode_by_id(
    schema_id: Column, body: Column, layouts: Mapping[int, Layout], fields: StructType
) -> Column:
    """Decode ``body`` into a struct of ``fields``, matched by name to the layout for ``schema_id``.

    Returns null if the id is unknown or the body is null, truncated, or has an overlong varint,
    a negative length or an unknown union branch. Trailing bytes are ignored. Request only the
    fields you need: Spark can't prune columns inside a UDF.
    """
    arrow_type = to_arrow_type(fields)

    def decode_avro(schema_ids: pa.Array, bodies: pa.Array) -> pa.Array:
        return avro_arrays.decode(schema_ids, bodies, layouts, arrow_type)

    # Mark as nondeterministic so Catalyst doesn't copy the call into every filter on its result.
    return F.arrow_udf(decode_avro, fields).asNondeterministic()(schema_id, body)


def decode_record(
    body: Column, layout: Layout, fields: StructType | None = None
) -> Column:
    """Decode like ``decode_by_id``, assuming that every body has the same layout."""
    return decode_by_id(F.lit(0), body, {0: layout}, fields or layout.spark_type())


def encode_record(layout: Layout) -> Column:
    """Encode the columns named in a record layout as an Avro body.

    Returns null if a non-nullable field is null.
    """

    def encode_avro(*fields: pa.Array) -> pa.Array:
        return avro_arrays.encode(
            pa.StructArray.from_arrays(fields, layout.names), layout
        )

    # Spark passes individual columns to a UDF faster than a struct.
    columns = (F.col(field.name).cast(field.dataType) for field in layout.spark_type())
    return F.arrow_udf(encode_avro, BinaryType())(*columns)

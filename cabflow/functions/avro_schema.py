"""Derive Avro schemas from Spark schemas and parse them into wire layouts."""

import json
from dataclasses import dataclass
from typing import Any

from pyspark.sql.types import (
    ArrayType,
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

from cabflow.schemas import WINDOW_TYPE

NAMESPACE = "org.example.rides"
TIMESTAMP = "timestamp-millis"

# Avro primitive types mapped to their Spark equivalents.
_PRIMITIVES = {
    "boolean": BooleanType(),
    "int": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "string": StringType(),
}
_PRIMITIVE_NAMES = {data_type: name for name, data_type in _PRIMITIVES.items()}


class UnsupportedTypeError(TypeError):
    """Raised for a Spark or Avro type that the topics' wire format does not support."""


@dataclass(frozen=True)
class Layout:
    """The wire layout of a value. Schemas that differ only in record names have equal layouts.

    ``kind`` is a primitive type name, ``timestamp-millis``, ``null``, ``array``, ``union`` or
    ``record``. ``parts`` holds an array's item type, a union's branches or a record's fields, and
    ``names`` holds the field names.
    """

    kind: str
    parts: tuple["Layout", ...] = ()
    names: tuple[str, ...] = ()

    def spark_type(self) -> DataType:
        """Return the Spark type of the decoded values."""
        if self.kind == "record":
            types = (part.spark_type() for part in self.parts)
            return StructType([StructField(*field) for field in zip(self.names, types)])
        if self.kind == "union":
            return next(part for part in self.parts if part.kind != "null").spark_type()
        if self.kind == "array":
            return ArrayType(self.parts[0].spark_type())
        return TimestampType() if self.kind == TIMESTAMP else _PRIMITIVES[self.kind]


def parse_layout(schema_text: str) -> Layout:
    """Parse a JSON Avro schema into a layout."""
    return _parse_layout_node(json.loads(schema_text))


def _parse_layout_node(node: Any) -> Layout:
    if isinstance(node, list):
        if sum(branch != "null" for branch in node) != 1:
            raise UnsupportedTypeError(
                f"a union needs exactly one type besides null: {node}"
            )
        branches = (
            Layout("null") if branch == "null" else _parse_layout_node(branch)
            for branch in node
        )
        return Layout("union", tuple(branches))
    if isinstance(node, str):
        if node not in _PRIMITIVES:
            raise UnsupportedTypeError(f"unsupported Avro type {node!r}")
        return Layout(node)
    if node["type"] == "record":
        fields = node["fields"]
        return Layout(
            "record",
            tuple(map(_parse_layout_node, fields)),
            tuple(f["name"] for f in fields),
        )
    if node["type"] == "array":
        return Layout("array", (_parse_layout_node(node["items"]),))
    # Some writers put logicalType on the field instead of on its type; this handles both.
    if node["type"] == "long" and node.get("logicalType") == TIMESTAMP:
        return Layout(TIMESTAMP)
    return _parse_layout_node(node["type"])


def derive_schema(columns: StructType, name: str, namespace: str = NAMESPACE) -> str:
    """Derive the JSON Avro schema used to publish rows with these columns.

    Timestamps map to ``timestamp-millis`` and windows to a single-branch union of a record,
    so neither is nullable. All other types, and all array items, are nullable.
    """
    fields = [_to_avro_field(column) for column in columns]
    return json.dumps(
        {"namespace": namespace, "type": "record", "name": name, "fields": fields}
    )


def derive_required_schema(
    columns: StructType, name: str, namespace: str = NAMESPACE
) -> str:
    """Derive a schema like ``derive_schema``, but with every field non-nullable."""
    schema = json.loads(derive_schema(columns, name, namespace))
    for field in schema["fields"]:
        if isinstance(field["type"], list):
            field["type"] = field["type"][0]
    return json.dumps(schema)


def _to_avro_field(column: StructField) -> dict[str, Any]:
    return {"name": column.name, "type": _to_avro_type(column.dataType, column.name)}


def _to_avro_type(data_type: DataType, column: str) -> Any:
    if data_type == TimestampType():
        return {"type": "long", "logicalType": TIMESTAMP}
    if data_type.simpleString() == WINDOW_TYPE.simpleString():
        return [
            {
                "type": "record",
                "name": column,
                "fields": list(map(_to_avro_field, data_type)),
            }
        ]
    if isinstance(data_type, ArrayType) and data_type.elementType in _PRIMITIVE_NAMES:
        return [
            {"type": "array", "items": _to_avro_type(data_type.elementType, column)},
            "null",
        ]
    if data_type in _PRIMITIVE_NAMES:
        return [_PRIMITIVE_NAMES[data_type], "null"]
    raise UnsupportedTypeError(
        f"column {column!r} has type {data_type.simpleString()}, which can't be published"
    )

"""Batch and streaming readers for the Parquet tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cabflow import schemas

TABLE_SCHEMAS = {
    "rides": schemas.LANDED_RIDE_SCHEMA,
    "ride_csv_lines": schemas.CSV_LINE_SCHEMA,
    "ride_messages": schemas.MESSAGE_SCHEMA,
    "window_stat_messages": schemas.MESSAGE_SCHEMA,
    "consumer_commits": schemas.COMMIT_SCHEMA,
    "schema_versions": schemas.REGISTRY_SCHEMA,
    "taxi_zones": schemas.ZONE_SCHEMA,
}

_BATCH_BYTES_PER_CORE = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, with no ordering guarantee."""
    return stream_parquet(spark, table_path(data_dir, name), TABLE_SCHEMAS[name])


def get_max_batch_bytes(spark: SparkSession) -> int:
    """Return the micro-batch input limit in bytes, sized to keep every core busy."""
    return _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def stream_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Stream the Parquet files at or below ``path`` in micro-batches of bounded size."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxBytesPerTrigger=get_max_batch_bytes(spark)
    )
    # A glob pattern lets the path be a single file or a directory that does not exist yet.
    return reader.parquet(f"{parent}{separator}{{{name}}}")

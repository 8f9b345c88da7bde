"""Parsing and validation of numbered CSV lines as typed ride records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegerType, TimestampType

from cabflow.functions.csv_cells import validate_cells, cast_cell
from cabflow.operators.split import ValidationResult
from cabflow.schemas import LINE_POSITION, RIDE_FIELDS, RIDE_SCHEMA

RIDE_COLUMNS = (*LINE_POSITION, *RIDE_FIELDS)
REJECT_COLUMNS = (*LINE_POSITION, "reason", "bad_field", "line_text")

_BAD_CELL_REASONS = {
    IntegerType(): "bad_integer",
    FloatType(): "bad_float",
    TimestampType(): "bad_time",
}


def parse_ride_lines(lines: DataFrame) -> DataFrame:
    """Cast the cells of every non-header line to the ride schema, by position.

    Returns the line position and the ride fields. A malformed line also has a ``reason``, the
    leftmost ``bad_field`` and its ``line_text``; these are null for valid lines.
    """
    passthrough_cols = (*LINE_POSITION, "line_text")
    cells_expr = validate_cells("line_text", [field.dataType for field in RIDE_SCHEMA])
    cast_exprs = (
        f"{cast_cell(f'get(cells, {i})', field.dataType)} AS {field.name}"
        for i, field in enumerate(RIDE_SCHEMA)
    )
    null_cases = " ".join(
        f"WHEN {name} IS NULL THEN {i}" for i, name in enumerate(RIDE_FIELDS)
    )
    is_short = F.size("cells") < len(RIDE_FIELDS)
    bad_index = F.col("bad_at")
    cast_error_reasons = F.lit(
        [_BAD_CELL_REASONS.get(field.dataType) for field in RIDE_SCHEMA]
    )
    reason = (
        F.when(is_short, "short_row")
        .when(F.trim(F.get("cells", bad_index)) == "", "empty_cell")
        .otherwise(F.get(cast_error_reasons, bad_index))
    )
    return (
        lines.filter("line_no != 1")
        .selectExpr(*passthrough_cols, f"{cells_expr} AS cells")
        .selectExpr(*passthrough_cols, "cells", *cast_exprs)
        # Filters on a generator's output are not pushed down, so explode avoids repeating the parsing.
        .selectExpr("*", f"explode(array(CASE {null_cases} END)) AS bad_at")
        .select(
            *RIDE_COLUMNS,
            reason.alias("reason"),
            F.when(~is_short, F.get(F.lit(list(RIDE_FIELDS)), bad_index)).alias(
                "bad_field"
            ),
            F.when(bad_index.isNotNull(), F.col("line_text")).alias("line_text"),
        )
    )


def split_parsed_lines(parsed: DataFrame) -> ValidationResult:
    """Split parsed lines into valid rides and malformed lines with their rejection reasons."""
    is_valid = F.col("reason").isNull()
    return ValidationResult(
        parsed.filter(is_valid).select(*RIDE_COLUMNS),
        parsed.filter(~is_valid).select(*REJECT_COLUMNS),
    )


def validate_files(lines: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return each file's ``data_lines``, ``first_bad_line`` and whether it is ``accepted`` as a whole."""
    all_lines = lines.select("file_name", (F.col("line_no") != 1).alias("is_data"))
    bad_lines = rejects.select("file_name", F.col("line_no").alias("bad_line"))
    return (
        all_lines.unionByName(bad_lines, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.count_if("is_data").alias("data_lines"),
            F.min("bad_line").alias("first_bad_line"),
        )
        .withColumn("accepted", F.col("first_bad_line").isNull())
    )


def summarize_files(rides: DataFrame, rejects: DataFrame) -> DataFrame:
    """Return each file's ride and reject counts, ride time range and total revenue."""
    lines = rides.unionByName(
        rejects.select("file_name", "reason"), allowMissingColumns=True
    )
    return lines.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("ride_count"),
        F.count("reason").alias("reject_count"),
        F.min("tpep_pickup_datetime").alias("first_pickup"),
        F.max("tpep_dropoff_datetime").alias("last_dropoff"),
        F.sum("total_amount").alias("total_amount_sum"),
    )

"""Split validated rows into accepted and rejected DataFrames."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class ValidationResult(NamedTuple):
    """Accepted rows, and rejected rows with a ``reason`` column. No input row is dropped."""

    accepted: DataFrame
    rejected: DataFrame


def split_by_reason(df: DataFrame, reason: Column) -> ValidationResult:
    """Reject rows where ``reason`` is not null and accept the rest."""
    rejected = df.withColumn("reason", reason).filter(F.col("reason").isNotNull())
    return ValidationResult(df.filter(reason.isNull()), rejected)

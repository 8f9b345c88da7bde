"""Column expressions for documents, and helpers for joining results back to input rows."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.operators.sizing import fits_broadcast, join_lookup
from cabflow.operators.skew import has_skewed_key

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"

_ARROW_BATCH_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few megabytes, unless the session already sets a limit.

    Spark's default is sixteen times larger, and both the executor and the Python worker retain
    several batch-sized buffers.
    """
    if spark.conf.get(_ARROW_BATCH_CONF_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONF_KEY, str(_BATCH_BYTES))


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def words(text: Column) -> Column:
    """Split text on ASCII whitespace, dropping empty tokens."""
    return F.array_remove(F.split(text, WHITESPACE_PATTERN), "")


def word_count(text: Column) -> Column:
    return F.regexp_count(text, F.lit(WORD_PATTERN)).cast("long")


def document_key() -> Column:
    """Build a non-null join key that identifies a document and sorts earlier documents first."""
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.coalesce(F.col("doc_id").cast("long"), F.lit(0)).alias("number"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if ``body`` uses it in a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def one_based_indexes(count: Column) -> Column:
    """Return the array ``[1, ..., count]``, or an empty array if ``count`` is less than 1."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(
        F.array().cast("array<int>")
    )


def elements_from(array: Column, start: Column, count: int) -> list[Column]:
    """Return ``count`` elements from the 1-based index ``start``, with nulls where out of bounds.

    Avoids ``slice``, which would copy the whole array on every call inside a lambda.
    """
    return [F.get(array, start + (offset - 1)) for offset in range(count)]


def pack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Nest the input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    aliased_cols = (column.alias(name) for name, column in columns.items())
    return rows.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_row(rows: DataFrame, *names: str, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append the results, replacing columns of the same name."""
    result_cols = [*names, *results]
    input_cols = (
        name
        for name in rows.schema["row"].dataType.names
        if name.lower() not in result_cols
    )
    # Compute the results before flattening, so they can't accidentally resolve to caller columns.
    computed = rows.withColumns(results)
    return computed.select(
        *(F.col("row").getField(name).alias(name) for name in input_cols), *result_cols
    )


def join_documents(rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
    """Join on ``doc`` (the ``document_key``) to a materialized table with one row per document.

    The lookup table is broadcast if its files are small enough. Otherwise, heavily duplicated rows
    are spread across tasks to avoid skew. Finding them requires another scan of the text, so the
    ids alone are counted first, which usually rules out skew.
    """
    if fits_broadcast(lookup) or has_skewed_key(rows, ["doc.number"]):
        return join_lookup(rows, lookup, ["doc"], how, spread_by=["doc"])
    return rows.join(lookup, "doc", how)

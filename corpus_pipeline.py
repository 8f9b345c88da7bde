"""Build a training corpus by filtering, deduplicating, mixing and tokenizing raw documents.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve their input columns. Null text is treated as empty, so the first stage drops it.
Nulls in other columns pass through, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import line_dedup, mixing, near_dedup, quality, tokenizing
from cabflow.llm.documents import text_or_empty
from cabflow.llm.minhash import MinHashConfig
from cabflow.llm.piece_model import PieceModel
from cabflow.llm.queries import PIECE_MODEL, SOURCE_WEIGHTS, read_corpus_table
from cabflow.sources.filesystem import materialize_and_clean_up


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail any quality rule. Duplicate rows get the same outcome."""
    return quality.keep_good_documents(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of lines and drop documents left without any words.

    ``n_chars`` is recomputed. Duplicate rows do not cause lines to be removed from each other.
    """
    cleaned_df = line_dedup.dedup_lines(docs)
    if "n_chars" not in docs.columns:
        return cleaned_df
    return cleaned_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of documents that share 80% of their five-word shingles."""
    return near_dedup.drop_near_duplicates(docs, MinHashConfig(percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to three times to match the target source weights."""
    return mixing.mix_sources(
        docs, mixing.MixConfig(mixing.cycled_weights(SOURCE_WEIGHTS))
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``source``, token ``ids``, token count and a round-trip flag per row."""
    round_trip = tokenizing.round_trip(F.col("text"), PieceModel.load(PIECE_MODEL))
    return docs.select("doc_id", "source", "text", round_trip.alias("trip")).select(
        "doc_id",
        "source",
        "trip.ids",
        F.size("trip.ids").cast("long").alias("n_tokens"),
        (F.col("trip.decoded") == text_or_empty()).alias("round_trips"),
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", drop_near_duplicates),
    ("source_mix", mix_sources),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the ``documents`` table, materializing each result as Parquet."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(spark, partial(stage, spark, docs, sf_dir))
    return docs

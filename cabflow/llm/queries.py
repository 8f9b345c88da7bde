"""Predefined queries that run the corpus operators on the tables in a data directory.

Each query takes ``(spark, data_dir)``, applies one operator to a full table with its production
settings, and returns per-row results. Large outputs are summarised as sizes and digests.
"""

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cabflow.llm import mixing, quality, tokenizing, toxicity
from cabflow.llm.capture_index import index_captures
from cabflow.llm.documents import text_or_empty, word_count
from cabflow.llm.line_dedup import remove_repeated_lines
from cabflow.llm.minhash import MinHashConfig
from cabflow.llm.near_dedup import find_near_duplicate_groups
from cabflow.llm.piece_model import PieceModel
from cabflow.llm.sharding import assign_shards
from cabflow.llm.suffix_dedup import remove_repeated_substrings
from cabflow.llm.warc import write_archives
from cabflow.sources.filesystem import materialize, new_work_folder
from cabflow.sources.tables import table_path

SOURCE_WEIGHTS = (5, 2, 1)
PIECE_MODEL = "piece_bpe_32k.model"
SHARDS = 16


def load_query_sql(name: str) -> str:
    """Load the equivalent DuckDB SQL for a query. It expects views named after the tables."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives and return each record's entry in the merged index."""
    archive_dir = new_work_folder(spark, "archives")
    write_archives(read_corpus_table(spark, data_dir, "pages"), archive_dir)
    return index_captures(spark, archive_dir).select(
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "url_key",
        "rank",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted mix the size of the corpus."""
    docs = read_corpus_table(spark, data_dir)
    sizes = materialize(
        docs.select("doc_id", "source", word_count(text_or_empty()).alias("size"))
    )
    config = mixing.MixConfig(mixing.cycled_weights(SOURCE_WEIGHTS), size=F.col("size"))
    plan = mixing.plan_mix(sizes, config)
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen runs of lines that span at least 50 bytes or three lines."""
    return remove_repeated_lines(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        _count("removed_lines").alias("n_removed"),
        "removed_lines",
        "text",
    )


def tokenizer_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    model = PieceModel.load(PIECE_MODEL)
    docs = read_corpus_table(spark, data_dir)
    round_trips = docs.select(
        "doc_id", tokenizing.round_trip(F.col("text"), model).alias("trip")
    )
    return round_trips.select("doc_id", "trip.*").select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by source, language and size."""
    text_bytes = text_or_empty().cast("binary")
    metadata = read_corpus_table(spark, data_dir).select(
        "doc_id",
        "source",
        "lang",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(
        materialize(metadata), ["source", "lang", "size"], SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics, whether it is short or repetitive, and whether it is kept."""
    docs = read_corpus_table(spark, data_dir)
    evaluated = quality.apply_cascade(docs, quality.plan_cascade(docs), quality.METRICS)
    base_failed = F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")
    return evaluated.select(
        "doc_id", *quality.METRICS, base_failed.alias("base_failed"), "kept"
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeats of 100+ bytes and return per-document counts and a digest of what is kept."""
    deduplicated = remove_repeated_substrings(read_corpus_table(spark, data_dir))
    n_bytes = F.octet_length(text_or_empty()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        _count("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model with 20% of the labels held out, then score every document."""
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    scored = toxicity.score_toxicity(
        docs, toxicity.train(docs, labels.filter(fold != 0))
    )
    return scored.select(
        "doc_id",
        fold.eqNullSafe(0).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        _count("passages").alias("n_passages"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component at a shingle similarity threshold of 85%."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir), MinHashConfig(percent=85)
    )


def _count(col_name: str) -> Column:
    return F.size(col_name).cast("long")

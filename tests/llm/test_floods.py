"""Test operators under data skew: broadcasts are disabled and one duplicated row is a third of the corpus."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from cabflow.llm import mixing
from cabflow.llm.documents import document_key, join_documents
from cabflow.llm.line_dedup import remove_repeated_lines
from cabflow.llm.near_dedup import find_near_duplicate_groups
from cabflow.llm.suffix_dedup import remove_repeated_substrings
from cabflow.llm.warc import read_archives, write_archives
from cabflow.operators import sizing, skew
from cabflow.sources.filesystem import materialize
from tests.llm.corpora import make_documents_df, random_text

TEXT = "\n".join(random_text(line, 12) for line in range(4))

# Document 1 has the same text as document 0 and appears 100 times.
DUPLICATE_ROWS = [(1, TEXT, "web")] * 100
OTHER_ROWS = [
    (0, TEXT, "books"),
    *((n, random_text(n, 48), "books") for n in range(100, 299)),
]


@pytest.fixture(autouse=True)
def nothing_is_small(monkeypatch, set_conf):
    monkeypatch.setattr(sizing, "BROADCAST_LIMIT_BYTES", -1)
    monkeypatch.setattr(skew, "LEAST_LANE_ROWS", 1)
    set_conf("spark.sql.autoBroadcastJoinThreshold", "-1")


@pytest.fixture
def docs(spark):
    return materialize(make_documents_df(spark, DUPLICATE_ROWS + OTHER_ROWS))


def test_join_spreads_hot_key_across_partitions(spark, set_conf):
    set_conf("spark.sql.adaptive.enabled", "false")
    ids_df = spark.range(6000, numPartitions=40)
    skewed_df = ids_df.selectExpr("if(id % 3 = 0, 0, id) AS doc_id", "'words' AS text")
    keyed_df = skewed_df.withColumn("doc", document_key())
    joined_df = join_documents(keyed_df, materialize(keyed_df.select("doc").distinct()))
    doc_partitions = joined_df.select("doc_id", F.spark_partition_id()).collect()
    assert len(doc_partitions) == 6000
    assert (
        max(
            Counter(
                partition_id for doc_id, partition_id in doc_partitions if doc_id == 0
            ).values()
        )
        < 2000 / 2
    )


def test_join_without_skew_reads_each_text_once(spark):
    read_count = spark.sparkContext.accumulator(0)

    def read_text(doc_id):
        read_count.add(1)
        return str(doc_id)

    ids_df = spark.range(300).toDF("doc_id")
    plain_df = ids_df.withColumn("text", F.col("doc_id").cast("string"))
    instrumented_df = ids_df.withColumn(
        "text", F.udf(read_text).asNondeterministic()("doc_id")
    )
    keys_df = materialize(plain_df.select(document_key().alias("doc")))
    joined_df = join_documents(
        instrumented_df.withColumn("doc", document_key()), keys_df, "left"
    )
    assert len(joined_df.collect()) == read_count.value == 300


def test_line_dedup_with_skew(docs):
    actual = remove_repeated_lines(docs).select("doc_id", "text", "source").collect()
    assert Counter(map(tuple, actual)) == Counter([(1, "", "web")] * 100 + OTHER_ROWS)


def test_substring_dedup_with_skew(docs):
    actual = remove_repeated_substrings(docs).select("doc_id", "kept_bytes").collect()
    unchanged = [(doc_id, text.encode()) for doc_id, text, _ in OTHER_ROWS]
    assert Counter(map(tuple, actual)) == Counter([(1, b"")] * 100 + unchanged)


def test_near_dedup_with_skew(docs):
    actual = find_near_duplicate_groups(docs).select("doc_id", "component_id").collect()
    singletons = [(doc_id, doc_id) for doc_id, _, _ in OTHER_ROWS]
    assert Counter(map(tuple, actual)) == Counter([(1, 0)] * 100 + singletons)


def test_mixing_with_skew(docs):
    mixed_df = mixing.mix_sources(
        docs, mixing.MixConfig(mixing.named_weights({"web": 2, "books": 1}))
    )
    assert Counter(row.source for row in mixed_df.collect()) == {
        "web": 200,
        "books": 100,
    }


def test_warc_round_trip_with_skew(spark, docs, tmp_path):
    pages_df = docs.selectExpr("doc_id AS page_id", "source AS url", "text AS html")
    write_archives(pages_df, str(tmp_path / "crawl"), revisit_bytes=100)
    actual = (
        read_archives(spark, str(tmp_path / "crawl"))
        .select("page_id", "refers_to")
        .collect()
    )
    expected = [
        (doc_id, 1 if doc_id == 0 else None)
        for doc_id, _, _ in DUPLICATE_ROWS + OTHER_ROWS
    ]
    assert Counter(map(tuple, actual)) == Counter(expected)

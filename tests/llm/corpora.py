"""Helpers for building small synthetic test corpora."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
)

# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc",
    "lines",
    "data",
    "group",
    "lot",
    "rank",
    "_salt",
    "_place",
    "a.b",
    "node",
]


def random_text(seed: int, num_words: int) -> str:
    """Generate words of random letters, so texts with different seeds do not overlap by chance."""
    rng = random.Random(seed)
    word_chars = (
        rng.choices("abcdeéghiklmnoprstuü", k=rng.randint(3, 8))
        for _ in range(num_words)
    )
    return " ".join(map("".join, word_chars))


def replace_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with `num_replacements` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.getrandbits(30)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingles(text: str | None) -> set[tuple]:
    """Return the ASCII-lowercased word 5-grams, or a single shingle for one to four words."""
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def make_edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Build rows covering null, empty, blank, one-word and very long texts, a null ID and a duplicate."""
    duplicate_row = (
        first_id + 6,
        "\n".join(random_text(900 + line, 12) for line in range(5)),
    )
    return [
        (first_id, None),
        (first_id + 1, ""),
        (first_id + 2, " \t\r\n\x0b\x0c \n"),
        (first_id + 3, "word"),
        (first_id + 4, "no break em 漢字 \U0001f600\x00 \x1f\x85end"),
        (first_id + 5, "\n".join(random_text(1000 + line, 50) for line in range(600))),
        duplicate_row,
        duplicate_row,
        (None, random_text(899, 40)),
    ]


def make_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], clash: bool = False
) -> DataFrame:
    """Create a three-partition DataFrame from (doc_id, text[, source]) rows."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    docs = spark.createDataFrame(table).repartition(3)
    return (
        docs.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})
        if clash
        else docs
    )


def preserves_conflicting_columns(rows: Iterable) -> bool:
    return all(row[name] == "mine" for row in rows for name in CONFLICTING_COLUMNS)


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet", columns=list(columns))
    return list(zip(*(column.to_pylist() for column in table)))


def deduplicate_and_sort(rows: Iterable[tuple]) -> list[tuple]:
    """Return distinct (doc_id, text) rows in ascending ID order, nulls last."""
    return sorted(set(rows), key=lambda row: (row[0] is None, row[0]))

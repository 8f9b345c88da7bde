"""Tests for the backtracking encoder and the decoder against the SentencePiece library."""

import hashlib
import os
import random
from array import array

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cabflow.llm import queries, tokenizing
from cabflow.llm.piece_model import BYTE, NORMAL, PieceModel, UnsupportedModelError
from tests.llm.corpora import (
    make_documents_df,
    preserves_conflicting_columns,
    make_edge_case_rows,
    read_stored_rows,
)


@pytest.fixture(scope="module")
def model() -> PieceModel:
    return PieceModel.load(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def encoder(model) -> tokenizing.Encoder:
    return tokenizing.Encoder(model, memory=1000)


@pytest.fixture(scope="module")
def library() -> sentencepiece.SentencePieceProcessor:
    path = os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL)
    return sentencepiece.SentencePieceProcessor(model_file=path)


def encode_token_ids(encoder: tokenizing.Encoder, text: str) -> list[int]:
    return array("i", encoder.encode(text)).tolist()


@settings(max_examples=500, deadline=None)
@given(
    st.text() | st.text(" ▁\nab=-", max_size=60) | st.text("etaoinshr é.", max_size=60)
)
def test_encode_matches_sentencepiece(encoder, library, text):
    assert encode_token_ids(encoder, text) == library.encode(text)


def test_encodes_repeated_characters_with_tied_merge_scores(encoder, library):
    for length in range(70):
        for text in (
            " " * length,
            f"a{' ' * length}b",
            "=" * length,
            f"<s>{'a' * length}<0x41>",
        ):
            assert encode_token_ids(encoder, text) == library.encode(text)


def test_backtracks_on_concatenated_pieces(model, encoder, library):
    pieces = [piece for piece, kind in zip(model.pieces, model.kinds) if kind == NORMAL]
    text = "".join(random.Random(0).choices(pieces, k=20_000))
    for variant in (text, text.replace(" ", "")):
        assert encode_token_ids(encoder, variant) == library.encode(variant)


def test_handles_cross_word_and_unreachable_pieces():
    pieces = ("a", "b", " ", "a ", "ab", "bbb", "<0x63>")
    model = PieceModel(
        pieces, (0, 0, 0, -1, -2, -3, 0), (NORMAL,) * 6 + (BYTE,), False, "?"
    )
    assert encode_token_ids(tokenizing.Encoder(model), "a abbbbc") == [3, 4, 1, 1, 1, 6]


def test_decode_matches_sentencepiece(model, library):
    rng = random.Random(1)
    special_ids = [
        0,
        1,
        2,
        *library.piece_to_id(["▁", "▁▁"]),
        *model.byte_ids().values(),
    ]
    sequences = [
        rng.choices(special_ids[:5] * 30 + special_ids + [500, 900], k=n % 7)
        for n in range(5000)
    ]
    sequences += [rng.choices(range(len(model.pieces)), k=30) for _ in range(200)]
    decoded = tokenizing.Decoder(model).decode(
        pa.array([[7], *sequences], pa.list_(pa.int32()))[1:]
    )
    assert decoded.to_pylist() == [
        library.decode(ids) if ids else "" for ids in sequences
    ]


def test_edge_case_rows_round_trip(spark, model, library):
    docs_df = make_documents_df(spark, make_edge_case_rows(), clash=True)
    encoded_df = docs_df.withColumn("ids", tokenizing.encode(F.col("text"), model))
    null_ids = F.when(F.col("doc_id") % 2 == 0, F.array(F.lit(None).cast("int")))
    rows = encoded_df.withColumns(
        {
            "back": tokenizing.decode(F.col("ids"), model),
            "none": tokenizing.decode(null_ids, model),
        }
    ).collect()
    assert len(rows) == len(make_edge_case_rows()) and preserves_conflicting_columns(
        rows
    )
    for row in rows:
        text = row.text or ""
        assert (row.ids, row.back, row.none) == (library.encode(text), text, None)
    assert (
        make_documents_df(spark, [])
        .select(tokenizing.encode(F.col("text"), model))
        .collect()
        == []
    )


def test_tokenizer_round_trips_query_on_sample_data(spark, sample_dir, library):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    expected = {
        (
            doc_id,
            len(ids),
            sha256_hex(",".join(map(str, ids))),
            sha256_hex(library.decode(ids)),
        )
        for doc_id, text in read_stored_rows(sample_dir, "documents", "doc_id", "text")
        for ids in [library.encode(text)]
    }
    assert (
        set(map(tuple, queries.tokenizer_round_trips(spark, sample_dir).collect()))
        == expected
    )


def test_rejects_non_bpe_model(tmp_path):
    (tmp_path / "empty.model").write_bytes(b"")
    with pytest.raises(UnsupportedModelError, match="BPE"):
        PieceModel.load("empty.model", str(tmp_path))

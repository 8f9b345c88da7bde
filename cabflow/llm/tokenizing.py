"""SentencePiece byte-pair encoding (BPE) with a backtracking encoder, and the matching decoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair is compatible,
meaning that re-encoding the pair's characters yields the same two tokens. The encoder therefore
never runs BPE merges on the full text. It takes the longest match from an Aho-Corasick automaton,
tries shorter prefixes until one is compatible with the previous token, and backtracks if none is.
A bitfield of failed positions keeps the running time linear.
"""

import codecs
import math
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cabflow.llm.byte_arrays import iter_chunks, flatten_bytes
from cabflow.llm.documents import limit_arrow_batch_size
from cabflow.llm.piece_model import CONTROL, NORMAL, SPACE_MARKER, UNKNOWN, PieceModel

_WORD_START = re.compile(r"(?<! ) ")
_SPACE_AFTER_WORD = re.compile(r"[^ ] ")

# In scripts without spaces, a "word" can be a whole paragraph, which rarely gets a cache hit.
_MAX_CACHED_KEY_LENGTH = 48


class _BoundedCache(dict):
    """Memoizes a function for short keys, clearing the cache when it reaches ``max_size``."""

    def __init__(self, compute: Callable, max_size: int):
        self._compute, self._limit = compute, max_size

    def __missing__(self, key: str | tuple):
        value = self._compute(key)
        if len(self) >= self._limit:
            self.clear()
        if len(key) <= _MAX_CACHED_KEY_LENGTH:
            self[key] = value
        return value


class Encoder:
    """Per-task BPE encoder. The word and token-pair caches each hold up to ``memory`` entries."""

    def __init__(self, model: PieceModel, memory: int = 300_000):
        vocab = {
            p: token
            for token, p in enumerate(model.pieces)
            if model.kinds[token] == NORMAL
        }
        self._leading = " " * model.leading_space
        self._scores = {piece: model.scores[token] for piece, token in vocab.items()}
        self._byte_ids = model.byte_ids()
        self._words_stand_alone = not any(map(_SPACE_AFTER_WORD.search, vocab))

        # Skip unreachable pieces: those that BPE does not produce from their own characters.
        self._packed = {
            piece: array("i", [token]).tobytes()
            for piece, token in vocab.items()
            if self._merged(piece) == [piece]
        }
        self._shorter = {piece: self._longest_prefix(piece) for piece in self._packed}
        self._automaton = ahocorasick.Automaton()
        for piece in self._packed:
            self._automaton.add_word(piece, (len(piece) - 1, piece))
        self._automaton.make_automaton()

        self._agree = _BoundedCache(
            lambda pair: self._merged("".join(pair)) == list(pair), memory
        )
        self._words = _BoundedCache(lambda word: self._ids(" " + word), memory)

    def encode(self, text: str) -> bytes:
        """Return the token ids of a text as packed 32-bit integers."""
        if not text:
            return b""
        text = self._leading + text.replace(SPACE_MARKER, " ")
        if not self._words_stand_alone:
            return self._ids(text)
        head, *words = _WORD_START.split(text) if "  " in text else text.split(" ")
        return self._ids(head) + b"".join(map(self._words.__getitem__, words))

    def encode_all(self, batches: Iterable[pa.Array]) -> Iterator[pa.ListArray]:
        """Yield the token ids of each text, in batches small enough to pass downstream whole."""
        for texts in batches:
            for chunk in iter_chunks(texts.fill_null("")):
                packed = [self.encode(text) for text in chunk.to_pylist()]
                offsets = np.cumsum([0, *map(len, packed)], dtype=np.int32) // 4
                yield pa.ListArray.from_arrays(
                    offsets, np.frombuffer(b"".join(packed), np.int32)
                )

    def _ids(self, text: str) -> bytes:
        packed = self._packed
        return b"".join(
            [packed.get(piece) or self._spelt(piece) for piece in self._pieces(text)]
        )

    def _spelt(self, character: str) -> bytes:
        return array(
            "i", [self._byte_ids[byte] for byte in character.encode()]
        ).tobytes()

    def _pieces(self, text: str) -> list[str]:
        """Split text into pieces by backtracking. An unmatched character becomes its own piece."""
        longest_matches = list(text)
        for match_end, (end_offset, piece) in self._automaton.iter(text):
            longest_matches[match_end - end_offset] = piece

        is_compatible = self._agree
        longest_prefixes = self._shorter
        failed_positions = bytearray(len(text) // 8 + 1)
        pieces, pos = [], 0
        while pos < len(text):
            piece = longest_matches[pos]
            while True:
                end = pos + len(piece)
                is_viable = not failed_positions[end >> 3] >> (end & 7) & 1
                if is_viable and (not pieces or is_compatible[pieces[-1], piece]):
                    break
                while len(piece) == 1:
                    failed_positions[pos >> 3] |= 1 << (pos & 7)
                    piece = pieces.pop()
                    pos -= len(piece)
                piece = longest_prefixes[piece]
            pieces.append(piece)
            pos = end
        return pieces

    def _longest_prefix(self, piece: str) -> str:
        prefixes = (piece[:length] for length in range(len(piece) - 1, 1, -1))
        return next((prefix for prefix in prefixes if prefix in self._packed), piece[0])

    def _merged(self, text: str) -> list[str]:
        """Run standard BPE on a short text: highest-scoring pair first, leftmost on ties."""
        parts = list(text)
        get_score = self._scores.get
        no_merge = -math.inf
        pair_scores = [
            get_score(left + right, no_merge) for left, right in zip(text, text[1:])
        ]
        while pair_scores and (best_score := max(pair_scores)) > no_merge:
            i = pair_scores.index(best_score)
            parts[i] += parts.pop(i + 1)
            del pair_scores[i]
            if i:
                pair_scores[i - 1] = get_score(parts[i - 1] + parts[i], no_merge)
            if i < len(pair_scores):
                pair_scores[i] = get_score(parts[i] + parts[i + 1], no_merge)
        return parts


class Decoder:
    """Decodes Arrow arrays of token id lists into text."""

    def __init__(self, model: PieceModel):
        special = {UNKNOWN: model.unknown_text, CONTROL: ""}
        token_bytes = [
            special.get(kind, p).encode() for p, kind in zip(model.pieces, model.kinds)
        ]
        for byte, token in model.byte_ids().items():
            token_bytes[token] = bytes([byte])
        self._surfaces = pa.array(token_bytes, pa.binary())
        self._kinds = np.uint8(model.kinds)
        self._leading = " " * model.leading_space
        codecs.register_error(
            "replace_each_byte", lambda error: ("\ufffd", error.start + 1)
        )

    def decode(self, batch: pa.ListArray) -> pa.Array:
        return pa.array(
            (self._text(ids.values) for ids in batch), pa.string(), size=len(batch)
        )

    def _text(self, ids: pa.Array | None) -> str | None:
        if ids is None or ids.null_count:
            return None
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        kinds = self._kinds[ids.to_numpy()]
        # Control tokens produce no output, but a UTF-8 sequence cannot span one.
        splits = [0, *offsets[:-1][kinds == CONTROL], len(data)]
        text = "".join(
            str(data[a:b], "utf-8", "replace_each_byte") for a, b in pairwise(splits)
        )
        starts_with_normal = (
            next((kind for kind in kinds if kind != CONTROL), None) == NORMAL
        )
        return text.removeprefix(self._leading) if starts_with_normal else text


def encode(text: Column, model: PieceModel) -> Column:
    """Encode text to the same token ids as the SentencePiece library, without BOS or EOS.

    Null or empty text yields an empty array, and long text is never truncated. The result is a
    column expression, so it does not affect the rows or their other columns.
    """

    def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return Encoder(model).encode_all(batches)

    limit_arrow_batch_size(SparkSession.active())
    # Mark the UDF nondeterministic so Catalyst does not re-evaluate it at every reference.
    return F.arrow_udf(encode_texts, "array<int>").asNondeterministic()(text)


def decode(ids: Column, model: PieceModel) -> Column:
    """Decode token ids as SentencePiece does, returning null if the array or any id is null.

    Control tokens are dropped, and each invalid UTF-8 byte becomes U+FFFD. Encoding then decoding
    is lossless, except that U+2581, the model's whitespace marker, becomes a space.
    """

    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(Decoder(model).decode, batches)

    return F.arrow_udf(decode_ids, "string")(ids)


def round_trip(text: Column, model: PieceModel) -> Column:
    """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""

    def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(model)
        for ids in Encoder(model).encode_all(batches):
            yield pa.StructArray.from_arrays(
                [ids, decoder.decode(ids)], ["ids", "decoded"]
            )

    limit_arrow_batch_size(SparkSession.active())
    round_trip_udf = F.arrow_udf(
        encode_and_decode, "struct<ids array<int>, decoded string>"
    )
    return round_trip_udf.asNondeterministic()(text)

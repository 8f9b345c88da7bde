"""Load the vocabulary and settings from a SentencePiece model file."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Enum values that the file format uses for piece types and the byte-pair encoding model type.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE = 2

SPACE_MARKER = "▁"


class UnsupportedModelError(ValueError):
    """Raised when the model uses a feature that the encoder cannot reproduce exactly."""


@dataclass(frozen=True)
class PieceModel:
    """The piece (with space markers decoded), merge score and piece type of each token id."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    leading_space: bool
    unknown_text: str

    @classmethod
    def load(cls, name: str, model_dir: str | None = None) -> "PieceModel":
        """Read a model file from ``model_dir``, which defaults to ``$TOKENIZER_DIR``.

        It must be a BPE model with byte fallback, no input normalization and no user-defined or
        unused pieces, as is usual for language models.
        """
        fields = list(
            _iter_protobuf_fields(
                Path(model_dir or os.environ["TOKENIZER_DIR"], name).read_bytes()
            )
        )
        entries = [
            dict(_iter_protobuf_fields(value))
            for number, value in fields
            if number == 1
        ]
        trainer, normalizer = (
            dict(_iter_protobuf_fields(dict(fields).get(number, b"")))
            for number in (2, 3)
        )
        model = cls(
            pieces=tuple(
                entry[1].decode().replace(SPACE_MARKER, " ") for entry in entries
            ),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            kinds=tuple(entry.get(3, NORMAL) for entry in entries),
            leading_space=bool(normalizer.get(3, True)),
            unknown_text=trainer.get(44, " ⁇ ".encode()).decode(),
        )
        requirements = {
            "be of the BPE type": trainer.get(3) == _BPE,
            "have byte fallback": trainer.get(35),
            "put spaces before words": not trainer.get(24),
            "have no normalization rules": not normalizer.get(2),
            "keep extra white space": not normalizer.get(4, True),
            "mark its spaces": normalizer.get(5, True),
            "have only standard pieces": set(model.kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise UnsupportedModelError(f"{name} must {' and '.join(unmet)}")
        return model

    def byte_ids(self) -> dict[int, int]:
        """Map each byte value to the token id of its byte piece, such as ``<0x0A>``."""
        return {
            int(self.pieces[token_id][1:-1], 16): token_id
            for token_id, kind in enumerate(self.kinds)
            if kind == BYTE
        }


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a Protocol Buffers message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value |= (message[offset] & 0x7F) << shift
            offset, shift = offset + 1, shift + 7
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            offset += size
            yield number, message[offset - size : offset]

"""Load the vocabulary of a SentencePiece model file."""

import math
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
from sentencepiece import SentencePieceProcessor

_SPACE_MARK = "▁"
# SentencePiece scores an out-of-vocabulary character this far below the minimum piece score.
_UNKNOWN_PENALTY = 10.0
_UNKNOWN_SURFACE = " ⁇ "


class Piece(NamedTuple):
    """A matchable vocabulary piece, with space markers in its text replaced by plain spaces.

    A unigram model selects pieces by ``score``. A BPE model merges adjacent pieces, highest score
    first, and uses ``joins`` instead: for each character boundary, including both ends, the
    minimum merge score seen up to and including the merge that removes that boundary.
    """

    text: str
    id: int
    score: float
    joins: list[float] | None = None


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary, with ``surfaces`` mapping each id to its decoded bytes.

    ``byte_ids`` maps each byte to its id, and is empty if the model has no byte fallback.
    """

    pieces: list[Piece]
    surfaces: list[bytes]
    byte_ids: list[int]
    unknown_id: int
    leading_space: bool

    @classmethod
    def from_file(cls, path: Path | str) -> "PieceModel":
        model = SentencePieceProcessor(model_file=str(path))
        pieces, surfaces, byte_ids = [], [], {}
        for piece_id in range(len(model)):
            text = model.id_to_piece(piece_id).replace(_SPACE_MARK, " ")
            if model.is_byte(piece_id):
                surfaces.append(bytes.fromhex(text[3:5]))
                byte_ids[surfaces[-1]] = piece_id
            elif model.is_unknown(piece_id):
                surfaces.append(_UNKNOWN_SURFACE.encode())
            elif model.is_control(piece_id) or model.is_unused(piece_id):
                surfaces.append(b"")
            else:
                surfaces.append(text.encode())
                pieces.append(Piece(text, piece_id, model.get_score(piece_id)))
        return cls(
            pieces if _is_unigram(model) else _with_merge_scores(pieces),
            surfaces,
            [byte_ids[byte] for byte in sorted(byte_ids)],
            model.unk_id(),
            leading_space=model.normalize("a").startswith(_SPACE_MARK),
        )

    @property
    def longest(self) -> int:
        return max(len(piece.text) for piece in self.pieces)

    @property
    def unknown_score(self) -> float:
        return min(piece.score for piece in self.pieces) - _UNKNOWN_PENALTY

    def word_breaks(self) -> np.ndarray:
        """Return a mask of byte pairs that occur in no piece and span a character boundary."""
        is_break = np.ones((256, 256), bool)
        is_break[:, 0x80:0xC0] = False
        for piece in self.pieces:
            encoded = list(piece.text.encode())
            is_break[encoded[:-1], encoded[1:]] = False
        return is_break


def _is_unigram(model: SentencePieceProcessor) -> bool:
    """Detect a unigram model by its n-best support, as the library does not expose the type."""
    try:
        return bool(model.nbest_encode("a", nbest_size=2))
    except RuntimeError:
        return False


def _with_merge_scores(pieces: list[Piece]) -> list[Piece]:
    """Replay each piece's BPE merges to compute ``joins``, dropping unreachable pieces."""
    scores = {piece.text: piece.score for piece in pieces}
    reachable_pieces = []
    for text, piece_id, _, _ in pieces:
        bounds, joins, min_score = (
            list(range(len(text) + 1)),
            [-math.inf] * (len(text) + 1),
            math.inf,
        )
        while pair_scores := [
            scores.get(text[a:b], -math.inf) for a, b in zip(bounds, bounds[2:])
        ]:
            min_score = min(min_score, max(pair_scores))
            joins[bounds.pop(pair_scores.index(max(pair_scores)) + 1)] = min_score
        if min_score > -math.inf:
            reachable_pieces.append(Piece(text, piece_id, 0.0, joins))
    return reachable_pieces

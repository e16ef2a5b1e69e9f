"""Load pieces and scores from a SentencePiece model file."""

import math
from dataclasses import dataclass

import sentencepiece

SPACE_MARKER = "▁"


@dataclass(frozen=True)
class Piece:
    """A vocabulary entry as stored in the model, with spaces encoded as `SPACE_MARKER`."""

    id: int
    text: str
    log_score: float


@dataclass(frozen=True)
class PieceVocabulary:
    """A model's normal pieces, and the ids of its 256 byte-fallback pieces ordered by byte value."""

    pieces: list[Piece]
    byte_ids: list[int]

    @classmethod
    def from_model(cls, path: str) -> "PieceVocabulary":
        """Load a `.model` file from the driver's local filesystem.

        A unigram model stores log probabilities. A BPE model stores negated integer merge ranks, which are converted
        to log probabilities using Zipf's law: a piece's probability is inversely proportional to its rank.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        reserved_checks = (
            model.is_unknown,
            model.is_control,
            model.is_unused,
            model.is_byte,
        )
        ids = range(model.get_piece_size())
        scores = {
            i: model.get_score(i)
            for i in ids
            if not any(check(i) for check in reserved_checks)
        }
        if all(score.is_integer() for score in scores.values()):
            ranked_ids = sorted(scores, key=lambda i: (-scores[i], i))
            harmonic_sum = sum(1 / rank for rank in range(1, len(ranked_ids) + 1))
            scores = {
                i: -math.log(rank * harmonic_sum)
                for rank, i in enumerate(ranked_ids, 1)
            }
        pieces = [
            Piece(i, model.id_to_piece(i), score) for i, score in sorted(scores.items())
        ]
        return cls(pieces, sorted(filter(model.is_byte, ids), key=model.id_to_piece))

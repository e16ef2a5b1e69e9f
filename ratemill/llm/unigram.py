"""Lossless SentencePiece encoding and decoding using the unigram model (Kudo, ACL 2018) with byte fallback."""

import math
from array import array

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.llm.arrays import Ragged
from ratemill.llm.pieces import SPACE_MARKER, PieceVocabulary
from ratemill.llm.tasks import Columns, map_column, broadcast_model
from ratemill.llm.trie import ROOT, DoubleArrayTrie
from ratemill.llm.words import WordCache, split_words_at

# Subtracted from the lowest piece score to get the score of an out-of-vocabulary character.
FALLBACK_PENALTY = 10.0
_SPACE = ord(" ")
_NO_PIECE = -1


class UnigramModel:
    """A tokenizer that selects the segmentation with the highest total log score. Texts are not normalised.

    The trie stores the space marker as a plain space. A literal marker character in the input therefore matches no
    piece, is encoded with byte fallback, and round-trips unchanged.
    """

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        if len(vocabulary.byte_ids) != 256:
            raise ValueError("Byte fallback needs a model with all 256 byte pieces.")
        pieces_by_bytes = {
            piece.text.replace(SPACE_MARKER, " ").encode(): piece
            for piece in vocabulary.pieces
        }
        self.byte_ids = vocabulary.byte_ids
        self._trie = DoubleArrayTrie.of(pieces_by_bytes)
        self._ids, self._scores = [_NO_PIECE] * len(self._trie.base), [-math.inf] * len(
            self._trie.base
        )
        for piece_bytes, piece in pieces_by_bytes.items():
            state = self._trie.state_of(piece_bytes)
            self._ids[state], self._scores[state] = piece.id, piece.log_score
        self._fallback_score = (
            min((piece.log_score for piece in vocabulary.pieces), default=0)
            - FALLBACK_PENALTY
        )

        # It is safe to pre-split a text between two bytes that are never adjacent in any piece.
        self._cuts = np.ones((256, 256), bool)
        self._cuts[:, 0x80:0xC0] = False
        for pair in {
            piece_bytes[i : i + 2]
            for piece_bytes in pieces_by_bytes
            for i in range(len(piece_bytes) - 1)
        }:
            self._cuts[pair[0], pair[1]] = False
        self._memo = WordCache(max_bytes=32 << 20)

        bytes_by_id = {
            piece.id: piece_bytes for piece_bytes, piece in pieces_by_bytes.items()
        }
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self._spellings = Ragged.from_bytes(
            [bytes_by_id.get(i, b"") for i in range(max(bytes_by_id) + 2)]
        )

    def encode(self, texts: Ragged) -> Ragged:
        """Encode each text as piece ids. Non-empty texts get a leading space marker, like any other word start."""
        non_empty = texts.lengths > 0
        padded = Ragged.from_lengths(
            np.insert(texts.values, texts.starts[non_empty], _SPACE),
            texts.lengths + non_empty,
        )
        pairs = (np.roll(padded.values, 1).astype(np.uint16) << 8) | padded.values
        words = split_words_at(padded, self._cuts.ravel()[pairs])
        return words.expand(self._memo.rows(words.distinct, self._best_paths))

    def decode(self, ids: Ragged) -> Ragged:
        """Decode each row of ids to bytes and strip the leading space marker. Control and unknown ids are skipped."""
        empty_id = len(self._spellings) - 1
        lookup_ids = np.where(
            (ids.values >= 0) & (ids.values < empty_id), ids.values, empty_id
        )
        texts = self._spellings.take(lookup_ids).merged(ids.offsets)
        has_marker = texts.lengths > 0
        has_marker[has_marker.nonzero()] = (
            texts.values[texts.starts[has_marker]] == _SPACE
        )
        return Ragged.from_lengths(
            np.delete(texts.values, texts.starts[has_marker]),
            texts.lengths - has_marker,
        )

    def _best_paths(self, words: Ragged) -> Ragged:
        return Ragged.from_bytes(list(map(self._best_path, words.to_bytes())), np.int32)

    def _best_path(self, word: bytes) -> bytes:
        """Run Viterbi search and return the ids packed as 32-bit integers. Ties go to the longer final piece."""
        base = self._trie.base
        check = self._trie.check
        scores = self._scores
        size = len(word)
        best_scores = [0.0] + [-math.inf] * size
        backpointers = [0] * (size + 1)
        piece_states = [ROOT] * (size + 1)
        start = 0
        while start < size:
            state, end, prefix_score = ROOT, start, best_scores[start]
            while end < size and check[slot := base[state] + word[end]] == state:
                state, end = slot, end + 1
                if (score := prefix_score + scores[state]) > best_scores[end]:
                    best_scores[end], backpointers[end], piece_states[end] = (
                        score,
                        start,
                        state,
                    )
            end = start + 1
            while end < size and 0x80 <= word[end] < 0xC0:
                end += 1
            if (score := prefix_score + self._fallback_score) > best_scores[end]:
                best_scores[end], backpointers[end], piece_states[end] = (
                    score,
                    start,
                    ROOT,
                )
            start = end

        path, end = array("i"), size
        while end:
            if piece_states[end] == ROOT:
                path.extend(
                    self.byte_ids[byte]
                    for byte in reversed(word[backpointers[end] : end])
                )
            else:
                path.append(self._ids[piece_states[end]])
            end = backpointers[end]
        return path[::-1].tobytes()


def encode_pieces(docs: DataFrame, model: UnigramModel) -> DataFrame:
    """Encode each input row, returning `doc_id`, `piece_ids`, `n_pieces`, `n_byte_pieces` and `round_trip`.

    `round_trip` is true if decoding the ids reproduces the original bytes. A null or empty text has no pieces. Rows are
    encoded independently without a shuffle, so doc ids and duplicates have no effect. Empty input returns no rows.
    """
    model_bc = broadcast_model(docs.sparkSession, model)

    def encode(texts: Ragged) -> Columns:
        ids = model_bc.value.encode(texts)
        fallback_counts = ids.where(
            np.isin(ids.values, model_bc.value.byte_ids, kind="table")
        ).lengths
        round_trip = [
            left == right
            for left, right in zip(
                model_bc.value.decode(ids).to_bytes(), texts.to_bytes()
            )
        ]
        return ids.to_lists(), ids.lengths, fallback_counts, np.array(round_trip)

    schema = (
        "piece_ids array<int>, n_pieces long, n_byte_pieces long, round_trip boolean"
    )
    return map_column(docs.select("doc_id", "text"), "text", encode, schema)


def decode_pieces(encoded_df: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each input row's `piece_ids`, returning `doc_id` and `text`.

    Null lists and null ids contribute no text, and byte pieces that form invalid UTF-8 are replaced with U+FFFD.
    """
    model_bc = broadcast_model(encoded_df.sparkSession, model)
    ids_df = encoded_df.select(
        "doc_id", F.array_compact("piece_ids").alias("piece_ids")
    )
    decoded_df = map_column(
        ids_df,
        "piece_ids",
        lambda ids: [model_bc.value.decode(ids).to_binary()],
        "text binary",
    )
    return decoded_df.withColumn(
        "text", F.make_valid_utf8(F.col("text").cast("string"))
    )

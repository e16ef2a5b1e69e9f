"""Linear-time WordPiece token counting using the automaton of Song et al. (EMNLP 2021)."""

from collections.abc import Iterable
from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame

from ratemill.llm.arrays import Ragged
from ratemill.llm.pieces import SPACE_MARKER, PieceVocabulary
from ratemill.llm.tasks import Columns, map_column, broadcast_model
from ratemill.llm.trie import NO_STATE, DoubleArrayTrie
from ratemill.llm.words import WordCache, split_words

# Word-initial and continuation pieces share one trie and are distinguished by a prefix byte.
_OPENING, _CONTINUING = b"\x00", b"\x01"


class LongestMatchAutomaton:
    """Counts the pieces in a word using greedy longest-match-first tokenization, without backtracking.

    When a byte has no transition, the failure link points to the state for the suffix left after popping the pieces
    that greedy matching must emit. Only the number of popped pieces is stored, so tokens are never materialized.
    """

    def __init__(
        self, initial_pieces: Iterable[str], continuation_pieces: Iterable[str]
    ) -> None:
        pieces = {_OPENING + piece.encode() for piece in initial_pieces if piece}
        pieces |= {
            _CONTINUING + piece.encode() for piece in continuation_pieces if piece
        }
        self._trie = trie = DoubleArrayTrie.of([_OPENING, _CONTINUING, *pieces])
        self._start = trie.state_of(_OPENING)
        self._between = trie.state_of(_CONTINUING)
        self._failure = [NO_STATE] * len(trie.base)
        self._popped = [0] * len(trie.base)
        for prefix in sorted(
            {piece[:end] for piece in pieces for end in range(2, len(piece) + 1)},
            key=len,
        ):
            state = trie.state_of(prefix)
            link = (
                (self._between, 1)
                if prefix in pieces
                else self._inherited_link(trie.check[state], prefix[-1])
            )
            self._failure[state], self._popped[state] = link
        self._memo = WordCache()

    @classmethod
    def from_file(cls, path: str) -> "LongestMatchAutomaton":
        """Load a vocabulary file (one piece per line, continuations prefixed with `##`) or a SentencePiece `.model`.

        For SentencePiece models, word-initial pieces are those prefixed with the space marker, plus single characters.
        """
        if path.endswith(".model"):
            texts = [
                piece.text.replace(SPACE_MARKER, " ")
                for piece in PieceVocabulary.from_model(path).pieces
            ]
            initial_pieces = [
                text.removeprefix(" ")
                for text in texts
                if text[0] == " " or len(text) == 1
            ]
            return cls(initial_pieces, (text for text in texts if text[0] != " "))
        texts = Path(path).read_text(encoding="utf-8").split("\n")
        return cls(
            (text for text in texts if text[:2] != "##"),
            (text[2:] for text in texts if text[:2] == "##"),
        )

    def pieces_in(self, word: bytes) -> int:
        """Return the number of pieces in `word`, or 0 if greedy matching cannot tokenize it."""
        base = self._trie.base
        check = self._trie.check
        failure = self._failure
        pop_counts = self._popped
        state, count = self._start, 0
        for byte in word:
            while check[slot := base[state] + byte] != state:
                state, count = failure[state], count + pop_counts[state]
                if state == NO_STATE:
                    return 0
            state = slot
        while state not in (self._between, NO_STATE):
            state, count = failure[state], count + pop_counts[state]
        return 0 if state == NO_STATE else count

    def count(self, texts: Ragged) -> Columns:
        """Return the word, token and unknown-word counts for each text."""
        words = split_words(texts)
        piece_counts = words.spread(
            self._memo.rows(words.distinct, self._counts).values
        )
        unknown_counts = piece_counts.where(piece_counts.values == 0).lengths
        return (
            piece_counts.lengths,
            piece_counts.sums() + unknown_counts,
            unknown_counts,
        )

    def _counts(self, words: Ragged) -> Ragged:
        return Ragged(
            np.fromiter(map(self.pieces_in, words.to_bytes()), np.int32),
            np.arange(len(words) + 1),
        )

    def _inherited_link(self, parent: int, byte: int) -> tuple[int, int]:
        """Follow the parent's failure links until `byte` has a transition, accumulating the count of popped pieces."""
        state = self._failure[parent]
        pop_count = self._popped[parent]
        while state != NO_STATE:
            if (child := self._trie.child(state, byte)) != NO_STATE:
                return child, pop_count
            state, pop_count = self._failure[state], pop_count + self._popped[state]
        return NO_STATE, 0


def count_tokens(docs: DataFrame, automaton: LongestMatchAutomaton) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_tokens` and `n_unknown` for each input row.

    Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenized counts as one unknown
    token. Null or empty text has zero counts. Rows are processed independently without a shuffle, so ids and
    duplicates do not affect the counts. Empty input produces empty output.
    """
    automaton_bc = broadcast_model(docs.sparkSession, automaton)
    result_ddl = "n_words long, n_tokens long, n_unknown long"
    return map_column(
        docs.select("doc_id", "text"),
        "text",
        lambda texts: automaton_bc.value.count(texts),
        result_ddl,
        1 << 22,
    )

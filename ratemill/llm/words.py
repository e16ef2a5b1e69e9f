"""Split text batches into dictionary-encoded words, so expensive operations run once per distinct word."""

import string
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from ratemill.llm.arrays import Ragged, run_offsets, mix_hash64

WHITESPACE = b" \t\n\v\f\r"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words: `distinct` holds each unique word's bytes, and `numbers` each text's word indices."""

    distinct: Ragged
    numbers: Ragged

    def spread(self, word_values: np.ndarray) -> Ragged:
        """Map each text's words to their values, given one value per distinct word."""
        return self.numbers.with_values(word_values.take(self.numbers.values, axis=0))

    def expand(self, word_rows: Ragged) -> Ragged:
        """Concatenate the rows for each text's words, given one row per distinct word."""
        return word_rows.take(self.numbers.values).merged(self.numbers.offsets)


def byte_membership_mask(texts: Ragged, members: bytes) -> np.ndarray:
    """Return a boolean mask of the bytes in `texts` that appear in `members`."""
    return np.frombuffer(
        texts.values.tobytes().translate(bytes(byte in members for byte in range(256))),
        bool,
    )


def split_words(texts: Ragged, separators: bytes = WHITESPACE) -> Words:
    """Split each text into runs of non-separator bytes."""
    in_word = ~byte_membership_mask(texts, separators)
    non_empty = texts.lengths > 0
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.starts[non_empty]] = False
    starts = np.flatnonzero(in_word > continues_word[:-1])
    last_indices = np.flatnonzero(in_word > continues_word[1:])
    words = Ragged.from_lengths(texts.values[in_word], last_indices - starts + 1)
    return _dictionary_encode(words, np.searchsorted(starts, texts.offsets))


def split_words_at(texts: Ragged, start_mask: np.ndarray) -> Words:
    """Split at the start of each text and wherever `start_mask` is true, preserving every byte."""
    start_mask = start_mask.copy()
    start_mask[texts.starts[texts.lengths > 0]] = True
    words = Ragged(texts.values, run_offsets(start_mask))
    return _dictionary_encode(words, np.searchsorted(words.starts, texts.offsets))


def split_terms(texts: Ragged) -> Words:
    """Split texts into lowercase runs of Unicode letters, digits and combining marks. Input must be valid UTF-8."""
    casefolded = pc.replace_substring(
        pc.utf8_lower(texts.to_binary(pa.large_string())), "ß", "ss"
    )
    cleaned = pc.replace_substring_regex(casefolded, r"[^\x00-\x7F\pL\pN\pM]", " ")
    alphanumeric = (string.ascii_lowercase + string.digits).encode()
    return split_words(
        Ragged.from_arrow(cleaned),
        bytes(byte for byte in range(128) if byte not in alphanumeric),
    )


def _dictionary_encode(words: Ragged, text_offsets: np.ndarray) -> Words:
    encoded = words.to_binary().dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.int64)
    return Words(Ragged.from_arrow(encoded.dictionary), Ragged(indices, text_offsets))


class WordCache:
    """A cache that maps each word to a row of 32-bit integers, stored in about `max_bytes` of flat arrays.

    Each word hashes to a slot that points to the latest entry inserted there. When the cache is full, it evicts all
    words that have had no hits since the previous eviction.
    """

    def __init__(self, max_bytes: int = 64 << 20) -> None:
        self._max_bytes = max_bytes
        self._words = Ragged.from_bytes([])
        self._rows = Ragged.from_bytes([], np.int32)
        self._met_again = np.zeros(0, bool)
        self._slots = None

    def rows(
        self, distinct_words: Ragged, compute: Callable[[Ragged], Ragged]
    ) -> Ragged:
        """Return the row for each distinct word, calling `compute` on the cache misses."""
        if (
            self._slots is None
            or self._words.nbytes + self._rows.nbytes + self._slots.nbytes
            > self._max_bytes
        ):
            self._clear_out()
        slots = self._slots_of(distinct_words)
        entries = self._slots[slots]
        candidates = self._words.to_binary().take(pa.array(entries, mask=entries < 0))
        is_hit = (
            pc.equal(candidates, distinct_words.to_binary())
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        self._met_again[entries[is_hit]] = True

        misses = np.flatnonzero(~is_hit)
        self._slots[slots[misses]] = entries[misses] = len(self._words) + np.arange(
            len(misses)
        )
        new_words = distinct_words.take(misses)
        self._words, self._rows = self._words.followed_by(
            new_words
        ), self._rows.followed_by(compute(new_words))
        self._met_again = np.append(self._met_again, np.zeros(len(misses), bool))
        return self._rows.take(entries)

    def _slots_of(self, words: Ragged) -> np.ndarray:
        """Hash each word's first and last eight bytes to a slot. Collisions only cause extra cache misses."""
        padded = np.pad(words.values, 8)
        windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
        shifts = (8 * np.maximum(8 - words.lengths, 0)).astype(np.uint64)
        hashes = mix_hash64(
            mix_hash64(windows[words.starts + 8] << shifts)
            + (windows[words.offsets[1:]] >> shifts)
        )
        return (hashes % np.uint64(len(self._slots))).astype(np.intp)

    def _clear_out(self) -> None:
        hit_entries = np.flatnonzero(self._met_again)
        self._words, self._rows = self._words.take(hit_entries), self._rows.take(
            hit_entries
        )
        self._met_again, self._slots = np.zeros(len(hit_entries), bool), np.full(
            self._max_bytes // 16, -1, np.int32
        )
        self._slots[self._slots_of(self._words)] = np.arange(len(hit_entries))

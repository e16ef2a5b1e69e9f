"""Batch text encoding with the `tokenizers` library, with a cache so that frequent words are tokenized only once."""

import json
import string
from array import array
from itertools import pairwise
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

from ratemill.llm.arrays import Ragged
from ratemill.llm.words import (
    WHITESPACE,
    WordCache,
    split_words_at,
    byte_membership_mask,
)

_LETTERS = string.ascii_letters.encode()
_PUNCTUATION = string.punctuation.encode()
# UTF-8 lead bytes of accented Latin and Cyrillic letters. U+00D7 and U+00F7 are the only non-letters that share them.
_LETTER_LEAD_BYTES = bytes([*range(0xC3, 0xC9), 0xD0, 0xD1])
# A byte-level vocabulary maps visible Latin-1 bytes to themselves and the rest to consecutive code points from U+0100.
_NEEDS_REMAP = np.array(
    [byte == ord(" ") or not chr(byte).isprintable() for byte in range(256)]
)
_BYTE_TO_UNICODE = np.where(
    _NEEDS_REMAP, 255 + np.cumsum(_NEEDS_REMAP), np.arange(256)
).astype("<u2")
# This byte never occurs in valid UTF-8, so no merge learned from text can span it.
_SEPARATOR_BYTE = 0xFF
_WORDS_PER_CALL = 32


class ByteBpe:
    """A byte-level BPE tokenizer that does not insert special tokens."""

    def __init__(self, path: str, special_as_text: bool = False) -> None:
        """Load a tokenizer JSON file on the driver.

        As in `tokenizers`, a special token that appears in a text gets its special id unless `special_as_text` is set.
        """
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        pre_tokenizer = config["pre_tokenizer"] or {}
        uses_standard_split = pre_tokenizer.get(
            "use_regex", True
        ) and not pre_tokenizer.get("add_prefix_space")
        if (
            pre_tokenizer.get("type") != "ByteLevel"
            or not uses_standard_split
            or config["normalizer"]
        ):
            raise ValueError(
                "Only byte-level tokenizers with the standard split and no normaliser are supported."
            )
        if [
            token for token in config["model"]["vocab"] if chr(_SEPARATOR_BYTE) in token
        ] != [chr(_SEPARATOR_BYTE)]:
            raise ValueError(
                "The tokenizer must know all bytes, and have been trained on UTF-8."
            )
        added_tokens = [] if special_as_text else config["added_tokens"]
        encoding_config = config | {
            "added_tokens": added_tokens,
            "truncation": None,
            "padding": None,
        }
        self._tokenizer = Tokenizer.from_str(json.dumps(encoding_config))
        self._special_strings = [token["content"].encode() for token in added_tokens]
        self.vocabulary = Tokenizer.from_file(path).get_vocab_size()
        self._memo = WordCache()

    def encode(self, texts: Ragged) -> Ragged:
        """Return the same token ids as encoding each full text with `tokenizers`. Texts must be valid UTF-8."""
        split_mask = _find_safe_split_points(texts)
        for text, text_split_mask in zip(
            texts.to_bytes(), texts.with_values(split_mask)
        ):
            if any(special_token in text for special_token in self._special_strings):
                text_split_mask[:] = False
        words = split_words_at(texts, split_mask)
        return words.expand(self._memo.rows(words.distinct, self._encode_words))

    def _encode_words(self, words: Ragged) -> Ragged:
        """Encode words, skipping costly pre-tokenization where it is a no-op: letters after an optional space."""
        is_alpha = words.where(~_letter_byte_mask(words)).lengths == (
            words.values[words.starts] == ord(" ")
        )
        alpha_indices = np.flatnonzero(is_alpha)
        other_indices = np.flatnonzero(~is_alpha)
        ids = self._merge(words.take(alpha_indices)).followed_by(
            self._split_and_merge(words.take(other_indices))
        )
        return ids.take(np.append(alpha_indices, other_indices).argsort(kind="stable"))

    def _split_and_merge(self, words: Ragged) -> Ragged:
        encodings = (
            self._tokenizer.encode(word.decode(), add_special_tokens=False)
            for word in words.to_bytes()
        )
        return Ragged.from_bytes(
            [array("i", encoding.ids).tobytes() for encoding in encodings], np.int32
        )

    def _merge(self, words: Ragged) -> Ragged:
        """Apply only the BPE merges. A separator byte after each word lets one tokenizer call encode many words."""
        bpe_tokenizer = Tokenizer(self._tokenizer.model)
        ids = array("i")
        delimited = Ragged.from_lengths(
            np.insert(words.values, words.offsets[1:], _SEPARATOR_BYTE),
            words.lengths + 1,
        )
        mapped_text = _BYTE_TO_UNICODE[delimited.values].tobytes().decode("utf-16-le")
        for start, end in pairwise(
            [*delimited.starts[::_WORDS_PER_CALL].tolist(), len(mapped_text)]
        ):
            ids.fromlist(
                bpe_tokenizer.encode_batch_fast([mapped_text[start:end]])[0].ids
            )
        ids = np.array(ids, np.int32)
        is_separator = ids == bpe_tokenizer.token_to_id(chr(_SEPARATOR_BYTE))
        return Ragged(ids, np.append(0, np.flatnonzero(is_separator) + 1)).where(
            ~is_separator
        )


def _letter_byte_mask(texts: Ragged) -> np.ndarray:
    """Return a mask of the bytes that belong to common Latin or Cyrillic letters."""
    data = texts.values
    is_lead_byte = byte_membership_mask(texts, _LETTER_LEAD_BYTES)[:-1] & (
        (data[:-1] != 0xC3) | ((data[1:] & 0x1F) != 0x17)
    )
    is_letter = byte_membership_mask(texts, _LETTERS).copy()
    is_letter[:-1] |= is_lead_byte
    is_letter[1:] |= is_lead_byte
    return is_letter


def _find_safe_split_points(texts: Ragged) -> np.ndarray:
    """Mark positions where the standard pre-tokenizer always splits and pre-splitting affects no other boundary."""
    is_letter = _letter_byte_mask(texts)
    is_punct = byte_membership_mask(texts, _PUNCTUATION)
    is_space = byte_membership_mask(texts, WHITESPACE)
    is_visible = is_letter | ((texts.values > 0x20) & (texts.values < 0x7F))
    has_previous_byte = np.ones(len(is_space), bool)
    has_previous_byte[texts.starts[texts.lengths > 0]] = False

    split_mask = np.zeros(len(is_space), bool)
    split_mask[1:] = (is_visible[:-1] & is_space[1:]) | (is_letter[:-1] & is_punct[1:])
    split_mask[:-1] |= (
        (texts.values[:-1] == ord(" ")) & is_visible[1:] & has_previous_byte[1:]
    )
    split_mask[2:] |= (
        is_visible[:-2] & (texts.values[1:-1] == ord("\n")) & is_visible[2:]
    )
    return split_mask

"""Suffix array construction with the DC3 algorithm (Kärkkäinen, Sanders and Burkhardt, JACM 2006)."""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from ratemill.llm.arrays import Ragged, run_start_mask, ragged_arange

# Three symbols or ranks are packed into one 63-bit sort key.
MAX_SYMBOLS = 2**21 - 3
_COMPARE_CHUNK_BYTES = 1 << 22


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes of a sequence of positive integers, in lexicographic order."""
    size = len(symbols)
    if size > MAX_SYMBOLS or symbols.max(initial=0) > MAX_SYMBOLS:
        raise ValueError(
            f"One sort takes at most {MAX_SYMBOLS} symbols, none above that number."
        )
    if size < 2:
        return np.arange(size)
    padded = np.concatenate([symbols, np.zeros(3, np.int64)])
    sample = _sort_sample_suffixes(padded, size)
    ranks = np.zeros(size + 3, np.int64)
    ranks[sample] = np.arange(1, len(sample) + 1)
    return _merge_nonsample_suffixes(padded, ranks, sample[sample < size], size)


def find_repeated_windows(strings: Ragged, length: int) -> np.ndarray:
    """Return a mask of positions whose `length`-symbol window also occurs elsewhere. Windows never span strings.

    Suffixes with a common prefix are adjacent in the suffix array, so each is only compared with the next.
    """
    is_window_start = np.zeros(len(strings.values), bool)
    is_window_start[
        ragged_arange(
            strings.starts, np.maximum(strings.lengths - length + 1, 0)
        ).values
    ] = True
    suffix_array = build_suffix_array(strings.values.astype(np.int64) + 1)
    suffix_array = suffix_array[is_window_start[suffix_array]]

    is_repeated = np.zeros_like(is_window_start)
    chunk_size = max(_COMPARE_CHUNK_BYTES // length, 1)
    for chunk_start in range(0, len(suffix_array) - 1, chunk_size):
        positions = suffix_array[chunk_start : chunk_start + chunk_size + 1]
        prefixes = sliding_window_view(strings.values, length)[positions]
        matches_next = (prefixes[1:] == prefixes[:-1]).all(axis=1)
        is_repeated[positions[1:][matches_next]] = is_repeated[
            positions[:-1][matches_next]
        ] = True
    return is_repeated


def _sort_sample_suffixes(padded: np.ndarray, size: int) -> np.ndarray:
    """Sort the suffixes at positions 1 and 2 mod 3 by ranking their leading triples, recursing if any ranks tie.

    Residue class 1 always ends in a padded triple, whose unique rank acts as a sentinel between the two classes.
    """
    starts = np.concatenate([np.arange(1, size + 1, 3), np.arange(2, size, 3)])
    base = int(padded.max()) + 1
    triples = ((padded[:-2] * base + padded[1:-1]) * base + padded[2:])[starts]
    order = _fast_argsort(triples)
    triple_ranks = np.empty(len(starts), np.int64)
    triple_ranks[order] = np.cumsum(run_start_mask(triples[order]))
    return starts[
        (
            order
            if triple_ranks[order[-1]] == len(triple_ranks)
            else build_suffix_array(triple_ranks)
        )
    ]


def _merge_nonsample_suffixes(
    padded: np.ndarray, ranks: np.ndarray, sample: np.ndarray, size: int
) -> np.ndarray:
    """Sort the suffixes at positions 0 mod 3 and merge them with the sorted sample suffixes.

    Advancing a class-0 and a class-1 suffix by one position puts both in the sample; class 2 needs two positions. Each
    comparison therefore takes one or two symbols and a known rank, and binary search counts the smaller suffixes in
    each class.
    """
    base, rank_base = int(padded.max()) + 1, size + 2
    pair_keys = padded[:-1] * rank_base + ranks[1:]
    triple_keys = (padded[:-2] * base + padded[1:-1]) * rank_base + ranks[2:]
    nonsample = 3 * _fast_argsort(pair_keys[:size:3])
    is_class1 = sample % 3 == 1
    merge_positions = (
        np.arange(len(nonsample))
        + np.searchsorted(pair_keys[sample[is_class1]], pair_keys[nonsample])
        + np.searchsorted(triple_keys[sample[~is_class1]], triple_keys[nonsample])
    )
    merged = np.full(size, -1)
    merged[merge_positions] = nonsample
    merged[merged < 0] = sample
    return merged


def _fast_argsort(keys: np.ndarray) -> np.ndarray:
    """Like `argsort`, but pack indices into the keys' low bits when they fit, as a plain sort is several times faster."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        return np.argsort(keys)
    return np.sort((keys << index_bits) | np.arange(len(keys))) & (
        (1 << index_bits) - 1
    )

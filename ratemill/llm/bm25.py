"""A BM25 inverted index with block-max WAND threshold search (Ding and Suel, SIGIR 2011).

All posting lists share the same block boundaries, so the per-term maxima of a block sum to an upper bound on its scores
(Dimopoulos, Nepomnyachiy and Suel, SIGIR 2013). Queries are processed in batches with vectorised NumPy operations.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from ratemill.llm.arrays import Ragged, run_start_mask, chunk_slices, ragged_arange

# Standard BM25 parameters for term frequency saturation and length normalisation.
K1, B = 1.2, 0.75
BLOCK = 4
_CURSOR_BATCH_SIZE = 1 << 16
_ROUNDING_TOLERANCE = 1e-9

Hits = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class CollectionStats:
    """Collection-wide entry count, mean entry length and document frequency (`holders`) of each indexed term."""

    entry_count: int
    mean_length: float
    holders: np.ndarray


class Bm25Index:
    """An inverted index over entries, each a row of term ids below `term_count`.

    A score is the BM25 sum over the distinct query terms, normalised by the entry's score against its own terms.
    Pass `collection_stats` when indexing a subset of a collection to get the same scores as a full index.
    """

    def __init__(
        self,
        entries: Ragged,
        term_count: int,
        collection_stats: CollectionStats | None = None,
    ) -> None:
        self._term_count = term_count
        self._block_count = -(-len(entries) // BLOCK)
        postings, term_freqs = np.unique(
            entries.values * len(entries) + entries.owners(), return_counts=True
        )
        term_ids, entry_ids = np.divmod(postings, len(entries))
        collection_stats = collection_stats or CollectionStats(
            len(entries), entries.lengths.mean(), np.bincount(term_ids)
        )
        doc_freqs = collection_stats.holders[term_ids]
        idf = np.log1p(
            (collection_stats.entry_count - doc_freqs + 0.5) / (doc_freqs + 0.5)
        )
        length_norm = K1 * (1 - B + B * entries.lengths / collection_stats.mean_length)
        weights = idf * term_freqs * (K1 + 1) / (term_freqs + length_norm[entry_ids])
        weights /= np.bincount(entry_ids, weights)[entry_ids]
        # Split each term's weight evenly across its occurrences, then sort each entry's words by ascending weight.
        word_weights = np.repeat(weights / term_freqs, term_freqs)
        self._word_weights = entries.with_values(
            word_weights[np.lexsort((word_weights, np.repeat(entry_ids, term_freqs)))]
        )

        # A segment is the part of one term's posting list that falls within one block.
        is_segment_start = run_start_mask(
            term_ids * self._block_count + entry_ids // BLOCK
        )
        self._blocks = entry_ids[is_segment_start] // BLOCK
        self._term_offsets = np.searchsorted(
            term_ids[is_segment_start], np.arange(term_count + 1)
        )
        self._weights = np.zeros((len(self._blocks), BLOCK))
        self._weights[np.cumsum(is_segment_start) - 1, entry_ids % BLOCK] = weights
        self._maxima = self._weights.max(axis=1)
        # Skip table: the position of a segment's first posting at or after each position, or BLOCK if there is none.
        positions = np.full((len(self._blocks), BLOCK + 1), BLOCK, np.int8)
        positions[np.cumsum(is_segment_start) - 1, entry_ids % BLOCK] = (
            entry_ids % BLOCK
        )
        self._next_place = np.minimum.accumulate(positions[:, ::-1], axis=1)[
            :, ::-1
        ].copy()

    def least_scores(self, min_overlap: float) -> np.ndarray:
        """Return each entry's score lower bound for queries containing `min_overlap` of its words (at least one)."""
        word_weights = self._word_weights
        min_counts = np.maximum(
            np.ceil(min_overlap * word_weights.lengths * (1 - _ROUNDING_TOLERANCE)), 1
        )
        lowest_weights = word_weights.where(
            ragged_arange(0, word_weights.lengths).values
            < min_counts[word_weights.owners()]
        )
        return lowest_weights.sums(np.float64) * (1 - _ROUNDING_TOLERANCE)

    def search(self, queries: Ragged, threshold: float | np.ndarray) -> Hits:
        """Return the query id, entry id and score of every pair that scores at least `threshold`.

        The threshold is either a scalar or one value per entry, and must be positive.
        """
        thresholds = np.full((self._block_count, BLOCK), np.inf)
        thresholds.ravel()[: len(self._word_weights)] = threshold
        min_thresholds = thresholds.min(axis=1)
        pair_keys = np.sort(queries.owners() * self._term_count + queries.values)
        row_ids, term_ids = np.divmod(
            pair_keys[run_start_mask(pair_keys)], self._term_count
        )
        queries = Ragged(
            term_ids, np.searchsorted(row_ids, np.arange(len(queries) + 1))
        )
        query_costs = (
            queries.with_values(np.diff(self._term_offsets)[term_ids]).sums()
            + self._block_count
        )

        hits = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
        for batch in chunk_slices(
            np.concatenate([[0], np.cumsum(query_costs)]), _CURSOR_BATCH_SIZE
        ):
            for search_keys, positions, scores in self._wand(
                *self._live_cursors(queries[batch], min_thresholds), thresholds
            ):
                query_ids, block_ids = np.divmod(search_keys, self._block_count)
                hits.append(
                    (batch.start + query_ids, block_ids * BLOCK + positions, scores)
                )
        return tuple(map(np.concatenate, zip(*hits)))

    def _live_cursors(
        self, queries: Ragged, min_thresholds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Prune blocks whose upper bound is below their minimum threshold. A search key encodes (query, block)."""
        starts = self._term_offsets[queries.values]
        segments = ragged_arange(
            starts, self._term_offsets[queries.values + 1] - starts
        ).merged(queries.offsets)
        search_keys = np.repeat(
            np.arange(len(queries)) * self._block_count, segments.lengths
        )
        search_keys += self._blocks[segments.values]
        upper_bounds = np.bincount(
            search_keys, self._maxima[segments.values], len(queries) * self._block_count
        )
        active = np.flatnonzero(
            (upper_bounds.reshape(-1, self._block_count) >= min_thresholds).ravel()[
                search_keys
            ]
        )
        return search_keys[active], segments.values[active]

    def _wand(
        self, search_keys: np.ndarray, segments: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[Hits]:
        """Yield the search keys, in-block positions and scores of hits, advancing one cursor per segment.

        The pivot is the first position where the cumulative cursor maxima reach the block's minimum threshold.
        No earlier entry can qualify, so cursors skip to the pivot and advance past it once it has been scored.
        """
        unique_keys, key_indices = np.unique(search_keys, return_inverse=True)
        entry_thresholds = thresholds[unique_keys % self._block_count]
        min_thresholds = entry_thresholds.min(axis=1, keepdims=True)
        positions = self._next_place[segments, 0]
        while len(segments):
            max_scores = np.bincount(
                key_indices * BLOCK + positions,
                self._maxima[segments],
                len(unique_keys) * BLOCK,
            )
            pivots = (
                max_scores.reshape(-1, BLOCK).cumsum(axis=1) < min_thresholds
            ).sum(axis=1)
            active = np.flatnonzero(pivots[key_indices] < BLOCK)
            key_indices = key_indices[active]
            segments = segments[active]

            scores = np.bincount(
                key_indices,
                self._weights[segments, pivots[key_indices]],
                len(unique_keys),
            )
            hits = np.flatnonzero(
                scores
                >= entry_thresholds[
                    np.arange(len(unique_keys)), np.minimum(pivots, BLOCK - 1)
                ]
            )
            yield unique_keys[hits], pivots[hits], scores[hits]
            positions = self._next_place[segments, pivots[key_indices] + 1]
            active = np.flatnonzero(positions < BLOCK)
            key_indices = key_indices[active]
            segments = segments[active]
            positions = positions[active]

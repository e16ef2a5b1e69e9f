"""Near-duplicate detection with b-bit MinHash (Li and König, WWW 2010).

1. Each text is reduced to LSH band keys and a packed signature with a few bits per MinHash value. Identical shingle
   sets are deduplicated.
2. Texts that share a band are compared by counting equal signature fields. Those that may meet the threshold form
   candidate clusters.
3. Only the candidates' texts are shuffled, and their matches are verified against the full shingle sets.

Pages built from the same template can produce an oversized bucket or cluster without being duplicates. Counting each
page's unique shingles prunes them in linear time, before pairwise comparison.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.llm.arrays import (
    Ragged,
    run_start_mask,
    ragged_arange,
    factorize,
    mix_hash64,
)
from ratemill.llm.documents import (
    join_checkpointed,
    checkpoint_and_clean_shuffle,
    exclude_keys,
)
from ratemill.llm.linking import PairPredicate, CandidateFilter, find_spanning_edges
from ratemill.llm.tasks import Columns, map_column
from ratemill.llm.words import split_words
from ratemill.operators.components import connected_components

# When sizing blocks, a text counts as one row per this many bytes, rounded up.
_BYTES_PER_ROW = 2048
_ROUNDING_MARGIN = 1e-9


@dataclass(frozen=True)
class MinHash:
    """Matches texts whose sets of `shingle_words`-word shingles have a Jaccard similarity of at least `percent`.

    With the defaults, a pair exactly at the threshold has a false negative probability of 3 in a million from banding
    and 2 in a million from the signature estimate; at 85% both are below 1 in 100 million. `block_rows` limits how
    much a task compares at once and does not affect the result.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    band_rows: int = 5
    bits: int = 2
    block_rows: int = 1000

    def __post_init__(self) -> None:
        if self.bits not in (1, 2, 4, 8) or self.hashes * self.bits % 64:
            raise ValueError(
                "A signature must be whole 64-bit words of fields with 1, 2, 4 or 8 bits."
            )

    @property
    def hashes(self) -> int:
        """The number of hash functions."""
        return self.bands * self.band_rows

    def shingle_sets(self, texts: Ragged) -> Ragged:
        """Return each text's sorted, distinct 64-bit shingle hashes. Texts with too few words pad to one shingle."""
        words = split_words(
            texts.with_values(np.frombuffer(texts.values.tobytes().lower(), np.uint8))
        )
        word_hashes = words.spread(
            np.fromiter(
                map(xxhash.xxh3_64_intdigest, words.distinct.to_bytes()), np.uint64
            )
        )
        padding = np.where(
            word_hashes.lengths > 0,
            np.maximum(self.shingle_words - word_hashes.lengths, 0),
            0,
        )
        values = np.insert(
            word_hashes.values, np.repeat(word_hashes.offsets[1:], padding), 0
        )
        padded = Ragged.from_lengths(values, word_hashes.lengths + padding)

        num_windows = max(len(values) - self.shingle_words + 1, 0)
        factors = mix_hash64(np.arange(1, self.shingle_words + 1)) | np.uint64(1)
        window_hashes = sum(
            values[offset : offset + num_windows] * factor
            for offset, factor in enumerate(factors)
        )
        starts = ragged_arange(
            padded.starts, np.maximum(padded.lengths - self.shingle_words + 1, 0)
        )
        shingles = starts.with_values(mix_hash64(window_hashes[starts.values]))
        for row in shingles:
            row.sort()
        distinct_mask = run_start_mask(shingles.values)
        distinct_mask[shingles.starts[shingles.lengths > 0]] = True
        return shingles.where(distinct_mask)

    def shingle_lists(self, texts: Ragged) -> Columns:
        """Return `shingle_sets` as a list column of signed 64-bit integers."""
        sets = self.shingle_sets(texts)
        return [sets.with_values(sets.values.view(np.int64)).to_lists()]

    def minima(self, sets: Ragged) -> np.ndarray:
        """Return each set's minimum under each hash function, rehashed so that its low bits are independent."""
        values = sets.values.astype(np.uint32) | np.uint32(1)
        nonempty = np.flatnonzero(sets.lengths)
        minima = np.zeros((len(sets), self.hashes), np.uint32)
        hashed = np.empty_like(values)
        for i, factor in enumerate(
            mix_hash64(np.arange(1, self.hashes + 1)).astype(np.uint32) | np.uint32(1)
        ):
            minima[nonempty, i] = np.minimum.reduceat(
                np.multiply(values, factor, out=hashed), sets.starts[nonempty]
            )
        return mix_hash64(minima)

    def pack(self, minima: np.ndarray) -> np.ndarray:
        """Pack the low `bits` bits of each MinHash value into 64-bit words."""
        fields = (minima & np.uint64(2**self.bits - 1)).reshape(
            len(minima), -1, 64 // self.bits
        )
        return np.bitwise_or.reduce(
            fields << np.arange(0, 64, self.bits, dtype=np.uint64), axis=2
        )

    def estimate(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarity for pairs of packed signatures, correcting for random field collisions."""
        diff_bits = left ^ right
        for step in range(self.bits.bit_length() - 1):
            diff_bits |= diff_bits >> np.uint64(2**step)
        low_bit_mask = np.uint64((2**64 - 1) // (2**self.bits - 1))
        mismatch_rate = (
            np.bitwise_count(diff_bits & low_bit_mask).sum(axis=1) / self.hashes
        )
        return 1 - mismatch_rate / (1 - 0.5**self.bits)

    def least_estimate(self) -> float:
        """Return the minimum similarity estimate for a candidate pair: five standard errors below the threshold."""
        p_mismatch = (1 - self.percent / 100) * (1 - 0.5**self.bits)
        return self.percent / 100 - 5 * math.sqrt(
            p_mismatch * (1 - p_mismatch) / self.hashes
        ) / (1 - 0.5**self.bits)

    def sketch(self, texts: Ragged) -> Columns:
        """Return each text's shingle count, shingle set digest, band keys and packed signature."""
        sets = self.shingle_sets(texts)
        minima = self.minima(sets)
        salted_hashes = mix_hash64(minima + np.arange(self.hashes, dtype=np.uint64))
        band_keys = (
            salted_hashes.reshape(len(sets), self.bands, -1).sum(axis=2).view(np.int64)
        )
        digests = pa.array([xxhash.xxh3_128_digest(row) for row in sets], pa.binary())
        signatures = Ragged.from_matrix(self.pack(minima))
        return (
            sets.lengths,
            digests,
            Ragged.from_matrix(band_keys).to_lists(),
            signatures.to_binary(),
        )

    def estimated_test(
        self, signatures: Ragged, _tile_ids: np.ndarray
    ) -> PairPredicate:
        """Build a predicate that checks from their signatures whether two texts may meet the threshold."""
        packed = np.frombuffer(signatures.values.tobytes(), np.uint64).reshape(
            len(signatures), -1
        )
        return (
            lambda pivots, others: self.estimate(packed[pivots], packed[others])
            >= self.least_estimate()
        )

    def exact_test(self, texts: Ragged, tile_ids: np.ndarray) -> PairPredicate:
        """Build an exact Jaccard similarity predicate. It uses the estimate to skip pairs far below the threshold."""
        sets = self.shingle_sets(texts)
        is_candidate = self.estimated_test(
            Ragged.from_matrix(self.pack(self.minima(sets))), tile_ids
        )
        # Give each tile its own shingle ids so that one lookup table can mark the pivot shingles of all tiles.
        sets = sets.with_values(
            factorize(sets.values ^ np.repeat(mix_hash64(tile_ids), sets.lengths))
        )
        sizes = sets.lengths
        in_pivot = np.zeros(len(sets.values), bool)

        def is_similar(pivots: np.ndarray, others: np.ndarray) -> np.ndarray:
            matches = is_candidate(pivots, others)
            pivots, others = pivots[matches], others[matches]
            pivot_shingles = sets.take(pivots[run_start_mask(pivots)]).values
            other_sets = sets.take(others)
            in_pivot[pivot_shingles] = True
            overlap = other_sets.with_values(in_pivot[other_sets.values]).sums()
            in_pivot[pivot_shingles] = False
            matches[matches.nonzero()] = 100 * overlap >= self.percent * (
                sizes[pivots] + sizes[others] - overlap
            )
            return matches

        return is_similar


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Cluster near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept` for each input row.

    Words are split on ASCII whitespace, and A to Z are lowercased. `component_id` is the lowest id in the connected
    component of matches, and only that document is `kept`. A null text, or one without words, has no shingles and no
    matches. Rows that share an id are treated as one document with the matches of all its texts. A row with a null id
    has no matches and a null component, and is kept. Empty input produces empty output.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("node"), "text")
    sketch_schema = "n_shingles long, digest binary, bands array<long>, payload binary"
    sketches = checkpoint_and_clean_shuffle(
        map_column(texts, "text", minhash.sketch, sketch_schema, portion=1 << 19)
    )
    valid_sketches = sketches.where(
        F.col("node").isNotNull() & (F.col("n_shingles") > 0)
    )
    agg_exprs = F.min("node").alias("node"), F.count("*").alias("copies")
    deduplicated = checkpoint_and_clean_shuffle(
        valid_sketches.groupBy("digest", "bands", "payload").agg(*agg_exprs)
    )

    canonical_nodes = deduplicated.where(F.col("copies") > 1).select(
        "digest", F.col("node").alias("root")
    )
    exact_match_edges = (
        valid_sketches.select("digest", "node")
        .join(canonical_nodes, "digest")
        .select("node", "root")
    )
    candidates = _find_candidates(
        deduplicated, minhash, partial(sift_members, texts=texts, minhash=minhash)
    )
    components = connected_components(
        _verify_candidates(texts, candidates, minhash).unionByName(exact_match_edges)
    )
    return sketches.join(components, "node", "left").select(
        F.col("node").alias("doc_id"),
        "n_shingles",
        F.coalesce("root", "node").alias("component_id"),
        F.col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of `docs` that `find_near_duplicate_groups` marks as `kept`, preserving all columns."""
    duplicate_ids = (
        find_near_duplicate_groups(docs, minhash).where(~F.col("kept")).select("doc_id")
    )
    return exclude_keys(docs, F.col("doc_id"), duplicate_ids)


def sift_members(members: DataFrame, texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Prune (`group`, `node`) rows whose `text` cannot match another in their group. No true match is dropped.

    A text's uniqueness score (`oddity`) is the number of its shingles that no other member has, divided by the number
    it shares. Unique shingles only enlarge a union, and shared shingles bound any intersection, so two texts can reach
    similarity `t` only if their scores sum to at most `1 / t - 1`. The lowest score gets the highest `centrality`.
    """
    member_texts = join_checkpointed(
        texts, members.select("node").distinct(), "node", "left_semi"
    )
    scored_members = join_checkpointed(
        members, _compute_uniqueness_scores(member_texts, minhash), "node"
    )
    min_scores = scored_members.groupBy("group").agg(F.min("oddity").alias("least"))
    can_match = (
        F.col("oddity") + F.col("least") <= 100 / minhash.percent - 1 + _ROUNDING_MARGIN
    )
    candidates = join_checkpointed(scored_members, min_scores, "group").where(can_match)
    return candidates.select(*members.columns, (-F.col("oddity")).alias("centrality"))


def _compute_uniqueness_scores(texts: DataFrame, minhash: MinHash) -> DataFrame:
    """Return the minimum uniqueness score (`oddity`) of each node's texts, or null if they have no shared shingles."""
    keyed_texts = texts.withColumn("text_id", F.xxhash64("node", "text"))
    sets = checkpoint_and_clean_shuffle(
        map_column(keyed_texts, "text", minhash.shingle_lists, "shingles array<long>")
    )
    by_shingle = sets.select("text_id", F.explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    id_bounds = by_shingle.agg(
        F.min("text_id").alias("text_id"), F.max("text_id").alias("last_id")
    )
    counts = (
        id_bounds.where(F.col("text_id") == F.col("last_id"))
        .groupBy("text_id")
        .agg(F.count("*").alias("private"))
    )
    sizes = sets.select("node", "text_id", F.size("shingles").alias("size")).join(
        counts, "text_id", "left"
    )
    num_unique = F.coalesce("private", F.lit(0))
    return sizes.groupBy("node").agg(
        F.min(F.try_divide(num_unique, F.col("size") - num_unique)).alias("oddity")
    )


def _find_candidates(
    sketches: DataFrame, minhash: MinHash, candidate_filter: CandidateFilter
) -> DataFrame:
    """Return each `node` with a likely match, its cluster as `group`, and its matching band count as `centrality`."""
    one = F.lit(1)
    banded = sketches.select(
        F.explode("bands").alias("group"),
        "node",
        one.alias("weight"),
        one.alias("centrality"),
    )
    signatures = sketches.select("node", "payload")
    edges = find_spanning_edges(
        banded, signatures, minhash.estimated_test, minhash.block_rows, candidate_filter
    )
    nodes = edges.groupBy("node").agg(F.count("*").alias("centrality"))
    clustered = nodes.join(connected_components(edges), "node", "left")
    return clustered.select(
        "node", F.coalesce("root", "node").alias("group"), "centrality"
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash
) -> DataFrame:
    candidates = checkpoint_and_clean_shuffle(
        join_checkpointed(
            texts.where(F.col("text").rlike(r"\S")), candidates, "node"
        ).distinct()
    )
    members = candidates.withColumn(
        "weight", F.ceil(F.octet_length("text") / _BYTES_PER_ROW)
    )
    payloads = candidates.select("node", F.col("text").alias("payload"))
    candidate_filter = partial(
        sift_members, texts=candidates.select("node", "text"), minhash=minhash
    )
    return find_spanning_edges(
        members, payloads, minhash.exact_test, minhash.block_rows, candidate_filter
    )

"""Detect benchmark contamination in training documents with BM25 retrieval followed by an n-gram overlap check.

Each question and answer is indexed separately, with a score threshold that any leak of it is guaranteed to reach. Each
document is a single query, because copied fragments may be far apart. Retrieval thus saves work without losing recall.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.llm.arrays import (
    Ragged,
    run_start_mask,
    chunk_slices,
    ragged_arange,
    to_struct_list_array,
)
from ratemill.llm.bm25 import Bm25Index, CollectionStats
from ratemill.llm.documents import document_key, exclude_keys
from ratemill.llm.tasks import Columns, map_column, broadcast_model
from ratemill.llm.words import split_terms

_PAIR_BATCH_SIZE = 1 << 20
_WORD_BATCH_SIZE = 1 << 18


@dataclass(frozen=True)
class LeakRules:
    """Thresholds for leak detection.

    A word of an item is matched if it is part of an n-gram of `run_words` words, or of an entire shorter question or
    answer, that also occurs in the document. An item has leaked if `min_overlap` of its question or answer is matched
    and at least `min_words` words match in total; smaller matches are indistinguishable from chance.

    An item is a candidate if a document reaches a normalised BM25 score of `min_score` for its question or answer. The
    threshold is lowered wherever a leak could score less. Each index covers about `index_bytes` of items; larger
    benchmarks are searched in multiple passes, which does not affect the leaks or their scores.
    """

    min_score: float = 0.6
    run_words: int = 4
    min_overlap: float = 0.7
    min_words: int = 8
    index_bytes: int = 8 << 20


def split_question_answer(items: DataFrame) -> DataFrame:
    """Split each item's `text` into `question` and `answer`. The answer is the last sentence, if there are several."""
    question = F.regexp_extract("text", r"(?s)^(.*(?:[.?!]\s|\n))\s*\S", 1)
    answer = F.substr("text", F.length(question) + 1)
    return items.select(
        "item_id",
        F.when(question == "", F.col("text")).otherwise(question).alias("question"),
        F.when(question != "", answer).alias("answer"),
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return one row per document row and benchmark item (`item_id`, `question`, `answer`) that leaked into it.

    The columns are `doc_id`, `item_id`, `score`, `matched_words`, `question_overlap` and `answer_overlap`. The score
    is the document's highest among the parts (question or answer) that reach `min_overlap`.

    Words are alphanumeric sequences; case and punctuation are ignored. A null text, question or answer is treated as
    empty, and an empty part has a null overlap. Items are deduplicated, while duplicate documents each produce their
    own rows. Ids may be null. The result is empty if either input is empty.
    """
    return _find_leaks_by_key(docs, items, rules).select(
        "key.doc_id", F.inline("leaks")
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the rows of `docs` in which `find_leaks` detects no leaks, preserving all columns."""
    return exclude_keys(
        docs, document_key(), _find_leaks_by_key(docs, items, rules).select("key")
    )


def _find_leaks_by_key(
    docs: DataFrame, items: DataFrame, rules: LeakRules
) -> DataFrame:
    """Return the `key` and `leaks` of contaminated rows. Indexes are broadcast, so the texts are never shuffled."""
    part_cols = [
        F.make_valid_utf8(F.coalesce(part, F.lit(""))).alias(part)
        for part in ("question", "answer")
    ]
    items = (
        items.select("item_id", *part_cols)
        .where(F.concat("question", "answer").rlike(r"[\p{L}\p{N}]"))
        .distinct()
    )

    texts = docs.select(document_key(), F.make_valid_utf8("text").alias("text"))
    id_type = items.schema["item_id"].dataType.simpleString()
    leak_schema = f"item_id: {id_type}, score: double, matched_words: long, question_overlap: double, answer_overlap: double"
    leak_dfs = [
        texts.select(
            "key", F.lit(None).cast(f"array<struct<{leak_schema}>>").alias("leaks")
        ).limit(0)
    ]
    leak_dfs += [
        _scan_for_leaks(texts, finder, f"leaks array<struct<{leak_schema}>>")
        for finder in _build_leak_finders(items, rules)
    ]
    return reduce(DataFrame.unionByName, leak_dfs)


def _build_leak_finders(items: DataFrame, rules: LeakRules) -> Iterator["_LeakFinder"]:
    """Yield one finder per pass. Document frequencies cover all items; each pass collects only those of its terms."""
    total_bytes = items.agg(
        F.sum(F.octet_length("question") + F.octet_length("answer"))
    ).first()[0]
    if not total_bytes:
        return
    pass_count = math.ceil(total_bytes / rules.index_bytes)
    items = items.withColumn("pass", F.pmod(F.xxhash64(*items.columns), pass_count))

    parts = items.select("pass", F.explode(F.array("question", "answer")).alias("part"))
    entries = checkpoint_df(
        map_column(parts, "part", _extract_terms, "terms array<binary>").where(
            F.size("terms") > 0
        )
    )
    entry_count, mean_length = entries.agg(F.count("*"), F.avg(F.size("terms"))).first()
    postings = entries.select(
        "pass", F.explode(F.array_distinct("terms")).alias("term")
    )
    term_stats = postings.groupBy("term").agg(
        F.count("*").alias("holders"), F.collect_set("pass").alias("passes")
    )
    term_stats = checkpoint_df(term_stats)
    for pass_id in range(pass_count):
        pass_term_stats = (
            term_stats.where(F.array_contains("passes", pass_id))
            .drop("passes")
            .toArrow()
        )
        if pass_term_stats.num_rows:
            pass_items = items.where(F.col("pass") == pass_id).toArrow()
            yield _LeakFinder(
                pass_items, rules, pass_term_stats, entry_count, mean_length
            )


def _extract_terms(texts: Ragged) -> Columns:
    terms = split_terms(texts)
    offsets = pa.array(terms.numbers.offsets, pa.int32())
    return [
        pa.ListArray.from_arrays(
            offsets, terms.distinct.to_binary().take(terms.numbers.values)
        )
    ]


def _scan_for_leaks(
    texts: DataFrame, finder: "_LeakFinder", result_schema: str
) -> DataFrame:
    finder_broadcast = broadcast_model(texts.sparkSession, finder)
    scanned = map_column(
        texts,
        "text",
        lambda batch: finder_broadcast.value.leaks(batch),
        result_schema,
        portion=1 << 21,
    )
    contaminated = checkpoint_df(scanned.where(F.size("leaks") > 0))
    finder_broadcast.unpersist()
    return contaminated


class _LeakFinder:
    """A BM25 index and n-gram trie over a subset of items, using collection statistics from the full benchmark."""

    def __init__(
        self,
        items: pa.Table,
        rules: LeakRules,
        term_stats: pa.Table,
        entry_count: int,
        mean_length: float,
    ) -> None:
        self._rules = rules
        self._item_ids = items["item_id"].combine_chunks()
        texts = [
            item[part].encode()
            for item in items.to_pylist()
            for part in ("question", "answer")
        ]
        terms = split_terms(Ragged.from_bytes(texts))
        self._numbers = {
            term: term_id for term_id, term in enumerate(terms.distinct.to_bytes())
        }
        doc_freqs = dict(
            zip(term_stats["term"].to_pylist(), term_stats["holders"].to_pylist())
        )
        collection_stats = CollectionStats(
            entry_count,
            mean_length,
            np.array([doc_freqs[term] for term in self._numbers]),
        )

        # Part 2i is the question of item i, and part 2i + 1 is its answer.
        parts = terms.numbers
        self._part_sizes = parts.lengths.reshape(-1, 2)
        self._part_of_entry = np.flatnonzero(parts.lengths)
        self._index = Bm25Index(
            parts.take(self._part_of_entry), len(self._numbers), collection_stats
        )
        self._thresholds = np.minimum(
            self._index.least_scores(rules.min_overlap), rules.min_score
        )
        self._wording = _NgramTrie(parts, len(self._numbers), rules.run_words)

    def leaks(self, texts: Ragged) -> Columns:
        """Return the list of leaked items for each text."""
        terms = split_terms(texts)
        term_ids = terms.spread(
            np.array(
                [self._numbers.get(term, -1) for term in terms.distinct.to_bytes()],
                np.int32,
            )
        )
        max_pair_offsets = np.arange(len(term_ids) + 1) * len(self._part_of_entry)
        return [
            pa.concat_arrays(
                [
                    self._verdicts(term_ids[batch])
                    for batch in chunk_slices(max_pair_offsets, _PAIR_BATCH_SIZE)
                ]
            )
        ]

    def _verdicts(self, term_ids: Ragged) -> pa.Array:
        """Retrieve candidates by question or answer, check the overlap of both, and return each text's leaked items."""
        text_idx, entry_idx, hit_scores = self._index.search(
            term_ids.where(term_ids.values >= 0), self._thresholds
        )
        item_idx, part_idx = np.divmod(self._part_of_entry[entry_idx], 2)
        pair_keys, pair_idx = np.unique(
            text_idx * len(self._item_ids) + item_idx, return_inverse=True
        )
        scores = np.zeros((len(pair_keys), 2))
        scores[pair_idx, part_idx] = hit_scores

        text_idx, item_idx = np.divmod(pair_keys, len(self._item_ids))
        match_counts = self._wording.matched(
            term_ids, text_idx.repeat(2), (2 * item_idx[:, None] + [0, 1]).ravel()
        ).reshape(-1, 2)
        part_sizes = self._part_sizes[item_idx]
        overlaps = match_counts / np.maximum(part_sizes, 1)
        meets_overlap = overlaps >= self._rules.min_overlap
        is_leak = meets_overlap.any(axis=1) & (
            match_counts.sum(axis=1) >= self._rules.min_words
        )
        return to_struct_list_array(
            np.searchsorted(text_idx[is_leak], np.arange(len(term_ids) + 1)),
            item_id=self._item_ids.take(item_idx[is_leak]),
            score=np.minimum((scores * meets_overlap)[is_leak].max(axis=1), 1),
            matched_words=match_counts[is_leak].sum(axis=1),
            question_overlap=pa.array(
                overlaps[is_leak, 0], mask=part_sizes[is_leak, 0] == 0
            ),
            answer_overlap=pa.array(
                overlaps[is_leak, 1], mask=part_sizes[is_leak, 1] == 0
            ),
        )


class _NgramTrie:
    """A trie of the word n-grams in the given parts, with one sorted level per n-gram position."""

    def __init__(self, parts: Ragged, term_count: int, run_words: int) -> None:
        # Reserve an extra id so that an unknown word (-1) cannot collide with the last term under another prefix.
        self._base = term_count + 1
        self._starts = parts.starts
        self._sizes = parts.lengths
        # Track the length of the n-gram starting at each word (0 if it would overrun its part) and its terminal node.
        lengths = np.minimum(parts.lengths, run_words)[parts.owners()]
        self._run_lengths = lengths * (
            np.arange(len(lengths)) + lengths <= parts.offsets[1:][parts.owners()]
        )
        self._run_nodes = np.zeros(len(lengths), np.int64)

        self._levels, self._node_count = [], 0
        starts = np.flatnonzero(self._run_lengths)
        prefixes = np.zeros(len(starts), np.int64)
        while len(starts):
            next_terms = parts.values[starts + len(self._levels)]
            level, prefixes = np.unique(
                prefixes * self._base + next_terms, return_inverse=True
            )
            self._run_nodes[starts] = self._node_count + prefixes
            self._levels.append((self._node_count, level))
            self._node_count += len(level)
            active = self._run_lengths[starts] > len(self._levels)
            starts = starts[active]
            prefixes = prefixes[active]

    def matched(
        self, term_ids: Ragged, text_idx: np.ndarray, part_idx: np.ndarray
    ) -> np.ndarray:
        """For each (text, part) pair, count the words of the part that are covered by a shared n-gram."""
        visited_keys = self._nodes_held(term_ids)
        counts = np.zeros(len(part_idx), np.int64)
        for batch in chunk_slices(
            np.append(0, np.cumsum(self._sizes[part_idx])), _WORD_BATCH_SIZE
        ):
            positions = ragged_arange(
                self._starts[part_idx[batch]], self._sizes[part_idx[batch]]
            )
            lookup_keys = (
                text_idx[batch][positions.owners()] * self._node_count
                + self._run_nodes[positions.values]
            )
            starts = np.arange(len(lookup_keys))
            ends = starts + self._run_lengths[positions.values] * (
                _find_sorted_indices(visited_keys, lookup_keys) >= 0
            )
            counts[batch] = positions.with_values(
                np.maximum.accumulate(ends) > starts
            ).sums()
        return counts

    def _nodes_held(self, term_ids: Ragged) -> np.ndarray:
        """Traverse the trie from every word and return the distinct (row, node) pairs as sorted integer keys."""
        # Append an unknown-word sentinel to each row to stop traversal at the row boundary.
        values = np.insert(term_ids.values, term_ids.offsets[1:], -1)
        row_ids = np.repeat(np.arange(len(term_ids)), term_ids.lengths + 1)
        starts = np.flatnonzero(values >= 0)
        prefixes = np.zeros(len(starts), np.int64)
        keys_by_level = []
        for depth, (node_offset, level) in enumerate(self._levels):
            prefixes = _find_sorted_indices(
                level, prefixes * self._base + values[starts + depth]
            )
            starts = starts[prefixes >= 0]
            prefixes = prefixes[prefixes >= 0]
            keys_by_level.append(
                row_ids[starts] * self._node_count + node_offset + prefixes
            )
        visited_keys = np.sort(np.concatenate(keys_by_level))
        return visited_keys[run_start_mask(visited_keys)]


def _find_sorted_indices(sorted_array: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return the index of each value in `sorted_array`, or -1 if it is absent."""
    if not len(sorted_array):
        return np.full(len(values), -1)
    indices = np.searchsorted(sorted_array, values)
    return np.where(sorted_array.take(indices, mode="clip") == values, indices, -1)

"""Tests for MinHash near-duplicate grouping, validated against an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from ratemill.frames import create_small_df
from ratemill.llm import linking
from ratemill.llm.minhash import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
    sift_members,
)
from tests.llm.corpus import (
    to_ragged_bytes,
    count_values,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)


def reference_groups(rows, shingle_size):
    shingle_sets = []
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            (
                doc_id,
                {
                    tuple(words[i : i + shingle_size])
                    for i in range(max(len(words) - shingle_size + 1, bool(words)))
                },
            )
        )
    components = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (left, left_shingles), (right, right_shingles) in combinations(
        [row for row in shingle_sets if row[0] is not None and row[1]], 2
    ):
        overlap = len(left_shingles & right_shingles)
        if (
            100 * overlap >= 80 * (len(left_shingles) + len(right_shingles) - overlap)
            and components[left] != components[right]
        ):
            min_id, max_id = sorted((components[left], components[right]))
            components = {
                doc_id: min_id if component_id == max_id else component_id
                for doc_id, component_id in components.items()
            }
    return Counter(
        (doc_id, len(shingles), components[doc_id], components[doc_id] == doc_id)
        for doc_id, shingles in shingle_sets
    )


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.random()}"
    return " ".join(words)


def collect_groups(spark, rows, minhash):
    groups_df = find_near_duplicate_groups(make_documents_df(spark, rows), minhash)
    return count_values(groups_df, "doc_id", "n_shingles", "component_id", "kept")


def test_groups_match_reference_for_thresholds_transitive_links_and_edge_cases(spark):
    words = generate_text(1, 103).split()
    chain_words = generate_text(2, 400).split()
    texts = [
        " ".join(words),
        " ".join(words[:83]),
        " ".join(words[21:]),
        "A b",
        "a\tB ",
        "a b c",
        "É",
        "é",
        " ",
        "",
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 8)]
    texts += [
        generate_text(3, 40_000),
        apply_random_edits(generate_text(3, 40_000), 500, 0),
        "la " * 50,
        "la " * 9,
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    expected = reference_groups(rows, 4)
    assert expected[1, 80, 0, False] and expected[2, 79, 2, True]
    assert collect_groups(spark, rows, MinHash(shingle_words=4)) == expected


@pytest.mark.parametrize("block_rows", [1000, 12])
def test_large_group_near_threshold_matches_reference(spark, block_rows):
    original = generate_text(1, 200)
    texts = [apply_random_edits(original, 1 + n % 7, n) for n in range(130)]
    texts += [
        apply_random_edits(text, 2, 1000 + n) for n, text in enumerate(texts[:60])
    ] + [texts[5]] * 100
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert collect_groups(
        spark, rows, MinHash(block_rows=block_rows)
    ) == reference_groups(rows, 5)


def test_finds_duplicates_among_templated_pages_with_linear_work(spark, monkeypatch):
    texts = [
        f"{generate_text(0, 200)} {generate_text(1 + n, 40 + n % 60)}"
        for n in range(600)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                *(apply_random_edits(text, 1, n) for n, text in enumerate(texts[:5])),
            ]
        )
    )
    minhash = MinHash(block_rows=12)
    original_compare = linking._compare
    row_counts = []

    def compare_spy(candidates_df, *args):
        row_counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(linking, "_compare", compare_spy)
    assert collect_groups(spark, rows, minhash) == reference_groups(rows, 5)
    assert sum(row_counts) < 2 * minhash.bands * len(rows)


def test_candidate_filter_keeps_pair_at_threshold_and_handles_duplicate_ids(spark):
    def make_page(prefix, num_unique_words):
        return " ".join(
            [
                *(f"common{n}" for n in range(80)),
                *(f"{prefix}{n}" for n in range(num_unique_words)),
            ]
        )

    rows = [
        (1, make_page("a", 7)),
        (2, make_page("b", 13)),
        (3, make_page("c", 14)),
        (4, "alone"),
        (4, make_page("d", 9)),
        (5, "apart"),
    ]
    texts_df = create_small_df(
        spark, [*rows, rows[2], (5, None)], "node long, text string"
    )
    members_df = create_small_df(
        spark, [(0, node) for node in range(1, 6)], "group long, node long"
    )
    candidates_df = sift_members(
        members_df, texts_df, MinHash(shingle_words=1)
    ).orderBy("centrality", ascending=False)
    assert [row.node for row in candidates_df.collect()] == [1, 4, 2]


@pytest.mark.parametrize("bits", [1, 2, 4, 8])
def test_corrected_jaccard_estimate_is_unbiased(bits):
    minhash = MinHash(shingle_words=1, bands=32, band_rows=4, bits=bits)
    word_lists = [[f"{n}-{word}" for word in range(200)] for n in range(300)]
    left, right = (
        minhash.pack(
            minhash.minima(
                minhash.shingle_sets(
                    to_ragged_bytes(" ".join(words[word_slice]) for words in word_lists)
                )
            )
        )
        for word_slice in (slice(150), slice(50, None))
    )
    assert minhash.estimate(left, right).mean() == pytest.approx(0.5, abs=0.015)
    assert minhash.estimate(left, np.roll(right, 1, axis=0)).mean() == pytest.approx(
        0, abs=0.015
    )


def test_keeps_one_document_per_group(spark):
    docs = make_documents_df(
        spark,
        [
            (2, generate_text(1, 200)),
            (1, apply_random_edits(generate_text(1, 200), 1, 0)),
            (3, generate_text(2, 50)),
            (4, None),
        ],
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and sorted(
        row.doc_id for row in deduped_df.collect()
    ) == [1, 3, 4]

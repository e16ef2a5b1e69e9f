"""Tests for BM25 retrieval and benchmark decontamination, using synthetic questions and answers."""

import math
from collections import Counter

import numpy as np
import pytest

from ratemill.frames import create_small_df
from ratemill.llm.arrays import Ragged
from ratemill.llm.bm25 import Bm25Index
from ratemill.llm.decontamination import (
    LeakRules,
    drop_contaminated,
    find_leaks,
    split_question_answer,
)
from tests.llm.corpus import (
    count_values,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
)

ITEM_SCHEMA = "item_id long, question string, answer string"


def brute_force_bm25_scores(entries, queries):
    doc_freq = Counter(term for entry in entries for term in set(entry))
    mean_length = sum(map(len, entries)) / len(entries)
    for entry_id, entry in enumerate(entries):
        weights = {
            term: math.log(
                1 + (len(entries) - doc_freq[term] + 0.5) / (doc_freq[term] + 0.5)
            )
            * (count * 2.2 / (count + 1.2 * (0.25 + 0.75 * len(entry) / mean_length)))
            for term, count in Counter(entry).items()
        }
        for query_id, terms in enumerate(queries):
            yield (query_id, entry_id), sum(
                weights.get(term, 0) for term in set(terms)
            ) / sum(weights.values())


@pytest.mark.parametrize("threshold", [0.051, 0.31, 0.61, 0.99])
def test_wand_search_matches_brute_force(threshold):
    rng = np.random.default_rng(1)
    entries = [(rng.zipf(1.3, rng.integers(1, 40)) % 300).tolist() for _ in range(101)]
    queries = [
        (rng.zipf(1.3, rng.integers(0, 120)) % 300).tolist() for _ in range(150)
    ] + entries[:9]

    def to_ragged(rows):
        return Ragged.from_lengths(
            np.array([term for row in rows for term in row]), list(map(len, rows))
        )

    query_ids, entry_ids, scores = Bm25Index(to_ragged(entries), 300).search(
        to_ragged(queries), threshold
    )
    expected = {
        pair: score
        for pair, score in brute_force_bm25_scores(entries, queries)
        if score >= threshold
    }
    assert len(query_ids) == len(expected) > 0
    assert dict(
        zip(zip(query_ids.tolist(), entry_ids.tolist()), scores)
    ) == pytest.approx(expected)


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(index_bytes=2500)], ids=["one index", "several"]
)
def test_detects_leaks_without_false_positives(spark, rules):
    items = [(n, generate_text(n, 25), generate_text(100 + n, 2)) for n in range(20)]
    items += [items[0], (20, generate_text(20, 300), generate_text(120, 40))]
    items += [(21, None, None), (22, "Yes", "no"), (None, generate_text(23, 20), "")]

    def pad_text(text):
        return f"{generate_text(500, 90)} {text} {generate_text(501, 200)}"

    edited = items[3][1].split()
    edited[12] = "changed"
    texts = [
        pad_text(f"{items[0][1]}\nAnswer: {items[0][2]}"),
        pad_text(f"“{items[1][1].upper().replace(' ', ', ')}”"),
        pad_text(" ".join(reversed(items[2][1].split()))),
        pad_text(" ".join(edited)),
        pad_text(items[4][2] + " yes no"),
        pad_text(generate_text(20, 300)),
        f"{generate_text(502, 60_000)} {generate_text(120, 40)}",
        generate_text(23, 20),
    ]
    docs = make_documents_df(spark, with_edge_case_rows(list(enumerate(texts))))
    items = create_small_df(spark, items, ITEM_SCHEMA)
    assert count_values(
        find_leaks(docs, items, rules),
        "doc_id",
        "item_id",
        "question_overlap",
        "answer_overlap",
    ) == {
        (0, 0, 1.0, 1.0): 1,
        (1, 1, 1.0, 0.0): 1,
        (3, 3, 0.96, 0.0): 1,
        (5, 20, 1.0, 0.0): 1,
        (6, 20, 0.0, 1.0): 1,
        (7, None, 1.0, None): 2,
    }
    clean_df = drop_contaminated(docs, items, rules)
    assert clean_df.columns == docs.columns and clean_df.count() == docs.count() - 7


def test_detects_item_at_any_passage_offset(spark):
    item = generate_text(1, 64)
    docs = make_documents_df(
        spark,
        [
            (n, f"{generate_text(2, n)} {item} {generate_text(3, n % 70)}")
            for n in range(200)
        ],
    )
    leaks_df = find_leaks(docs, create_small_df(spark, [(1, item, None)], ITEM_SCHEMA))
    assert count_values(leaks_df, "doc_id", "matched_words") == {
        (n, 64): 1 for n in range(200)
    }


def brute_force_leaks(texts, items, rules):
    def count_matched_words(words, text):
        ngram_size = min(len(words), rules.run_words)
        starts = [
            n
            for n in range(len(words) - ngram_size + 1)
            if f" {' '.join(words[n : n + ngram_size])} " in f" {text} "
        ]
        return len({start + offset for start in starts for offset in range(ngram_size)})

    for doc_id, text in enumerate(texts):
        for item_id, *parts in items:
            parts = [(part or "").split() for part in parts]
            counts = [count_matched_words(words, text) for words in parts]
            overlaps = [
                count / len(words) if words else None
                for count, words in zip(counts, parts)
            ]
            if (
                max(overlap or 0 for overlap in overlaps) >= rules.min_overlap
                and sum(counts) >= rules.min_words
            ):
                yield doc_id, item_id, sum(counts), *overlaps


def collect_leaks(spark, texts, items, rules):
    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        create_small_df(spark, items, ITEM_SCHEMA),
        rules,
    )
    return count_values(
        leaks_df,
        "doc_id",
        "item_id",
        "matched_words",
        "question_overlap",
        "answer_overlap",
    )


def test_detects_short_question_or_answer_in_isolation(spark):
    items = [(n, generate_text(n, n), generate_text(100 + n, 40)) for n in range(7, 16)]
    items += [
        (20 + n, generate_text(200 + n, 40), generate_text(300 + n, n))
        for n in range(7, 16)
    ]
    texts = [
        f"{generate_text(500, 90)} {min(parts, key=len)} {generate_text(501, 90)}"
        for _, *parts in items
    ]
    expected = Counter(brute_force_leaks(texts, items, LeakRules()))
    assert (
        len(expected) == 16
        and collect_leaks(spark, texts, items, LeakRules()) == expected
    )
    clean_df = drop_contaminated(
        make_documents_df(spark, enumerate(texts)),
        create_small_df(spark, items, ITEM_SCHEMA),
    )
    assert count_values(clean_df, "doc_id") == {(0,): 1, (9,): 1}


def test_detects_partial_copy_missing_rare_terms(spark):
    common_text = generate_text(1, 14)
    items = [(0, f"{common_text} {generate_text(2, 6)}", None)]
    items += [(n, " ".join(reversed(common_text.split())), None) for n in range(1, 30)]
    assert collect_leaks(spark, [common_text], items, LeakRules()) == {
        (0, 0, 14, 0.7, None): 1
    }


@pytest.mark.parametrize(
    "rules",
    [
        LeakRules(),
        LeakRules(run_words=3, min_overlap=0.5, min_words=5, index_bytes=5000),
    ],
    ids=["usual", "lax"],
)
def test_truncated_edited_and_fragmented_leaks_match_brute_force(spark, rules):
    rng = np.random.default_rng(2)
    vocabulary = np.array(generate_text(1, 400).split())

    def sample_text(num_words):
        return " ".join(vocabulary[rng.zipf(1.2, num_words) % len(vocabulary)])

    def perturb_text(part):
        words = part.split()[
            int(rng.choice([0, 0, 0.2, 0.3, 0.5, 1]) * len(part.split())) :
        ]
        if words:
            words[
                rng.integers(len(words))
            ] += f" {sample_text(rng.choice([0, 1, 200]))}"
        return " ".join(words)

    sizes = [0, 1, 3, 5, 7, *range(8, 16), 30, 65, 150]
    items = [
        (n, sample_text(rng.choice(sizes)), sample_text(rng.choice(sizes)))
        for n in range(50)
    ]
    texts = [
        f" {sample_text(rng.choice([0, 150]))} ".join(map(perturb_text, parts))
        for _, *parts in items * 4
    ]
    texts = [" ".join(text.split()) for text in texts]
    expected = Counter(brute_force_leaks(texts, items, rules))
    assert len(expected) > 80 and collect_leaks(spark, texts, items, rules) == expected


@pytest.mark.parametrize(
    "rules", [LeakRules(), LeakRules(index_bytes=1000)], ids=["one index", "several"]
)
def test_bm25_scores_use_global_benchmark_statistics(spark, rules):
    items = [
        (
            n,
            f"{generate_text(99, 1 + n % 5)} {generate_text(n, 15 + n)}",
            generate_text(98, n % 3),
        )
        for n in range(20)
    ]
    texts = [" ".join(question.split()[2:-2]) for _, question, _ in items]
    entries = [question.split() for _, question, _ in items] + [
        answer.split() for *_, answer in items if answer
    ]
    scores = dict(brute_force_bm25_scores(entries, [text.split() for text in texts]))

    leaks_df = find_leaks(
        make_documents_df(spark, enumerate(texts)),
        create_small_df(spark, [*items, items[0]], ITEM_SCHEMA),
        rules,
    )
    expected = {(n, n): scores[n, n] for n in range(20)}
    assert {
        (row.doc_id, row.item_id): row.score for row in leaks_df.collect()
    } == pytest.approx(expected, rel=1e-12)


def test_empty_benchmark_keeps_all_documents(spark):
    docs = make_documents_df(spark, [(1, generate_text(1, 30))])
    assert drop_contaminated(docs, create_small_df(spark, [], ITEM_SCHEMA)).count() == 1


def test_split_uses_last_sentence_as_answer(spark):
    texts = ["One. Why? Because.", "Just one. ", None]
    split_df = split_question_answer(
        create_small_df(spark, enumerate(texts), "item_id long, text string")
    )
    assert sorted(map(tuple, split_df.collect())) == [
        (0, "One. Why? ", "Because."),
        (1, texts[1], None),
        (2, None, None),
    ]

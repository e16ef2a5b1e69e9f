"""Tests for difference-cover suffix array construction and exact substring deduplication."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratemill.llm.suffix_array import build_suffix_array
from ratemill.llm.suffix_dedup import remove_duplicate_substrings
from tests.llm.corpus import (
    make_documents_df,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def reference_span_removal(rows, length):
    texts = [(row[1] or "").encode() for row in rows]
    ngram_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if ngram_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield row[0], spans, bytes(
            byte for byte, is_duplicate in zip(text, duplicate_mask) if not is_duplicate
        )


def run_span_removal(spark, rows, length, **options):
    results = remove_duplicate_substrings(
        make_documents_df(spark, rows), length, **options
    ).collect()
    return Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in results
    )


def reference_passages(rows, length):
    texts = [tuple(split_words(row[1])) for row in rows]
    ngram_counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    for row, text in zip(rows, texts):
        duplicate_mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if ngram_counts[text[i : i + length]] > 1:
                duplicate_mask[i : i + length] = b"x" * length
        yield row[0], tuple(
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        )


def passages(results):
    return Counter((row.doc_id, tuple(map(tuple, row.passages))) for row in results)


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.integers(1, 3), max_size=70)
    | st.lists(st.integers(1, 2_000_000), max_size=20)
)
def test_suffix_array_matches_naive_sort(symbols):
    expected = sorted(range(len(symbols)), key=lambda start: symbols[start:])
    assert build_suffix_array(np.array(symbols, np.int64)).tolist() == expected


def test_removes_duplicate_substrings_at_exact_byte_offsets(spark):
    long_text = generate_text(1, 300)
    threshold_text = generate_text(2, 200)[:400]
    short_text = generate_text(3, 200)[:399]
    texts = [
        f"{generate_text(4, 50)}A{long_text}é{generate_text(5, 80)}",
        f"B{long_text}è",
        f"C{long_text[100:900]}D{long_text[901:]}",
        f"E{threshold_text}F",
        threshold_text,
        f"G{short_text}H",
        f"I{short_text}J",
        f"{generate_text(6, 90)}K{generate_text(6, 90)}",
        "y" * 400,
        "z" * 401,
        "abcdefg" * 59,
        generate_text(7, 30_000) + long_text[:450],
        generate_text(8, 100),
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    assert run_span_removal(spark, rows, 400) == Counter(
        reference_span_removal(rows, 400)
    )


def test_excerpt_near_end_of_duplicate_does_not_truncate_span(spark):
    texts = [
        text
        for seed in range(8)
        for text in (
            generate_text(seed, 150),
            generate_text(seed, 150),
            generate_text(seed, 150)[-405:-3],
        )
    ]
    assert all(
        kept_bytes == b""
        for _, _, kept_bytes in run_span_removal(spark, list(enumerate(texts)), 400)
    )


def test_matches_do_not_cross_document_boundaries(spark):
    full_text = generate_text(1, 200)[:600]
    rows = [(1, full_text[:300]), (2, full_text[300:]), (3, full_text)]
    assert all(not spans for _, spans, _ in run_span_removal(spark, rows, 400))


@pytest.mark.parametrize(
    ("length", "max_bucket_bytes"), [(1, 10**6), (13, 10**6), (30, 200)]
)
def test_spans_match_reference_for_two_letter_alphabet(spark, length, max_bucket_bytes):
    rng = random.Random(length)
    rows = [
        (n, "".join(rng.choices("ab", (1, 5), k=rng.randint(0, 120))))
        for n in range(150)
    ]
    assert run_span_removal(
        spark, rows, length, max_bucket_bytes=max_bucket_bytes
    ) == Counter(reference_span_removal(rows, length))


def test_removes_frequent_passage_with_small_bucket_limit(spark):
    passage = generate_text(0, 110)
    rows = [
        (
            n,
            f"{generate_text(n, 20)} {passage if n % 3 == 0 else ''} {generate_text(1000 + n, 20)}",
        )
        for n in range(1, 400)
    ]
    assert run_span_removal(spark, rows, 400, max_bucket_bytes=5000) == Counter(
        reference_span_removal(rows, 400)
    )


@pytest.mark.parametrize("length", [1, 20])
def test_detects_self_overlapping_byte_runs_without_bucket_sorting(spark, length):
    rows = [
        (1, "a" * (length + 1) + "b"),
        (2, "c" * length),
        (3, "d" * (length + 2)),
        (4, "d" * length),
    ]
    assert run_span_removal(spark, rows, length, max_bucket_bytes=0) == Counter(
        reference_span_removal(rows, length)
    )


def test_reports_passages_at_exact_word_offsets_without_affecting_removal(spark):
    long_text = generate_text(1, 300)
    threshold_text = generate_text(2, 50)
    short_text = generate_text(3, 49)
    texts = [
        f"{generate_text(4, 30)} {long_text} é {threshold_text}",
        f"{long_text} è",
        "A " + threshold_text.replace(" ", " \n\t"),
        f"B {short_text} C",
        f"D {short_text} E",
        f"{generate_text(5, 55)} F {generate_text(5, 55)}",
        "y " * 50,
        "z " * 51,
        generate_text(6, 60),
        " ".join(split_words(generate_text(6, 60))[:30]),
        " ".join(split_words(generate_text(6, 60))[30:]),
        f"{generate_text(7, 40_000)} {threshold_text}",
        generate_text(8, 100),
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    results = remove_duplicate_substrings(
        make_documents_df(spark, rows), 400, passage_words=50
    ).collect()
    assert passages(results) == Counter(reference_passages(rows, 50))
    removals = Counter(
        (row.doc_id, tuple(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in results
    )
    assert removals == Counter(reference_span_removal(rows, 400))


@pytest.mark.parametrize(("length", "max_bucket_bytes"), [(1, 10**6), (30, 1000)])
def test_passages_match_reference_for_two_word_vocabulary(
    spark, length, max_bucket_bytes
):
    rng = random.Random(length)
    rows = [
        (n, " ".join(rng.choices("ab", (1, 5), k=rng.randint(0, 120))))
        for n in range(150)
    ]
    result_df = remove_duplicate_substrings(
        make_documents_df(spark, rows),
        max_bucket_bytes=max_bucket_bytes,
        passage_words=length,
    )
    assert passages(result_df.collect()) == Counter(reference_passages(rows, length))

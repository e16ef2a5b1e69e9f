"""Tests for document-level quality rules and host-level filtering."""

import re
from collections import Counter

import numpy as np
import pytest

from ratemill.frames import create_small_df
from ratemill.llm.documents import extract_domain
from ratemill.llm.quality import (
    SIGNALS,
    drop_low_quality,
    fit_beta_prior,
    evaluate_document_quality,
)
from tests.llm.corpus import (
    count_values,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
    split_words,
)


def reference_signals(text):
    words = split_words(text)
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    num_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_signals_match_reference(spark):
    text_at_threshold = f"a b c d e {generate_text(1, 40)} a b c d e"
    texts = [
        text_at_threshold,
        f"a b c d e {generate_text(1, 39)} a b c d e",
        "a " * 6,
        "x\nx\n \n \nx \nx\r\nx",
        generate_text(2, 150_000),
    ]
    rows = with_edge_case_rows(list(enumerate(texts)))
    actual = count_values(
        evaluate_document_quality(make_documents_df(spark, rows)),
        "doc_id",
        *SIGNALS,
        "base_failed",
    )
    assert actual == Counter(
        (doc_id, *reference_signals(text)) for doc_id, text, _ in rows
    )
    assert not reference_signals(texts[0])[-1] and reference_signals(texts[1])[-1]


def test_rejects_low_quality_host_only_with_sufficient_samples(spark):
    host_stats = {f"good{n}.org": (40, 2 + n % 4) for n in range(12)} | {
        "spam.org": (60, 50),
        "tiny.org": (3, 2),
    }
    pages = [
        (host, page < num_failures)
        for host, (num_pages, num_failures) in host_stats.items()
        for page in range(num_pages)
    ]
    rows = [
        (n, "junk" if failed else generate_text(n, 30), f"https://www.{host}/{n}")
        for n, (host, failed) in enumerate(pages)
    ]
    docs = make_documents_df(
        spark,
        [
            *rows,
            (-1, generate_text(9999, 30), None),
            (-2, generate_text(9998, 30).replace(" ", "## "), None),
        ],
    )

    results = evaluate_document_quality(docs).collect()
    assert {row.host for row in results if row.host_rejected} == {"spam.org"}
    expected = {
        n for n, (host, failed) in enumerate(pages) if not failed and host != "spam.org"
    } | {-1}
    assert {row.doc_id for row in results if row.kept} == expected
    filtered_df = drop_low_quality(docs)
    assert (
        filtered_df.columns == docs.columns
        and {row.doc_id for row in filtered_df.collect()} == expected
    )


def test_fit_beta_prior_recovers_true_parameters(spark):
    rng = np.random.default_rng(0)
    doc_counts = rng.integers(5, 200, 4000)
    hosts = zip(
        doc_counts.tolist(), rng.binomial(doc_counts, rng.beta(2, 8, 4000)).tolist()
    )
    assert fit_beta_prior(
        create_small_df(spark, hosts, "documents long, failures long")
    ) == pytest.approx((2, 8), rel=0.1)


@pytest.mark.parametrize(
    "hosts", [[], [(1, 0), (1, 1)], [(5, 0), (9, 0)], [(5, 5)], [(50, 0), (50, 50)]]
)
def test_fit_beta_prior_handles_degenerate_input(spark, hosts):
    alpha, beta = fit_beta_prior(
        create_small_df(spark, hosts, "documents long, failures long")
    )
    assert min(alpha, beta) >= 0 and 2 <= alpha + beta <= 1000


def test_extracts_normalized_domain(spark):
    expected = {
        "HTTPS://me@WWW.Example.org:80/a@b?c": "example.org",
        "src1": "src1",
        " ": None,
        None: None,
    }
    sources_df = create_small_df(
        spark, [(source,) for source in expected], "source string"
    )
    assert (
        dict(sources_df.select("source", extract_domain("source")).collect())
        == expected
    )

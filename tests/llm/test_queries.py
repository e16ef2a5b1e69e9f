"""Tests for the built-in corpus queries and the pipeline, using sample and empty tables."""

import hashlib
import os
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from ratemill.frames import create_small_df
from ratemill.llm import queries, queries_sql
from ratemill.llm.unigram import decode_pieces
from tests.helpers import assert_same_rows, run_sql
from tests.llm.corpus import count_values, generate_text
from tests.llm.test_minhash import apply_random_edits, reference_groups
from tests.llm.test_suffix_dedup import reference_span_removal


def read_rows(data_dir, table, *columns):
    return list(
        zip(
            *pq.read_table(f"{data_dir}/{table}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.host_quality, queries_sql.HOST_QUALITY_VERDICTS),
        (queries.line_dedup, queries_sql.TEXTS_WITHOUT_BOILERPLATE),
        (queries.byte_shards, queries_sql.BYTE_BALANCED_SHARDS),
    ],
    ids=["host_quality", "line_dedup", "byte_shards"],
)
def test_queries_match_reference_sql(spark, sample_dir, query, sql):
    expected = run_sql(sample_dir, sql)
    assert_same_rows(query(spark, sample_dir).select(expected.column_names), expected)


def test_suffix_dedup_matches_reference_on_sample(spark, small_dir):
    expected = Counter(
        (
            doc_id,
            sum(end - start for start, end in spans),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, spans, kept_bytes in reference_span_removal(
            read_rows(small_dir, "documents", "doc_id", "text"), 400
        )
    )
    assert (
        count_values(
            queries.suffix_dedup(spark, small_dir),
            "doc_id",
            "n_removed",
            "n_spans",
            "kept_sha256",
        )
        == expected
    )


def test_suffix_dedup_counts_shared_passage_below_removal_threshold(spark, tmp_path):
    passage = generate_text(0, 52)
    rows = [
        (1, f"{generate_text(1, 40)} {passage}"),
        (2, f"{passage} {generate_text(2, 70)}"),
        (3, generate_text(3, 120)),
        (4, None),
    ]
    create_small_df(spark, rows, "doc_id long, text string").write.parquet(
        str(tmp_path / "documents.parquet")
    )
    actual = count_values(
        queries.suffix_dedup(spark, str(tmp_path)),
        "doc_id",
        "n_removed",
        "n_passage_words",
    )
    assert actual == Counter([(1, 0, 52), (2, 0, 52), (3, 0, 0), (4, 0, 0)])


def test_near_duplicates_match_reference_on_sample(spark, small_dir):
    groups_df = queries.near_duplicates(spark, small_dir)
    assert count_values(groups_df, *groups_df.columns) == reference_groups(
        read_rows(small_dir, "documents", "doc_id", "text"), 4
    )


def test_benchmark_leaks_match_substring_search_on_sample(spark, sample_dir):
    items = [
        (item_id, text.casefold())
        for item_id, text in read_rows(sample_dir, "benchmark", "item_id", "text")
    ]
    docs = [
        (doc_id, text.casefold())
        for doc_id, text in read_rows(sample_dir, "documents", "doc_id", "text")
    ]
    expected = Counter(
        (doc_id, item_id)
        for doc_id, text in docs
        for item_id, item in items
        if item in text
    )
    assert (
        expected
        and count_values(
            queries.benchmark_leaks(spark, sample_dir), "doc_id", "item_id"
        )
        == expected
    )


def test_language_id_accuracy_on_held_out_sample(spark, sample_dir):
    labels = dict(read_rows(sample_dir, "documents", "doc_id", "lang"))
    held_out = queries.language_id(spark, sample_dir).where("held_out").collect()
    assert {row.doc_id for row in held_out} == {
        doc_id for doc_id in labels if zlib.crc32(b"%d" % doc_id) % 4 == 2
    }
    assert sum(row.lang_pred == labels[row.doc_id] for row in held_out) >= 0.97 * len(
        held_out
    )


@pytest.mark.parametrize(
    "query", [*queries.QUERIES, corpus_pipeline.run], ids=lambda query: query.__name__
)
def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path, query):
    pq.write_table(
        pq.read_table(f"{small_dir}/documents.parquet").slice(0, 0),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pq.read_table(f"{small_dir}/benchmark.parquet"), tmp_path / "benchmark.parquet"
    )
    assert query(spark, str(tmp_path)).collect() == []


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {n: generate_text(n, 120) for n in range(12)}
    texts = {n: f"{text}\nAll rights reserved" for n, text in clean_texts.items()}
    texts |= {
        20: "too short",
        21: None,
        22: apply_random_edits(clean_texts[3], 1, 0),
        23: f"{generate_text(50, 80)} {generate_text(99, 30)}",
    }
    rows = [(n, text, "en", f"site{n}", len(text or "")) for n, text in texts.items()]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    create_small_df(spark, rows, schema).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    items = create_small_df(
        spark, [(1, generate_text(99, 30))], "item_id long, text string"
    )
    items.write.parquet(str(tmp_path / "benchmark.parquet"))

    decoded_df = decode_pieces(
        corpus_pipeline.run(spark, str(tmp_path)), queries.load_default_piece_model()
    )
    assert dict(decoded_df.collect()) == clean_texts | {0: texts[0]}

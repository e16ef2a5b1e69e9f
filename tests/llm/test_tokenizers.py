"""Tests for the trie, unigram encoding, WordPiece counting and byte-level BPE, validated against reference libraries."""

import random

import numpy as np
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from ratemill.frames import create_small_df
from ratemill.llm.arrays import Ragged
from ratemill.llm.byte_bpe import ByteBpe
from ratemill.llm.pieces import Piece, PieceVocabulary
from ratemill.llm.queries import BYTE_TOKENIZER, PIECE_MODEL, get_vocabulary_path
from ratemill.llm.token_counts import LongestMatchAutomaton, count_tokens
from ratemill.llm.trie import NO_STATE, DoubleArrayTrie
from ratemill.llm.unigram import UnigramModel, decode_pieces, encode_pieces
from ratemill.llm.words import WordCache
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_ragged_bytes,
    count_values,
    make_documents_df,
    generate_text,
    with_edge_case_rows,
    split_words,
)

property_test_settings = settings(max_examples=300, deadline=None, database=None)


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary.from_model(get_vocabulary_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def unigram(vocabulary):
    return UnigramModel(vocabulary)


@pytest.fixture(scope="module")
def byte_tokenizers():
    return ByteBpe(get_vocabulary_path(BYTE_TOKENIZER)), Tokenizer.from_file(
        get_vocabulary_path(BYTE_TOKENIZER)
    )


def count_greedy_pieces(word, initial_pieces, continuation_pieces):
    count, pieces = 0, initial_pieces
    while word:
        length = next(
            (n for n in range(min(len(word), 30), 0, -1) if word[:n] in pieces), 0
        )
        if not length:
            return 0
        word, count, pieces = word[length:], count + 1, continuation_pieces
    return count


@property_test_settings
@given(st.lists(st.binary(max_size=5), max_size=40), st.binary(max_size=3))
def test_trie_has_exactly_one_state_per_prefix(keys, probe):
    trie = DoubleArrayTrie.of(keys)
    prefixes = {b""} | {key[:end] for key in keys for end in range(len(key) + 1)}
    assert len({trie.state_of(prefix) for prefix in prefixes} - {NO_STATE}) == len(
        prefixes
    )
    assert (trie.state_of(probe) != NO_STATE) == (probe in prefixes)


def test_word_cache_returns_correct_results_when_full():
    cache = WordCache(max_bytes=600)
    rng = random.Random(0)
    for _ in range(60):
        words = to_ragged_bytes(map(str, rng.sample(range(90), rng.randint(0, 25))))
        rows = cache.rows(
            words, lambda misses: misses.with_values(misses.values.astype(np.int32))
        )
        assert [row.tolist() for row in rows] == [word.tolist() for word in words]


def test_viterbi_finds_optimal_segmentation_with_byte_fallback():
    scores = {"▁": -1, "▁ab": -2, "▁a": -2, "bc": -2, "c": -9, "a": -9, "b": -9}
    pieces = [
        Piece(256 + n, text, score) for n, (text, score) in enumerate(scores.items())
    ]
    model = UnigramModel(PieceVocabulary(pieces, list(range(256))))
    assert model.encode(to_ragged_bytes(["abc é"])).values.tolist() == [
        258,
        259,
        256,
        0xC3,
        0xA9,
    ]


def test_viterbi_path_scores_match_tokenizers_library(vocabulary, unigram):
    reference = models.Unigram(
        [
            ("<unk>", -99.0),
            *((piece.text, piece.log_score) for piece in vocabulary.pieces),
        ],
        0,
    )
    score_by_text = {piece.text: piece.log_score for piece in vocabulary.pieces}
    score_by_id = {piece.id: piece.log_score for piece in vocabulary.pieces}
    texts = [
        generate_text(1, 400),
        "   Indented,  très   bien: 1234... Größe!  ",
        "unbelievably" * 50,
        "Привет, мир",
    ]
    for text, ids in zip(texts, unigram.encode(to_ragged_bytes(texts))):
        expected = sum(
            score_by_text[token.value]
            for token in reference.tokenize("▁" + text.replace(" ", "▁"))
        )
        assert sum(score_by_id[i] for i in ids.tolist()) == pytest.approx(
            expected, abs=1e-6
        )


@property_test_settings
@given(
    texts=st.lists(st.text(max_size=30) | st.text(" ▁\nab", max_size=12), max_size=5)
)
def test_unigram_round_trips_arbitrary_text(unigram, texts):
    assert unigram.decode(unigram.encode(to_ragged_bytes(texts))).to_bytes() == [
        text.encode() for text in texts
    ]


def test_sentencepiece_decodes_unigram_ids(unigram):
    text = "Hello  wörld,\n🦩 again"
    reference = sentencepiece.SentencePieceProcessor(
        model_file=get_vocabulary_path(PIECE_MODEL)
    )
    assert (
        reference.decode(unigram.encode(to_ragged_bytes([text])).values.tolist())
        == text
    )


def test_unigram_round_trips_invalid_utf8(unigram):
    invalid_utf8 = Ragged.from_bytes([b"\x80\x80a\xc3", b"\xff \xe2\x96"])
    assert (
        unigram.decode(unigram.encode(invalid_utf8)).to_bytes()
        == invalid_utf8.to_bytes()
    )


def test_unigram_round_trips_dataframe(spark, unigram):
    docs = make_documents_df(
        spark,
        with_edge_case_rows([(1, generate_text(1, 40_000)), (2, generate_text(2, 20))]),
    )
    encoded_df = encode_pieces(docs, unigram)
    assert all(
        row.round_trip and row.n_pieces == len(row.piece_ids)
        for row in encoded_df.collect()
    )
    expected = count_values(docs.select("doc_id", "text").fillna(""), "doc_id", "text")
    assert (
        count_values(decode_pieces(encoded_df, unigram), "doc_id", "text") == expected
    )


def test_decode_skips_ids_without_pieces(spark, unigram):
    rows = [(1, None), (2, [1, None, -5, 99_999, 2]), (3, [258])]
    encoded_df = create_small_df(spark, rows, "doc_id int, piece_ids array<int>")
    assert dict(decode_pieces(encoded_df, unigram).collect()) == {1: "", 2: "", 3: "�"}


@property_test_settings
@given(
    *[st.sets(st.text("abé", min_size=1, max_size=4), max_size=14)] * 2,
    st.text("abé", min_size=1, max_size=14),
)
def test_automaton_counts_match_greedy_reference(
    initial_pieces, continuation_pieces, word
):
    automaton = LongestMatchAutomaton(initial_pieces, continuation_pieces)
    assert automaton.pieces_in(word.encode()) == count_greedy_pieces(
        word, initial_pieces, continuation_pieces
    )


def test_wordpiece_counts_match_tokenizers_library(tmp_path):
    pieces = ["[UNK]", "a", "abcdx", "##b", "##c", "##cdy", "##dz"]
    (tmp_path / "vocab.txt").write_text("\n".join(pieces) + "\n")
    automaton = LongestMatchAutomaton.from_file(str(tmp_path / "vocab.txt"))
    reference = models.WordPiece(
        {piece: n for n, piece in enumerate(pieces)}, unk_token="[UNK]"
    )
    words = ["abcdz", "abcz", "abcd", "abcdx", "abcdyb", "b"]
    assert automaton.count(to_ragged_bytes(words))[1].tolist() == [
        len(reference.tokenize(word)) for word in words
    ]


def test_dataframe_token_counts_match_greedy_reference(spark, vocabulary):
    initial_pieces = {
        piece.text[1:]
        for piece in vocabulary.pieces
        if piece.text[0] == "▁" and "▁" not in piece.text[1:]
    }
    continuation_pieces = {
        piece.text for piece in vocabulary.pieces if piece.text[0] != "▁"
    }
    initial_pieces |= {piece for piece in continuation_pieces if len(piece) == 1}
    rows = with_edge_case_rows(
        [(1, generate_text(1, 3000)), (2, "The quick brown fox's 12 jumps.")]
    )
    expected = []
    for doc_id, text, _ in rows:
        counts = [
            count_greedy_pieces(word, initial_pieces, continuation_pieces)
            for word in split_words(text)
        ]
        expected.append(
            (doc_id, len(counts), sum(counts) + counts.count(0), counts.count(0))
        )
    counts_df = count_tokens(
        make_documents_df(spark, rows),
        LongestMatchAutomaton.from_file(get_vocabulary_path(PIECE_MODEL)),
    )
    assert sorted(map(tuple, counts_df.collect()), key=str) == sorted(expected, key=str)


@settings(property_test_settings, max_examples=1500)
@given(
    texts=st.lists(
        st.text(" \n\t\r  \x1c\x85'stlaé×÷я.!1", max_size=16) | st.text(max_size=9),
        max_size=4,
    )
)
def test_word_splitting_preserves_byte_bpe_tokens(byte_tokenizers, texts):
    tokenizer, reference = byte_tokenizers
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    assert [
        ids.tolist() for ids in tokenizer.encode(to_ragged_bytes(texts))
    ] == expected


def test_byte_bpe_matches_reference_on_edge_cases(byte_tokenizers):
    tokenizer, reference = byte_tokenizers
    expected = [
        reference.encode(text or "", add_special_tokens=False).ids
        for text in EDGE_CASE_TEXTS
    ]
    assert [
        ids.tolist() for ids in tokenizer.encode(to_ragged_bytes(EDGE_CASE_TEXTS))
    ] == expected


def test_special_tokens_can_be_encoded_as_plain_text():
    reference = Tokenizer.from_file(get_vocabulary_path(BYTE_TOKENIZER))
    text = "one <|endoftext|>two"
    reference.encode_special_tokens = True
    tokenizer = ByteBpe(get_vocabulary_path(BYTE_TOKENIZER), special_as_text=True)
    assert (
        tokenizer.encode(to_ragged_bytes([text])).values.tolist()
        == reference.encode(text, add_special_tokens=False).ids
    )

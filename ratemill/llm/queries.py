"""Predefined corpus queries. Each takes `(spark, data_dir)` and runs one operator over the whole `documents` table.

Vocabulary files are read from the directory set by the `TOKENIZER_DIR` environment variable.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.frames import repartition_small_scan
from ratemill.llm.byte_bpe import ByteBpe
from ratemill.llm.decontamination import find_leaks, split_question_answer
from ratemill.llm.language import fit_language_model, identify_languages
from ratemill.llm.line_dedup import strip_boilerplate
from ratemill.llm.minhash import MinHash, find_near_duplicate_groups
from ratemill.llm.pieces import PieceVocabulary
from ratemill.llm.quality import evaluate_document_quality
from ratemill.llm.sharding import assign_shards, record_size
from ratemill.llm.suffix_dedup import remove_duplicate_substrings
from ratemill.llm.token_counts import LongestMatchAutomaton, count_tokens
from ratemill.llm.token_files import read_token_files, write_token_files
from ratemill.llm.unigram import UnigramModel, encode_pieces
from ratemill.session import new_scratch_path
from ratemill.sources.datasets import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"


def get_vocabulary_path(name: str) -> str:
    """Return the path of a file in the tokenizer directory."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def load_default_piece_model() -> UnigramModel:
    """Build a unigram model from the `PIECE_MODEL` vocabulary."""
    return UnigramModel(PieceVocabulary.from_model(get_vocabulary_path(PIECE_MODEL)))


def read_benchmark_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the `benchmark` table and split each item into a question and an answer."""
    return split_question_answer(read_table(spark, data_dir, "benchmark"))


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality signals and whether it passes the document-level and host-level filters."""
    return evaluate_document_quality(_read_documents(spark, data_dir))


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicated 400-byte substrings, returning each document's removal counts and a digest of what remains.

    `n_passage_words` counts the words in duplicated 50-word passages, whether or not they are removed.
    """
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    n_bytes = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    n_passage_words = F.aggregate(
        "passages", F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return remove_duplicate_substrings(docs, min_bytes=400, passage_words=50).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - F.length("kept_bytes")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
        n_passage_words.alias("n_passage_words"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every contaminated (document, benchmark item) pair, with the match evidence."""
    return find_leaks(
        _read_documents(spark, data_dir), read_benchmark_items(spark, data_dir)
    )


def sentence_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document as piece ids and report whether they decode back to the original text."""
    return encode_pieces(_read_documents(spark, data_dir), load_default_piece_model())


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using greedy longest-match tokenization."""
    return count_tokens(
        _read_documents(spark, data_dir),
        LongestMatchAutomaton.from_file(get_vocabulary_path(PIECE_MODEL)),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip each document of boilerplate lines that appear on ten or more sites."""
    stripped = strip_boilerplate(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    return stripped.drop("source")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using four-word shingles and a Jaccard threshold of 80%."""
    return find_near_duplicate_groups(
        _read_documents(spark, data_dir), MinHash(shingle_words=4)
    )


def byte_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a position in one of 40 contiguous shards of nearly equal byte size."""
    crc = F.crc32(F.coalesce(F.col("text").cast("binary"), F.lit(b""))).alias(
        "text_crc32"
    )
    records = read_table(spark, data_dir, "documents").select(
        "doc_id", record_size().alias("size"), crc
    )
    strategy = F.lit("bytes").alias("law")
    grown_shard = F.lit(None).cast("int").alias("grown_shard")
    sharded = assign_shards(records, 40, F.col("size"))
    return sharded.select(
        *records.columns, strategy, "shard", "slot", grown_shard, "byte_offset"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as compressed token ids with end-of-document id 2, then read the files back."""
    path = new_scratch_path(spark)
    tokenizer = ByteBpe(get_vocabulary_path(BYTE_TOKENIZER))
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer, end_id=2
    )
    return read_token_files(spark, path, with_ids=False)


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are excluded from training and marked `held_out`."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = fit_language_model(
        read_table(spark, data_dir, "documents").where(~held_out)
    )
    predictions = identify_languages(_read_documents(spark, data_dir), model)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, "documents"))


QUERIES = (
    host_quality,
    suffix_dedup,
    benchmark_leaks,
    sentence_pieces,
    token_counts,
    line_dedup,
    near_duplicates,
    byte_shards,
    token_file_round_trip,
    language_id,
)

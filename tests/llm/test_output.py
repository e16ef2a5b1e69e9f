"""Tests for sharding, range coding and token files."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ratemill.llm.arrays import Ragged
from ratemill.llm.byte_bpe import ByteBpe
from ratemill.llm.queries import BYTE_TOKENIZER, get_vocabulary_path
from ratemill.llm.range_coder import (
    BLOCK_IDS,
    MAX_VOCABULARY,
    DamagedBlockError,
    decode_blocks,
    encode_blocks,
)
from ratemill.llm.sharding import assign_shards, write_shards
from ratemill.llm.token_files import read_token_files, write_token_files
from ratemill.session import scoped_settings
from tests.llm.corpus import make_documents_df, generate_text, with_edge_case_rows

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


def make_blocks(*rows):
    return Ragged.from_lengths(
        np.concatenate(rows).astype(np.int32), list(map(len, rows))
    )


@pytest.mark.parametrize("shards", [1, 7, 2000])
def test_shards_are_contiguous_balanced_and_gapless(spark, shards):
    rows = with_edge_case_rows(
        [(n * 37 % 500, generate_text(n, n % 90)) for n in range(500)]
    )
    with scoped_settings(spark, NO_COALESCE_CONF):
        sharded = assign_shards(
            make_documents_df(spark, rows).withColumn("SHARD", F.lit("old")), shards
        ).toArrow()
    sharded = sharded.rename_columns({"SHARD": "shard"}).sort_by(
        [("shard", "ascending"), ("slot", "ascending")]
    )
    sharded = sharded.to_pylist()

    assert [row["doc_id"] for row in sharded] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    sizes = [len((row["text"] or "").encode()) + 16 for row in sharded]
    assert [row["byte_offset"] for row in sharded] == [0, *accumulate(sizes)][:-1]
    bytes_by_shard = Counter()
    slots_by_shard = defaultdict(list)
    for row, size in zip(sharded, sizes):
        bytes_by_shard[row["shard"]] += size
        slots_by_shard[row["shard"]].append(row["slot"])
    assert set(bytes_by_shard) <= set(range(shards)) and all(
        slots == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert all(
        abs(bytes_by_shard[shard] - sum(sizes) / shards) <= max(sizes)
        for shard in range(shards)
    )


def test_shards_are_written_without_python_udfs(spark, tmp_path):
    docs = make_documents_df(spark, [(n, "same text") for n in range(40)])
    plan = assign_shards(docs, 4)._jdf.queryExecution().executedPlan().toString()
    assert not any(
        node in plan
        for node in ("Python", "Arrow", "Pandas", "Cartesian", "NestedLoop")
    )
    write_shards(docs.select("doc_id", "text"), str(tmp_path / "shards"), 4)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(written_df.select("doc_id", "shard", "slot").collect()) == [
        (n, n // 10, n % 10) for n in range(40)
    ]


@pytest.mark.parametrize("vocabulary", [1, 2, 300, 50_257, MAX_VOCABULARY])
def test_blocks_round_trip_in_batch_and_individually(vocabulary):
    rng = np.random.default_rng(vocabulary)
    rows = [
        rng.integers(vocabulary, size=size) for size in (1, 2, 16, 17, 1000, BLOCK_IDS)
    ]
    rows += [
        np.full(BLOCK_IDS, vocabulary - 1),
        np.zeros(BLOCK_IDS),
        np.resize(rows[3], BLOCK_IDS),
    ]
    rows += [rng.zipf(1.2, rng.integers(1, BLOCK_IDS)) % vocabulary for _ in range(40)]
    encoded = encode_blocks(make_blocks(*rows), vocabulary)
    assert [ids.tolist() for ids in decode_blocks(encoded, vocabulary)] == [
        row.tolist() for row in rows
    ]
    assert encode_blocks(make_blocks(rows[4]), vocabulary) == [encoded[4]]
    assert decode_blocks([encoded[4]], vocabulary).values.tolist() == rows[4].tolist()


def test_each_context_order_improves_compression():
    rng = np.random.default_rng(0)
    alphabet = rng.choice(50_000, 64, replace=False)
    uniform_ids = rng.integers(50_000, size=BLOCK_IDS)
    order0_ids = rng.choice(alphabet, BLOCK_IDS)
    order1_ids = np.stack(
        [
            alphabet[indices := rng.integers(32, size=BLOCK_IDS // 2)],
            alphabet[32 + indices],
        ],
        1,
    ).ravel()
    order2_ids = np.resize(
        np.stack([alphabet[1:33], np.full(32, alphabet[0])], 1), BLOCK_IDS
    )
    encoded = encode_blocks(
        make_blocks(uniform_ids, order0_ids, order1_ids, order2_ids), 50_000
    )
    assert all(
        8 * len(block) / BLOCK_IDS < limit
        for block, limit in zip(encoded, (15.9, 6.6, 4.8, 0.9))
    )


def test_decode_detects_corrupted_blocks():
    (block,) = encode_blocks(
        make_blocks(np.random.default_rng(0).zipf(1.3, 300) % 1000), 1000
    )
    # Deliberately corrupt the block by flipping bits or truncating it.
    flipped = [
        block[:offset] + bytes([block[offset] ^ 0x90]) + block[offset + 1 :]
        for offset in (0, 1, 3, 6, 50, len(block) - 10)
    ]
    for corrupted in (*flipped, block[:-30], block[:-1], b""):
        with pytest.raises(DamagedBlockError):
            decode_blocks([block, corrupted], 1000)


def test_encode_rejects_out_of_vocabulary_ids():
    with pytest.raises(ValueError, match="outside"):
        encode_blocks(make_blocks([5, 10]), 10)


def test_token_files_match_reference_tokenizer_in_document_order(spark, tmp_path):
    reference = Tokenizer.from_file(get_vocabulary_path(BYTE_TOKENIZER))
    rows = with_edge_case_rows(
        [
            (7777, f"{generate_text(1, 200)}\n" * 600),
            *((n * 37 % 300, generate_text(n, n)) for n in range(300)),
        ]
    )
    path = str(tmp_path / "tokens")
    with scoped_settings(spark, NO_COALESCE_CONF):
        write_token_files(
            make_documents_df(spark, rows),
            path,
            ByteBpe(get_vocabulary_path(BYTE_TOKENIZER)),
            end_id=2,
        )

    actual = sorted(read_token_files(spark, path).collect(), key=lambda row: row.start)
    assert [row.doc_id for row in actual] == [
        None,
        *sorted(row[0] for row in rows if row[0] is not None),
    ]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual),
    ][:-1]
    expected = [
        (doc_id, *reference.encode(text or "", add_special_tokens=False).ids, 2)
        for doc_id, text, _ in rows
    ]
    assert Counter((row.doc_id, *row.ids) for row in actual) == Counter(expected)

    # Drop the first block of each frame to simulate corruption.
    corrupted_df = spark.read.parquet(path).withColumn(
        "blocks", F.slice("blocks", 2, 1000)
    )
    corrupted_df.write.parquet(str(tmp_path / "damaged"))
    with pytest.raises(PythonException, match="DamagedBlockError"):
        read_token_files(spark, str(tmp_path / "damaged")).collect()


def test_writes_partition_larger_than_encoder_batch(spark, tmp_path):
    docs = spark.range(45).select(
        F.col("id").alias("doc_id"), F.repeat(F.lit(" a"), 100_000).alias("text")
    )
    with scoped_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        write_token_files(
            docs,
            str(tmp_path / "tokens"),
            ByteBpe(get_vocabulary_path(BYTE_TOKENIZER)),
            end_id=2,
        )
    actual = sorted(
        read_token_files(spark, str(tmp_path / "tokens"), with_ids=False).collect()
    )
    assert actual == [(n, n * 100_001, 100_001, actual[0].ids_crc32) for n in range(45)]

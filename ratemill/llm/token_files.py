"""Compressed token-id files that store a corpus as a single token stream ordered by `doc_id`.

The stream is split into *frames* of whole documents. Each frame stores its documents' ids and lengths, plus their token
ids as range-coded blocks. Frames are written as rows of uncompressed Parquet files, one file per range partition
(`part`), so Spark can commit them on any file system and a failed task leaves no partial output.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratemill.frames import broadcast_if_small
from ratemill.llm.arrays import Ragged, chunk_slices, ragged_arange
from ratemill.llm.byte_bpe import ByteBpe
from ratemill.llm.range_coder import (
    BLOCK_IDS,
    LANES,
    DamagedBlockError,
    checksum,
    decode_blocks,
    encode_blocks,
)
from ratemill.llm.tasks import broadcast_model

# `first` is the frame's token offset within its partition, and `size` is its token count.
FRAME_SCHEMA = "part int, first long, size long, vocabulary int, doc_ids array<long>, lengths array<long>, blocks array<binary>"
FRAME_IDS = 64 * BLOCK_IDS
# Slightly below the range coder's capacity across all lanes, because each frame ends with a partial block.
_ID_BATCH_SIZE = LANES * BLOCK_IDS * 31 // 32
_TEXT_CHUNK_BYTES = 1 << 22
_FILE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer: ByteBpe, end_id: int
) -> None:
    """Tokenize each text, append `end_id`, and write the ids to the new directory `path` in ascending `doc_id` order.

    A null or empty text produces only `end_id`, and invalid UTF-8 is replaced with U+FFFD. Null doc ids sort first,
    ties are broken by a hash of the text, and duplicate rows are preserved. Empty input produces no frames.
    """
    texts = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.make_valid_utf8("text").alias("text"),
    )
    sort_keys = "doc_id", F.xxhash64("text")
    sorted_df = texts.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    encode = partial(
        _encode_partition,
        tokenizer=broadcast_model(docs.sparkSession, tokenizer),
        end_id=end_id,
    )
    sorted_df.mapInArrow(encode, FRAME_SCHEMA).write.options(**_FILE_OPTIONS).parquet(
        path
    )


def read_token_files(
    spark: SparkSession, path: str, with_ids: bool = True
) -> DataFrame:
    """Read one row per document with `doc_id`, `start` (global token offset), `n_tokens`, `ids_crc32` and `ids`.

    Every block is decoded and its checksum verified, even when `with_ids` is false. A corrupt block fails the job.
    """
    frames = spark.read.schema(FRAME_SCHEMA).parquet(path)
    part_sizes = frames.groupBy("part").agg(F.sum("size").alias("size"))
    offsets = part_sizes.select(
        "part",
        (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("before"),
    )
    joined_df = frames.join(broadcast_if_small(offsets), "part").withColumn(
        "first", F.col("before") + F.col("first")
    )
    schema = "doc_id long, start long, n_tokens long, ids_crc32 long" + (
        ", ids array<int>" if with_ids else ""
    )
    return joined_df.mapInArrow(partial(_read_frames, with_ids=with_ids), schema)


def _encode_partition(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    token_offset = 0
    for documents in _rebatch_for_encoder(
        _tokenize_batches(batches, tokenizer, end_id)
    ):
        ids = Ragged.from_arrow(documents["ids"])
        yield _build_frames(
            documents["doc_id"], ids, token_offset, tokenizer.value.vocabulary
        )
        token_offset += len(ids.values)


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], tokenizer: Broadcast, end_id: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = Ragged.from_arrow(batch["text"])
        for rows in chunk_slices(texts.offsets, _TEXT_CHUNK_BYTES):
            ids = tokenizer.value.encode(texts[rows])
            terminated_ids = Ragged.from_lengths(
                np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
            )
            yield pa.record_batch(
                [batch["doc_id"][rows], terminated_ids.to_lists()], ["doc_id", "ids"]
            )


def _rebatch_for_encoder(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch tokenized documents to about `_ID_BATCH_SIZE` tokens per batch to fill the range coder's lanes."""
    buffer, token_count = [], 0
    for batch in batches:
        buffer.append(batch)
        token_count += len(batch["ids"].values)
        if token_count >= _ID_BATCH_SIZE:
            combined = pa.concat_batches(buffer)
            offsets = combined["ids"].offsets.to_numpy()
            split_index = next(chunk_slices(offsets, _ID_BATCH_SIZE)).stop
            buffer = [combined[split_index:]]
            token_count = token_count - int(offsets[split_index])
            yield combined[:split_index]
    if token_count:
        yield pa.concat_batches(buffer)


def _build_frames(
    doc_ids: pa.Array, ids: Ragged, token_offset: int, vocab_size: int
) -> pa.RecordBatch:
    document_offsets = np.array(
        [0, *(rows.stop for rows in chunk_slices(ids.offsets, FRAME_IDS))], np.int32
    )
    frames = ids.merged(document_offsets)
    block_indices = ragged_arange(0, -(-frames.lengths // BLOCK_IDS))
    block_offsets = np.append(
        frames.starts[block_indices.owners()] + block_indices.values * BLOCK_IDS,
        len(ids.values),
    )
    blocks = encode_blocks(Ragged(ids.values, block_offsets), vocab_size)
    return pa.record_batch(
        {
            "part": np.full(len(frames), TaskContext.get().partitionId(), np.int32),
            "first": token_offset + frames.starts,
            "size": frames.lengths,
            "vocabulary": np.full(len(frames), vocab_size, np.int32),
            "doc_ids": pa.ListArray.from_arrays(document_offsets, doc_ids),
            "lengths": pa.ListArray.from_arrays(document_offsets, ids.lengths),
            "blocks": pa.ListArray.from_arrays(
                block_indices.offsets.astype(np.int32), pa.array(blocks, pa.binary())
            ),
        }
    )


def _read_frames(
    batches: Iterator[pa.RecordBatch], with_ids: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in chunk_slices(batch["blocks"].offsets.to_numpy(), LANES):
            frames = batch[rows]
            blocks = decode_blocks(
                frames["blocks"].flatten().to_pylist(), frames["vocabulary"][0].as_py()
            )
            lengths = Ragged.from_arrow(frames["lengths"])
            if lengths.values.sum() != len(blocks.values):
                raise DamagedBlockError(
                    "A frame's blocks do not hold the ids of its documents."
                )
            ids = Ragged.from_lengths(blocks.values, lengths.values)
            offset_deltas = frames["first"].to_numpy() - ids.offsets[lengths.starts]
            columns = {
                "doc_id": frames["doc_ids"].flatten(),
                "start": ids.starts + offset_deltas[lengths.owners()],
                "n_tokens": ids.lengths,
                "ids_crc32": pa.array(map(checksum, ids), pa.int64()),
            }
            yield pa.record_batch(
                columns | ({"ids": ids.to_lists()} if with_ids else {})
            )

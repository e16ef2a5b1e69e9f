"""Exact substring deduplication across a corpus, using a bucketed suffix array.

A *window* is the first `min_bytes` bytes of a suffix. Only suffixes with equal windows need to be co-located, so they
are bucketed by the window's *minimizer*: the minimum hash of its k-grams (substrings of a shorter, fixed length).
Adjacent windows usually share a minimizer and are shuffled together as one *segment* of text. Then:

1. A segment that is alone in its bucket matches no other, and identical segments match in full. Hashes are enough to
   resolve both cases.
2. For the remaining buckets, the bytes of their distinct segments are joined in. Tasks sort the suffixes with the
   difference cover (DC3) algorithm and compare adjacent prefixes.
3. A bucket too large for a single sort is treated as its own corpus and repartitioned recursively with a larger k. At
   the last level the k-gram is the whole window and step 1 resolves everything, so bucket size per task is bounded.

The same steps detect repeated word passages. In that case a text's *symbols* are 64-bit word hashes instead of bytes.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.llm.arrays import (
    Ragged,
    run_start_mask,
    ragged_arange,
    factorize,
    run_offsets,
    to_struct_list_array,
)
from ratemill.llm.documents import (
    nest_document,
    document_key,
    join_checkpointed,
    checkpoint_and_clean_shuffle,
    unnest_document,
    with_findings,
)
from ratemill.llm.suffix_array import find_repeated_windows
from ratemill.llm.tasks import Columns, map_column, rebatch_by_group
from ratemill.llm.words import split_words

MAX_BUCKET_BYTES = 1 << 17
_HASH_BASE = 0x9E3779B97F4A7C15
# Hash and sort in chunks of this many symbols where possible, so the arrays fit in the CPU cache.
_CHUNK_SYMBOLS = 1 << 15
_BYTE = np.dtype(np.uint8)
_WORD = np.dtype(np.int64)


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = 400,
    max_bucket_bytes: int = MAX_BUCKET_BYTES,
    passage_words: int | None = None,
) -> DataFrame:
    """Return every row of `docs` with its removed `spans` (`start` and `end` byte offsets) and remaining `kept_bytes`.

    A byte of the UTF-8 text is removed if it is part of a `min_bytes`-byte substring that also occurs elsewhere, in the
    same document or another. All occurrences are removed, including overlapping ones, and matches never cross document
    boundaries. Spans are maximal and sorted. They may split a character, so the remaining text is returned as bytes.

    Duplicate passages are kept if they are shorter than `min_bytes` or differ in whitespace. If `passage_words` is set,
    a second pass adds `passages`: the spans, as word offsets into the input text, of all sequences of that many words
    that also occur elsewhere. Words are split on ASCII whitespace. Passages are only reported and do not affect removal.

    Null text is treated as empty. Duplicate rows match each other, regardless of id. Empty input produces empty output.
    The added columns overwrite existing columns with the same names. `max_bucket_bytes` limits memory per task and
    does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must be at least one byte long.")
    if passage_words is not None and passage_words < 1:
        raise ValueError("A passage must be at least one word long.")
    texts = docs.select(
        document_key(),
        F.coalesce(F.col("text").cast("binary"), F.lit(b"")).alias("data"),
    )
    runs_df = _find_repeated_runs(
        texts, _BYTE, min_bytes, 2 * min_bytes // 3, max_bucket_bytes
    )
    spans_df = _with_spans(
        nest_document(docs, document_key()), runs_df, min_bytes, "spans"
    )
    if passage_words is None:
        return _remove_spans(spans_df)

    word_hashes_df = map_column(texts, "data", _hash_words, "data binary")
    runs_df = _find_repeated_runs(
        word_hashes_df, _WORD, passage_words, 2 * passage_words // 3, max_bucket_bytes
    )
    return _remove_spans(
        _with_spans(spans_df, runs_df, passage_words, "passages"),
        passages=F.col("passages"),
    )


def _find_repeated_runs(
    texts: DataFrame, symbol: np.dtype, length: int, slack: int, max_bucket_bytes: int
) -> DataFrame:
    """Find runs of repeated windows in (`key`, `data`) rows. Returns `key`, `start` and the count of `windows`.

    Positions and lengths are measured in symbols. The k-gram length is `length - slack`.
    """
    segments_df = _find_candidate_segments(texts, symbol, length, slack)
    distinct_df = checkpoint_and_clean_shuffle(
        segments_df.groupBy("bucket", "digest", "windows").agg(
            F.count("*").alias("copies"),
            F.bool_or("echoes").alias("echoes"),
            F.min(F.struct("key", "start")).alias("first"),
        )
    )
    duplicates_df = distinct_df.where(F.col("copies") > 1).select("bucket", "digest")
    runs_df = join_checkpointed(
        segments_df, duplicates_df, ["bucket", "digest"], "left_semi"
    ).select("key", "start", "windows")
    if slack == 0:
        return runs_df

    buckets_df = checkpoint_and_clean_shuffle(
        _find_partial_match_buckets(
            distinct_df, length, max_bucket_bytes // symbol.itemsize
        )
    )
    candidates_df = distinct_df.join(buckets_df, "bucket").select(
        "first.*", "windows", "bucket", "crowded"
    )
    candidates_df = checkpoint_and_clean_shuffle(
        _with_segment_bytes(candidates_df, texts, symbol, length)
    )
    sortable_df = (
        candidates_df.where(~F.col("crowded"))
        .repartition("bucket")
        .sortWithinPartitions("bucket")
    )
    find_repeats = partial(_find_repeats_in_buckets, symbol=symbol, length=length)
    runs_df = runs_df.unionByName(
        checkpoint_and_clean_shuffle(
            sortable_df.mapInArrow(find_repeats, runs_df.schema)
        )
    )
    if buckets_df.where("crowded").isEmpty():
        return runs_df

    oversized_df = candidates_df.where("crowded").select(
        F.struct("key", "start").alias("key"), "data"
    )
    nested_runs_df = _find_repeated_runs(
        oversized_df, symbol, length, slack // 16, max_bucket_bytes
    )
    return runs_df.unionByName(
        nested_runs_df.select(
            "key.key", (F.col("key.start") + F.col("start")).alias("start"), "windows"
        )
    )


def _find_candidate_segments(
    texts: DataFrame, symbol: np.dtype, length: int, slack: int
) -> DataFrame:
    """Return metadata (no bytes) for segments that share a bucket with another or may contain an internal repeat."""
    segment_schema = (
        "struct<start: int, windows: int, bucket: long, digest: long, echoes: boolean>"
    )
    split_segments = partial(
        _split_into_segments, symbol=symbol, length=length, slack=slack
    )
    eligible_df = texts.where(F.length("data") >= length * symbol.itemsize)
    segmented_df = map_column(
        eligible_df, "data", split_segments, f"pieces array<{segment_schema}>"
    )
    segments_df = checkpoint_and_clean_shuffle(segmented_df).select(
        "key", F.inline("pieces")
    )
    bucket_counts_df = segments_df.groupBy("bucket").agg(
        F.sum(1 + F.col("echoes").cast("int")).alias("company")
    )
    return checkpoint_and_clean_shuffle(
        join_checkpointed(
            segments_df,
            bucket_counts_df.where(F.col("company") > 1).select("bucket"),
            "bucket",
            "left_semi",
        )
    )


def _find_partial_match_buckets(
    distinct_df: DataFrame, length: int, max_symbols: int
) -> DataFrame:
    """Return buckets where a segment with no exact duplicate may partially match. `crowded` flags oversized buckets."""
    buckets_df = distinct_df.groupBy("bucket").agg(
        ((F.min("copies") == 1) & ((F.count("*") > 1) | F.bool_or("echoes"))).alias(
            "contested"
        ),
        (F.sum(F.col("windows") + (length - 1)) > max_symbols).alias("crowded"),
    )
    return buckets_df.where("contested").drop("contested")


def _with_segment_bytes(
    segments_df: DataFrame, texts: DataFrame, symbol: np.dtype, length: int
) -> DataFrame:
    joined_df = with_findings(
        texts, segments_df, F.struct("start", "windows", "bucket", "crowded"), "inner"
    )
    findings = F.col("findings")
    starts = F.transform(findings, lambda segment: segment.start * symbol.itemsize)
    ends = F.transform(
        findings,
        lambda segment: (segment.start + segment.windows + (length - 1))
        * symbol.itemsize,
    )
    exploded_df = joined_df.select(
        "key",
        F.inline(F.arrays_zip(findings, _slice_bytes(starts, ends))).alias(
            "piece", "data"
        ),
    )
    return exploded_df.select("key", "piece.*", "data")


def _slice_bytes(starts: Column, ends: Column) -> Column:
    """Slice `data` between each start and end. The column is bound once because every read of a binary copies it."""

    def extract_slices(data: Column) -> Column:
        return F.zip_with(
            starts, ends, lambda start, end: F.substr(data, start + 1, end - start)
        )

    return F.transform(F.array("data"), extract_slices)[0]


def _with_spans(
    df: DataFrame, runs_df: DataFrame, length: int, output_col: str
) -> DataFrame:
    """Merge the intervals covered by each row's window runs into spans, and add them as `output_col`.

    Runs may be nested. With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """
    interval = F.struct(
        "start", (F.col("start") + F.col("windows") + (length - 1)).alias("end")
    )
    passthrough_cols = df.columns
    df = with_findings(df, runs_df, interval)
    findings = F.coalesce("findings", F.array().cast(df.schema["findings"].dataType))
    df = df.select(
        *passthrough_cols,
        findings.start.alias("starts"),
        F.sort_array(findings.end).alias("ends"),
    )
    span_starts = F.filter(
        "starts", lambda start, i: F.coalesce(start > F.get("ends", i - 1), F.lit(True))
    )
    span_ends = F.filter(
        "ends", lambda end, i: F.coalesce(end < F.get("starts", i + 1), F.lit(True))
    )
    df = df.select(
        *passthrough_cols, span_starts.alias("start"), span_ends.alias("end")
    )
    return df.select(*passthrough_cols, F.arrays_zip("start", "end").alias(output_col))


def _remove_spans(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Return each document with its `spans`, the concatenated bytes outside them as `kept_bytes`, and `extra_cols`."""
    df = df.withColumn("data", F.coalesce(F.col("row.text").cast("binary"), F.lit(b"")))
    spans = F.col("spans")
    gaps = _slice_bytes(
        F.array_prepend(spans.end, 0), F.array_append(spans.start, F.length("data"))
    ).cast("array<string>")
    return unnest_document(
        df, spans=spans, kept_bytes=F.array_join(gaps, "").cast("binary"), **extra_cols
    )


def _hash_words(texts: Ragged) -> Columns:
    words = split_words(texts)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.distinct.to_bytes()), np.uint64
    )
    return [words.spread(hashes).to_binary()]


def _as_symbols(texts: Ragged, symbol: np.dtype) -> Ragged:
    return Ragged(texts.values.view(symbol), texts.offsets // symbol.itemsize)


def _split_into_segments(
    texts: Ragged, symbol: np.dtype, length: int, slack: int
) -> Columns:
    """Split texts of at least `length` symbols into segments of at most `slack + 1` windows that share a minimizer."""
    texts = _as_symbols(texts, symbol)
    minimizers, repeated_minimizers = _compute_minimizers(texts.values, length, slack)
    last_starts = texts.offsets[1:] - length
    is_run_start = run_start_mask(minimizers)
    is_run_start[texts.starts] = is_run_start[last_starts[:-1] + 1] = True
    runs = Ragged(minimizers, run_offsets(is_run_start))
    is_within_text = (
        runs.starts
        <= last_starts[np.searchsorted(texts.offsets, runs.starts, "right") - 1]
    )

    segment_indices = ragged_arange(0, -(-runs.lengths // (slack + 1)) * is_within_text)
    starts = runs.starts[segment_indices.owners()] + segment_indices.values * (
        slack + 1
    )
    window_counts = np.minimum(
        runs.offsets[1:][segment_indices.owners()] - starts, slack + 1
    )
    data = memoryview(texts.values)
    ends = starts + window_counts + length - 1
    digests = [
        xxhash.xxh3_64_intdigest(data[start:end])
        for start, end in zip(starts.tolist(), ends.tolist())
    ]
    starts_by_text = Ragged(starts, np.searchsorted(starts, texts.offsets))
    segments = to_struct_list_array(
        starts_by_text.offsets,
        start=starts - texts.starts[starts_by_text.owners()],
        windows=window_counts,
        bucket=minimizers[starts],
        digest=np.array(digests, np.uint64).view(np.int64),
        echoes=np.isin(minimizers[starts], repeated_minimizers) & (window_counts > 1),
    )
    return [segments]


def _compute_minimizers(
    data: np.ndarray, length: int, slack: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimizer of the window at each position, and the minimizers that repeat within `length` symbols.

    Two equal windows in one segment contain its minimizer at two positions, so a segment can only match itself if its
    minimizer repeats. The `echoes` column flags these segments.
    """
    kgram_length = length - slack
    chunk_length = _CHUNK_SYMBOLS + 2 * length
    powers = np.cumprod(np.full(chunk_length, _HASH_BASE, np.uint64)).view(np.int64)
    inverse_powers = np.cumprod(
        np.full(chunk_length + 1, pow(_HASH_BASE, -1, 2**64), np.uint64)
    ).view(np.int64)
    minimizers, repeated_minimizers = [], []
    for chunk_start in range(0, len(data) - length + 1, _CHUNK_SYMBOLS):
        chunk = data[chunk_start : chunk_start + chunk_length]
        prefix_sums = np.concatenate([[0], np.cumsum(chunk * powers[: len(chunk)])])
        hashes = (
            prefix_sums[kgram_length:] - prefix_sums[:-kgram_length]
        ) * inverse_powers[kgram_length : len(prefix_sums)]
        min_hashes = _sliding_minimum(hashes, slack + 1)
        minimizers.append(min_hashes[:_CHUNK_SYMBOLS])

        minimizer_filter = np.zeros(1 << 16, bool)
        minimizer_filter[min_hashes[run_start_mask(min_hashes)] & 0xFFFF] = True
        positions = np.flatnonzero(minimizer_filter[hashes & 0xFFFF])
        positions = positions[np.argsort(hashes[positions], kind="stable")]
        repeated_minimizers.append(
            hashes[positions[1:]][
                ~run_start_mask(hashes[positions])[1:] & (np.diff(positions) < length)
            ]
        )
    return np.concatenate(minimizers), np.concatenate(repeated_minimizers)


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _find_repeats_in_buckets(
    batches: Iterator[pa.RecordBatch], symbol: np.dtype, length: int
) -> Iterator[pa.RecordBatch]:
    """Yield runs of repeated windows. Small buckets can share a suffix array, as windows never match across buckets."""
    for batch in rebatch_by_group(
        batches, "bucket", "data", _CHUNK_SYMBOLS * symbol.itemsize
    ):
        segments = _as_symbols(Ragged.from_arrow(batch["data"]), symbol)
        if symbol != _BYTE:
            # Factorize the hashes, since suffix array construction only accepts small integers.
            segments = segments.with_values(factorize(segments.values))
        run_bounds = np.flatnonzero(
            np.diff(
                find_repeated_windows(segments, length), prepend=False, append=False
            )
        )
        starts, ends = run_bounds[::2], run_bounds[1::2]
        row_indices = np.searchsorted(segments.offsets, starts, "right") - 1
        starts_in_text = (
            batch["start"].to_numpy()[row_indices]
            + starts
            - segments.starts[row_indices]
        )
        columns = [
            batch["key"].take(row_indices),
            pa.array(starts_in_text, pa.int32()),
            pa.array(ends - starts, pa.int32()),
        ]
        yield pa.record_batch(columns, ["key", "start", "windows"])

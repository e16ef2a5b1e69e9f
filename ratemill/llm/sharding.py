"""Contiguous, size-balanced sharding based on a global prefix sum, using only built-in DataFrame functions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.frames import broadcast_if_small, checkpoint_df
from ratemill.llm.documents import nest_document, unnest_document

RECORD_OVERHEAD = 16


def record_size() -> Column:
    """Return the UTF-8 byte length of `text` (0 if null) plus a fixed per-record overhead."""
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + RECORD_OVERHEAD


def assign_shards(
    docs: DataFrame, num_shards: int, size: Column | None = None
) -> DataFrame:
    """Add each row's `byte_offset` in `doc_id` order, its `shard`, and its `slot` (consecutive from 0 in each shard).

    Rows are range-partitioned, and only the per-partition totals are summed globally. The total byte range is split
    evenly and each row is assigned to the shard containing its midpoint, so a shard deviates from the target size by
    at most the largest row. A row larger than the target size can leave an adjacent shard empty.

    `size` defaults to `record_size()`; null or negative sizes count as 0. Null ids sort first, ties on id are broken
    by a content hash, and duplicate rows each get their own slot. Empty input produces empty output. The added columns
    overwrite existing columns with the same names.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    size = F.greatest((record_size() if size is None else size).cast("long"), F.lit(0))
    nested_df = nest_document(docs, "doc_id", size.alias("size")).withColumn(
        "tie", F.xxhash64(F.col("row").cast("string"))
    )
    # Range boundaries are sampled, so totals and offsets only agree if both read the same checkpointed partitions.
    partitioned_df = checkpoint_df(
        nested_df.repartitionByRange("doc_id", "tie").withColumn(
            "part", F.spark_partition_id()
        )
    )

    running_window = (
        Window.partitionBy("part")
        .orderBy("doc_id", "tie")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    cumulative_df = partitioned_df.withColumns(
        {
            "bytes_to": F.sum("size").over(running_window),
            "rows_to": F.count("*").over(running_window),
        }
    )
    sharded_df = (
        cumulative_df.join(F.broadcast(_partition_offsets(partitioned_df)), "part")
        .withColumn(
            "byte_offset", F.col("bytes_before") + F.col("bytes_to") - F.col("size")
        )
        .withColumn("rank", F.col("rows_before") + F.col("rows_to"))
        .withColumn("shard", _shard_for_midpoint(num_shards))
    )
    first_ranks_df = broadcast_if_small(
        sharded_df.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    slot = F.col("rank") - F.col("first_rank")
    return unnest_document(
        sharded_df.join(first_ranks_df, "shard"),
        byte_offset=F.col("byte_offset"),
        shard=F.col("shard"),
        slot=slot,
    )


def write_shards(docs: DataFrame, path: str, num_shards: int) -> None:
    """Write documents to a new directory as Parquet, partitioned by `shard`. A large shard spans multiple tasks."""
    assign_shards(docs, num_shards).sortWithinPartitions(
        "shard", "slot"
    ).write.partitionBy("shard").parquet(path)


def _partition_offsets(partitioned_df: DataFrame) -> DataFrame:
    """Return one row per partition with the byte and row counts of all preceding partitions, and the total bytes."""
    totals_df = partitioned_df.groupBy("part").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")
    )
    window = Window.orderBy("part")
    return totals_df.select(
        "part",
        (F.sum("bytes").over(window) - F.col("bytes")).alias("bytes_before"),
        (F.sum("rows").over(window) - F.col("rows")).alias("rows_before"),
        F.sum("bytes")
        .over(window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
        .alias("total"),
    )


def _shard_for_midpoint(num_shards: int) -> Column:
    """Return the shard containing a row's midpoint. Uses decimals because offset * num_shards can overflow 64 bits."""
    twice_midpoint = (2 * F.col("byte_offset") + F.col("size")).cast("decimal(20,0)")
    shard = F.call_function(
        "div", twice_midpoint * num_shards, 2 * F.greatest("total", F.lit(1))
    )
    return F.least(shard, F.lit(num_shards - 1)).cast("int")

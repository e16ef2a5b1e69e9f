"""DataFrame helpers for checkpointing, persisting, broadcasting and repartitioning intermediate results."""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ratemill.functions.dates import DateRange
from ratemill.session import get_checkpoint_dir

# Broadcast tables have only a few key and numeric columns, so this many rows fit in tens of megabytes.
MAX_BROADCAST_ROWS = 500_000

# A task that sorts or groups this many narrow rows, even repeatedly, needs a few hundred megabytes.
ROWS_PER_TASK = 1_000_000


def checkpoint_df(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to shared storage, so the result survives executor loss and changes to its inputs."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def kept_on_disk(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` to executor disks for the duration of the block. Its inputs must not change within the block.

    Unlike checkpointing, this preserves partitioning, so multiple jobs can reuse one shuffle.
    """
    rows.persist(StorageLevel.DISK_ONLY)
    try:
        # The planner only sees the partitioning once the cache is materialised.
        rows.count()
        yield rows
    finally:
        rows.unpersist()


def get_date_range(rows: DataFrame, date_col: str) -> DateRange:
    """Return the range from a date column's minimum to its maximum, or an unbounded range if there are no rows."""
    return DateRange(*rows.agg(F.min(date_col), F.max(date_col)).first())


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table with this many rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Checkpoint and count a narrow join input. Broadcast it if small enough, otherwise leave it to a shuffle join."""
    rows = checkpoint_df(rows)
    return F.broadcast(rows) if fits_broadcast(rows.count()) else rows


def broadcast_with_dates(rows: DataFrame, day: str) -> tuple[DataFrame, list[date]]:
    """Like `broadcast_if_small`, but also return the sorted distinct dates in `day` for pruning the other join side."""
    rows = checkpoint_df(rows)
    date_counts = dict(rows.groupBy(day).count().collect())
    return (
        F.broadcast(rows) if fits_broadcast(sum(date_counts.values())) else rows
    ), sorted(date_counts)


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], columns: str
) -> DataFrame:
    """Create a small DataFrame via Arrow, so the planner knows its size and no Python workers are needed."""
    schema = to_arrow_schema(StructType.fromDDL(columns))
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema))


def repartition_small_scan(scan: DataFrame) -> DataFrame:
    """Repartition a scan with very few partitions before expensive per-row work. Larger scans are not shuffled."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if 2 * scan.rdd.getNumPartitions() <= cores else scan


def estimate_num_partitions(rows: DataFrame) -> int:
    """Count `rows` and return a multiple of the core count that averages at most `ROWS_PER_TASK` rows per partition.

    Adaptive query execution sizes partitions by compressed bytes, but rate data is over 20 times larger in memory.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return cores * max(math.ceil(rows.count() / (cores * ROWS_PER_TASK)), 1)


def repartition_by_key(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Repartition `rows` by `key`, scaling the number of partitions with the row count.

    Subsequent windows and aggregations on `key` need no additional shuffle.
    """
    return rows.repartition(estimate_num_partitions(rows), *key)

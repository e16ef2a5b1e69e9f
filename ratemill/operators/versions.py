"""Deduplication and point-in-time reads for versioned tables. Every operator reduces rows per key before shuffling."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

VERSION_ORDER = ("version", "insert_id")


def latest_version(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Return the latest row per key according to `order_cols`, with all columns unchanged."""
    window = Window.partitionBy(*key_cols).orderBy(*map(F.desc, order_cols))
    return (
        df.withColumn("_age", F.row_number().over(window))
        .where(F.col("_age") == 1)
        .drop("_age")
    )


def compact_versions(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str] = VERSION_ORDER
) -> DataFrame:
    """Deduplicate to the latest version per key, counting the removed rows in `rows_dropped`."""
    df = df.drop("rows_dropped")
    compacted = df.groupBy(*key_cols).agg(
        F.max(_build_ordering_struct(df, key_cols, order_cols)).alias("newest"),
        (F.count("*") - 1).alias("rows_dropped"),
    )
    return compacted.select(*key_cols, "newest.*", "rows_dropped").select(
        *df.columns, "rows_dropped"
    )


def get_versions_as_of(
    df: DataFrame,
    key_cols: Sequence[str],
    cutoff: datetime,
    compare_cols: Sequence[str],
) -> DataFrame:
    """Return each key's version as of `cutoff`, flagged `restated` if its current version differs in `compare_cols`."""
    row = _build_ordering_struct(df, key_cols, VERSION_ORDER)
    versions = df.groupBy(*key_cols).agg(
        F.max(F.when(F.col("version") <= cutoff, row)).alias("then"),
        F.max(row).alias("now"),
    )
    as_of, current = (
        F.struct(*(f"{prefix}.{name}" for name in compare_cols))
        for prefix in ("then", "now")
    )
    snapshot = versions.where(F.col("then").isNotNull()).select(
        *key_cols, "then.*", (~as_of.eqNullSafe(current)).alias("restated")
    )
    return snapshot.select(*df.columns, "restated")


def _build_ordering_struct(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> Column:
    """Pack the non-key columns into a struct that sorts by `order_cols` first."""
    return F.struct(
        *order_cols,
        *(name for name in df.columns if name not in (*key_cols, *order_cols)),
    )

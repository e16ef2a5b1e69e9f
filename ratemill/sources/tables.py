"""Partitioned Parquet tables in the Spark catalog and their write operations.

Every write is an `INSERT INTO` or a dynamic `INSERT OVERWRITE`. Spark stages the new files and commits them once
the whole write has succeeded, so a failed write leaves the table unchanged. Plain Parquet has no locks: run one writer
per table at a time.
"""

import logging
import time
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from ratemill.functions.dates import month_start
from ratemill.session import run_concurrently, write_settings
from ratemill.sources.paths import find_any_file, make_dirs, path_exists

log = logging.getLogger(__name__)

MONTH = "month"


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, sort key and partitioning.

    Files are sorted by `key`. The table is partitioned by `partition_by`, or by the month of the `monthly_by` column.
    """

    columns: str
    key: tuple[str, ...]
    partition_by: str | None = None
    monthly_by: str | None = None


class Table:
    """An external table. Instantiating it registers it in the catalog if needed and picks up existing files."""

    def __init__(
        self, spark: SparkSession, name: str, location: str, layout: TableLayout
    ) -> None:
        self.spark = spark
        self.name = name
        self.location = location
        self.layout = layout
        self.schema = StructType.fromDDL(layout.columns)
        self._partition = MONTH if layout.monthly_by else layout.partition_by
        self._folders = [self._partition] if self._partition else []
        self._declare()

    def read(self) -> DataFrame:
        """Read the table with its columns in schema order."""
        return self._stored().select(*self.schema.names)

    def partitions(self) -> set[str]:
        """Return the existing partition values as strings, using only catalog metadata."""
        partition_rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        return {row.partition.partition("=")[2] for row in partition_rows}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the existing partitions that rows of `df` map to."""
        existing = self.partitions()
        if not existing:
            return existing
        values_df = self._with_partition(df).select(self._partition).distinct()
        return existing & {
            value
            for (value,) in values_df.select(
                F.col(self._partition).cast("string")
            ).collect()
        }

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the stored rows in the given partitions."""
        return self._stored().where(
            F.col(self._partition).cast("string").isin(sorted(partitions))
        )

    def matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match `keys_df` on all of its columns, reading only the relevant partitions."""
        existing_df = self.read_partitions(self.partitions_of(keys_df))
        return existing_df.join(keys_df, keys_df.columns, "left_semi").select(
            *self.schema.names
        )

    def is_empty(self) -> bool:
        """Return whether the table has no stored rows."""
        return self._stored().isEmpty()

    def append(self, df: DataFrame) -> None:
        """Append rows, matching columns by name and casting them to the table's types."""
        self._insert(self._balanced(df), overwrite=False)
        self._after_write(df)

    def append_new(self, df: DataFrame) -> None:
        """Append rows whose key is not already in the table. Rows for new partitions can skip the anti-join."""
        new_df = self._with_partition(df)
        if affected_partitions := self.partitions_of(df):
            may_conflict = F.lit(True)
            if (self.layout.monthly_by or self._partition) in self.layout.key:
                may_conflict = (
                    F.col(self._partition)
                    .cast("string")
                    .isin(sorted(affected_partitions))
                    .eqNullSafe(True)
                )
            unmatched_df = new_df.where(may_conflict).join(
                self.read_partitions(affected_partitions),
                list(self.layout.key),
                "left_anti",
            )
            new_df = unmatched_df.unionByName(new_df.where(~may_conflict))
        self._insert(self._balanced(new_df), overwrite=False)
        self._after_write(df)

    def overwrite_partitions(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`, or the whole table if it is unpartitioned."""
        self._insert(self._balanced(df), overwrite=True)
        self._after_write(df)

    def replace_partitions(self, partitions: Collection[str], df: DataFrame) -> None:
        """Like `overwrite_partitions`, but also truncate any of `partitions` that have no rows in `df`."""
        self._overwrite(partitions, self._balanced(df))

    def replace(self, scope_df: DataFrame, df: DataFrame) -> None:
        """Delete rows that match `scope_df` on all of its columns and insert `df`, which must be within that scope.

        Only the affected partitions are read and rewritten. `scope_df` is evaluated multiple times.
        """
        affected_partitions = self.partitions_of(scope_df)
        retained_df = self.read_partitions(affected_partitions).join(
            scope_df, scope_df.columns, "left_anti"
        )
        self.replace_partitions(
            affected_partitions, retained_df.unionByName(self._conformed(df))
        )
        self._after_write(scope_df)

    def _after_write(self, written_df: DataFrame) -> None:
        """Hook for subclasses that maintain derived data. Receives the rows or scope of a completed write."""

    def _stored_columns(self) -> str:
        return (
            f"{self.layout.columns}, {MONTH} date"
            if self.layout.monthly_by
            else self.layout.columns
        )

    def _declare(self) -> None:
        is_new = not path_exists(self.spark, self.location)
        if is_new:
            make_dirs(self.spark, self.location)
        partition_clause = (
            f"PARTITIONED BY ({self._partition})" if self._partition else ""
        )
        # Computed doubles rarely repeat, so dictionary encoding them would only slow down writes.
        double_columns = [
            field.name
            for field in self.schema
            if isinstance(field.dataType, DoubleType)
        ]
        options = ["partitionOverwriteMode 'dynamic'"]
        options += [
            f"'parquet.enable.dictionary#{name}' 'false'" for name in double_columns
        ]
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.name} ({self._stored_columns()}) USING parquet "
            f"OPTIONS ({', '.join(options)}) {partition_clause} LOCATION {{location}}",
            location=self.location,
        )
        if self._partition and not is_new:
            self.spark.catalog.recoverPartitions(self.name)
        self.spark.catalog.refreshTable(self.name)

    def _stored(self) -> DataFrame:
        return self.spark.table(self.name)

    def _folder(self, partition: str) -> str:
        return f"{self.location}/{self._partition}={partition}"

    def _with_partition(self, df: DataFrame) -> DataFrame:
        return (
            df.withColumn(MONTH, month_start(self.layout.monthly_by))
            if self.layout.monthly_by
            else df
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        casts = [
            f"CAST(`{name}` AS {data_type}) AS `{name}`"
            for name, data_type in self._stored().dtypes
        ]
        return self._with_partition(df).selectExpr(*casts)

    def _balanced(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column. AQE splits large partitions across tasks and coalesces small ones."""
        return self._conformed(df).hint("rebalance", *self._folders)

    def _insert(self, df: DataFrame, overwrite: bool) -> None:
        start_time = time.monotonic()
        with write_settings(self.spark):
            df.sortWithinPartitions(*self._folders, *self.layout.key).write.insertInto(
                self.name, overwrite
            )
        log.info("Wrote to %s in %.1f s", self.location, time.monotonic() - start_time)

    def _overwrite(self, partitions: Collection[str], df: DataFrame) -> None:
        """Overwrite `partitions` with `df`. A partition whose old files remain received no rows and is truncated."""
        old_files = {
            value: find_any_file(self.spark, self._folder(value))
            for value in partitions
        }
        self._insert(df, overwrite=True)
        self._clear(
            [
                value
                for value, file in old_files.items()
                if file and path_exists(self.spark, file)
            ]
        )

    def _clear(self, partitions: Collection[str]) -> None:
        """Truncate partitions explicitly, since a dynamic overwrite skips partitions with no incoming rows."""
        if partitions:
            statement = f"INSERT OVERWRITE {self.name} PARTITION ({self._partition} = {{value}})"
            nulls = ", ".join(
                "NULL" for _ in self._stored().drop(self._partition).columns
            )
            truncate = partial(
                self.spark.sql, f"{statement} SELECT {nulls} WHERE false"
            )
            run_concurrently(
                self.spark, *(partial(truncate, value=value) for value in partitions)
            )

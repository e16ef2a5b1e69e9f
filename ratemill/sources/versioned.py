"""Merge-on-read tables. Updates are appended, so their cost depends on the number of changed rows, not their age."""

import uuid
from collections.abc import Callable, Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField

from ratemill.functions.dates import ALL_DAYS, DateRange, is_in_dates, utc_now
from ratemill.operators.versions import VERSION_ORDER, compact_versions, latest_version
from ratemill.session import write_settings
from ratemill.sources.paths import find_any_file, delete_owned_dir, make_dirs, list_dir
from ratemill.sources.tables import MONTH, Table

VERSION_COLUMNS = (
    "version timestamp, insert_id bigint, withdrawn boolean, rows_dropped bigint"
)

# Compaction markers: _COMPLETE once all months are staged, _FINISHED once they are copied back to the table location.
_COMPLETE, _FINISHED = "_COMPLETE", "_FINISHED"

# A date range, or a collection of dates that each select their whole month.
Days = DateRange | Collection[date]


class VersionedTable(Table):
    """A table partitioned by month in which the latest version of each key is the current row.

    A key is deleted by appending a `withdrawn` tombstone. `insert_id` breaks version ties between imported rows, and
    `rows_dropped` records how many rows of the key the last compaction removed. Keys must be unique within a write.
    """

    def history(self, days: Days = ALL_DAYS) -> DataFrame:
        """Return all stored versions of the rows dated within `days`. A rebuild leaves one version per key."""
        return self._stored_within(days).drop(MONTH)

    def read(self, days: DateRange = ALL_DAYS) -> DataFrame:
        """Return the current row for each key dated within `days`. Call this again after each write.

        Only months written more than once since their last rebuild or compaction need a shuffle to deduplicate
        versions. The remaining months, usually most of the table, are scanned directly.
        """
        stored_df = self._stored_within(days)
        if self.layout.monthly_by not in self.layout.key:
            return self._current(stored_df)
        needs_dedup = F.col(MONTH).isin(_find_uncompacted_months(stored_df))
        return self._live(stored_df.where(~needs_dedup)).union(
            self._current(stored_df.where(needs_dedup))
        )

    def declare_view(self) -> None:
        """Create the `<table>_current` view, which exposes only each key's current row to SQL users and dashboards."""
        key = ", ".join(self.layout.key)
        columns = ", ".join(self.schema.names)
        order_by = ", ".join(f"{name} DESC" for name in VERSION_ORDER)
        self.spark.sql(f"""
            CREATE OR REPLACE VIEW {self.name}_current AS
            SELECT {columns}
            FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) AS age FROM {self.name})
            WHERE age = 1 AND NOT withdrawn""")

    def written_at(self, version: datetime) -> DataFrame:
        """Return the rows written at `version` with their version column, excluding tombstones."""
        df = self.history().where((F.col("version") == version) & ~F.col("withdrawn"))
        return df.select(*self.schema.names, "version")

    def import_history(self, history_df: DataFrame) -> None:
        """Append rows that already have a `version` and an `insert_id`."""
        self._finish_compaction()
        self.append(
            history_df.withColumns(
                {"withdrawn": F.lit(False), "rows_dropped": F.lit(None)}
            )
        )

    def upsert(
        self, df: DataFrame, days: Days = ALL_DAYS, prepartitioned: bool = False
    ) -> datetime:
        """Append rows under a new version and return that version. Pass their `days` to avoid scanning other months.

        Set `prepartitioned` to skip a shuffle if `df` is already range- or hash-partitioned by the key.
        """
        version = self._begin_write(days)
        df = _with_version_columns(df, version, withdrawn=F.lit(False))
        if prepartitioned:
            self._insert(self._conformed(df), overwrite=False)
        else:
            self.append(df)
        return version

    def sync(
        self, df: DataFrame, days: Days, scope_filter: Callable[[DataFrame], DataFrame]
    ) -> datetime:
        """Sync a subset of the table to `df`, writing only changed rows and tombstones for deleted keys.

        `scope_filter` selects the subset, by key columns, from the stored rows dated within `days`.
        """
        if not self.partitions():
            return self.upsert(df)
        key = list(self.layout.key)
        version = self._begin_write(days)
        values = F.struct(
            *(
                F.col(field.name).cast(field.dataType).alias(field.name)
                for field in self._value_fields()
            )
        )
        new_df = df.select(*key, values.alias("new"))
        old_df = self._current(scope_filter(self.history(days))).select(
            *key, values.alias("old")
        )
        changes = new_df.join(old_df, key, "full").where(
            ~F.col("new").eqNullSafe(F.col("old"))
        )
        self.append(
            _with_version_columns(
                changes.select(*key, "new", "new.*"),
                version,
                withdrawn=F.col("new").isNull(),
            )
        )
        return version

    def rebuild(self, df: DataFrame, prepartitioned: bool = False) -> datetime:
        """Overwrite the whole table. Files within each partition are sorted and cover non-overlapping key ranges.

        Set `prepartitioned` to skip a shuffle if `df` is already range-partitioned by the key.
        """
        version = self._begin_write()
        df = self._conformed(_with_version_columns(df, version, withdrawn=F.lit(False)))
        self._overwrite(
            self.partitions(),
            df if prepartitioned else df.repartitionByRange(MONTH, *self.layout.key),
        )
        return version

    def compact(self) -> None:
        """Remove superseded rows and tombstones from updated months. Readers see the same data throughout.

        Compacted months are written to a staging directory, and the catalog points there only once all are complete.
        The original directories, which have no readers meanwhile, are then overwritten from staging. After a crash,
        the table uses the staged copy if it is complete and the old files otherwise. The next write completes recovery.
        """
        self._finish_compaction()
        key_includes_date = self.layout.monthly_by in self.layout.key
        months = (
            set(map(str, _find_uncompacted_months(self._stored())))
            if key_includes_date
            else self.partitions()
        )
        if not months:
            return
        staging_dir = f"{self.location}_compactions/{uuid.uuid4().hex}"
        compacted_df = compact_versions(
            self.read_partitions(months).drop(MONTH), self.layout.key
        )
        self._write_months(
            self._conformed(compacted_df.where(~F.col("withdrawn"))), staging_dir
        )
        for entry in (*(f"{MONTH}={month}" for month in months), _COMPLETE):
            make_dirs(self.spark, f"{staging_dir}/{entry}")
        self._finish_compaction()
        delete_owned_dir(self.spark, f"{staging_dir}/{_COMPLETE}")
        delete_owned_dir(self.spark, staging_dir)

    def _declare(self) -> None:
        super()._declare()
        for staging_dir in self._unfinished_copies():
            self._point(self._months_in(staging_dir), staging_dir)

    def _unfinished_copies(self) -> list[str]:
        """Return any staging directory that is complete but not yet copied back, which readers must use."""
        root = f"{self.location}_compactions"
        dirs = {
            name: list_dir(self.spark, f"{root}/{name}")
            for name in list_dir(self.spark, root)
        }
        return [
            f"{root}/{name}"
            for name, entries in dirs.items()
            if _COMPLETE in entries and _FINISHED not in entries
        ]

    def _finish_compaction(self) -> None:
        """Point partitions at the staged copy, overwrite the original directories from it, then point them back."""
        for staging_dir in self._unfinished_copies():
            months = self._months_in(staging_dir)
            self._point(months, staging_dir)
            self._write_months(
                self.spark.read.schema(self._stored().schema).parquet(staging_dir),
                self.location,
            )
            for month in months:
                if not find_any_file(self.spark, f"{staging_dir}/{MONTH}={month}"):
                    self._stored().drop(MONTH).limit(0).write.mode("overwrite").parquet(
                        self._folder(month)
                    )
            self._point(months, self.location)
            make_dirs(self.spark, f"{staging_dir}/{_FINISHED}")

    def _months_in(self, staging_dir: str) -> list[str]:
        return [
            name.partition("=")[2]
            for name in list_dir(self.spark, staging_dir)
            if name.startswith(f"{MONTH}=")
        ]

    def _point(self, months: list[str], root: str) -> None:
        for month in months:
            partition_spec = f"PARTITION ({MONTH} = '{date.fromisoformat(month)}')"
            for clause in (
                f"ADD IF NOT EXISTS {partition_spec}",
                f"{partition_spec} SET",
            ):
                self.spark.sql(
                    f"ALTER TABLE {self.name} {clause} LOCATION {{to}}",
                    to=f"{root}/{MONTH}={month}",
                )
        self.spark.catalog.refreshTable(self.name)

    def _write_months(self, df: DataFrame, root: str) -> None:
        sort_columns = (MONTH, *self.layout.key)
        writer = (
            df.repartitionByRange(*sort_columns)
            .sortWithinPartitions(*sort_columns)
            .write.partitionBy(MONTH)
        )
        with write_settings(self.spark):
            writer.mode("overwrite").option(
                "partitionOverwriteMode", "dynamic"
            ).parquet(root)

    def _stored_columns(self) -> str:
        return f"{self.layout.columns}, {VERSION_COLUMNS}, {MONTH} date"

    def _stored_within(self, days: Days) -> DataFrame:
        if not isinstance(days, DateRange):
            return self._stored().where(
                is_in_dates(MONTH, {day.replace(day=1) for day in days})
            )
        months = DateRange(days.start and days.start.replace(day=1), days.end)
        return self._stored().where(
            months.covers(MONTH) & days.covers(self.layout.monthly_by)
        )

    def _value_fields(self) -> list[StructField]:
        return [field for field in self.schema if field.name not in self.layout.key]

    def _current(self, history_df: DataFrame) -> DataFrame:
        return self._live(latest_version(history_df, self.layout.key, VERSION_ORDER))

    def _live(self, latest_df: DataFrame) -> DataFrame:
        return latest_df.where(~F.col("withdrawn")).select(*self.schema.names)

    def _begin_write(self, days: Days = ALL_DAYS) -> datetime:
        """Return a new version: the current time, or the second after the latest version if that is in the future."""
        self._finish_compaction()
        now = utc_now()
        if not self.partitions():
            return now
        future_df = self._stored_within(days).where(F.col("version") >= now)
        (max_epoch,) = future_df.agg(F.unix_seconds(F.max("version"))).first()
        return (
            now
            if max_epoch is None
            else datetime.fromtimestamp(max_epoch, UTC) + timedelta(seconds=1)
        )


def _with_version_columns(
    df: DataFrame, version: datetime, withdrawn: Column
) -> DataFrame:
    return df.withColumns(
        {
            "version": F.lit(version),
            "insert_id": F.lit(None),
            "withdrawn": withdrawn,
            "rows_dropped": F.lit(None),
        }
    )


def _find_uncompacted_months(stored_df: DataFrame) -> list[date]:
    """Return the months that may contain duplicate keys: those not produced by a single write or compaction."""
    is_single_write = (F.min("version") == F.max("version")) & (
        F.count("insert_id") == 0
    )
    is_compacted = F.count("rows_dropped") == F.count("*")
    months = stored_df.groupBy(MONTH).agg(
        (is_single_write | is_compacted).alias("settled")
    )
    return [month for month, is_deduplicated in months.collect() if not is_deduplicated]

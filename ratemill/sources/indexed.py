"""Daily rate tables with a calendar index for looking up each series' dates without scanning daily partitions."""

from functools import cached_property

from pyspark.sql import DataFrame

from ratemill.functions.dates import is_in_dates
from ratemill.operators.changes import (
    CALENDAR_SCHEMA,
    build_series_calendar,
    remove_calendar_days,
)
from ratemill.schemas import SERIES_KEY
from ratemill.sources.paths import path_exists
from ratemill.sources.tables import MONTH, TableLayout, Table


class IndexedRates(Table):
    """A rate table partitioned by day, with a companion index table built by `build_series_calendar`.

    The calendar is built on first access. After that, each write recomputes the entries for the days it affects. If a
    job fails between the write and the calendar update, rerunning it restores consistency.
    """

    def calendar(self) -> DataFrame:
        """Return the days that have a rate, for each series and month."""
        if not self._calendar.partitions():
            self._calendar.overwrite_partitions(build_series_calendar(self.read()))
        return self._calendar.read()

    @cached_property
    def _calendar(self) -> Table:
        layout = TableLayout(CALENDAR_SCHEMA, SERIES_KEY, partition_by=MONTH)
        return Table(
            self.spark, f"{self.name}_calendar", f"{self.location}_calendar", layout
        )

    def _after_write(self, written_df: DataFrame) -> None:
        if (
            not path_exists(self.spark, f"{self.location}_calendar")
            or not self._calendar.partitions()
        ):
            return
        days = [day for (day,) in written_df.select("rate_date").distinct().collect()]
        months = self._calendar.partitions() & {
            day.replace(day=1).isoformat() for day in days
        }
        unchanged_df = remove_calendar_days(
            self._calendar.read_partitions(months), days
        )
        updated_df = build_series_calendar(
            self.read().where(is_in_dates("rate_date", days)), unchanged_df
        )
        self._calendar.replace_partitions(months, updated_df)

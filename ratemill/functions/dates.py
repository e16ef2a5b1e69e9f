"""Date ranges and calendar expressions, all independent of the session time zone."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta
from typing import Self

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400


@dataclass(frozen=True)
class DateRange:
    """An inclusive date range from `start` to `end`. A bound of None leaves that side unbounded."""

    start: date | None = None
    end: date | None = None

    def __post_init__(self) -> None:
        if self.start and self.end and self.start > self.end:
            raise ValueError(
                f"The range starts on {self.start}, after its end on {self.end}."
            )

    @classmethod
    def of(cls, date_or_range: date | Self) -> Self:
        """Convert a date to a single-day range, or return an existing range unchanged."""
        return (
            cls(date_or_range, date_or_range)
            if isinstance(date_or_range, date)
            else date_or_range
        )

    @classmethod
    def lookback(cls, day: date, lookback_days: int) -> Self:
        """Return the range covering `day` and the preceding `lookback_days` days."""
        return cls(day - timedelta(lookback_days), day)

    @classmethod
    def week_of(cls, day: date) -> Self:
        """Return the Monday-to-Sunday week containing `day`."""
        monday = day - timedelta(day.weekday())
        return cls(monday, monday + timedelta(6))

    def covers(self, date_col: str) -> Column:
        """Build a filter for this range. Literal bounds allow partition pruning and pushdown to files and databases."""
        start_filter = F.col(date_col) >= self.start if self.start else F.lit(True)
        return (
            start_filter & (F.col(date_col) <= self.end) if self.end else start_filter
        )


ALL_DAYS = DateRange()


def is_in_dates(date_col: str, dates: Collection[date]) -> Column:
    """Build an IN filter on date literals, which allows partition pruning.

    Using a single SQL string keeps the expression fast to build for hundreds of dates.
    """
    date_literals = ", ".join(f"DATE '{day.isoformat()}'" for day in dates)
    return F.expr(f"{date_col} IN ({date_literals})") if dates else F.lit(False)


def utc_now() -> datetime:
    """Return the current UTC time.

    Jobs call this once and pass the result as a literal, so retried tasks write the same timestamp.
    """
    return datetime.now(UTC)


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def week_start(date_col: Column | str) -> Column:
    """Return the Monday of a date's week."""
    return F.trunc(date_col, "week")


def week_end(date_col: Column | str) -> Column:
    """Return the Sunday of a date's week."""
    return F.date_add(week_start(date_col), 6)


def is_weekend(date_col: Column | str) -> Column:
    """Return whether a date is a Saturday or Sunday."""
    return F.weekday(date_col) >= 5


def month_start(date_col: Column | str) -> Column:
    """Return the first day of a date's month."""
    return F.trunc(date_col, "month")


def feed_query_string(date_col: Column | str) -> Column:
    """Build the query string that requests a publisher's feed document for a date."""
    return F.concat(F.lit("date_req="), F.date_format(date_col, "dd/MM/yyyy"))


def raw_object_path(date_col: Column | str) -> Column:
    """Build the path where a fetcher stores raw quotes for a date, relative to the source directory."""
    return F.concat(
        F.lit("currencies/date="),
        F.date_format(date_col, "yyyy-MM-dd"),
        F.lit("/currencies.parquet"),
    )

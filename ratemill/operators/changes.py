"""Identify the rows affected by a change to the rate table, so that marts can be refreshed incrementally."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.frames import broadcast_with_dates, checkpoint_df, fits_broadcast
from ratemill.functions.dates import is_in_dates, month_start, week_start
from ratemill.schemas import SERIES_KEY

CALENDAR_SCHEMA = "source_id bigint, char_code string, month date, days bigint"


@dataclass(frozen=True)
class AffectedWeeks:
    """The weeks that contain changed rates, per source or per series."""

    weeks: DataFrame
    days: list[date]

    @classmethod
    def of(cls, changed_rows: DataFrame, key_cols: Sequence[str]) -> Self:
        """Find the distinct weeks in `changed_rows` for each key in `key_cols`."""
        changed_weeks = changed_rows.select(
            *key_cols, week_start("rate_date").alias("week_start_date")
        ).distinct()
        weeks, week_starts = broadcast_with_dates(changed_weeks, "week_start_date")
        return cls(
            weeks,
            [start + timedelta(offset) for start in week_starts for offset in range(7)],
        )

    def select_bars(self, bars: DataFrame) -> DataFrame:
        """Return the rows whose `week_start_date` matches an affected week."""
        return (
            _with_char_code(bars)
            .join(self.weeks, self.weeks.columns, "left_semi")
            .select(*bars.columns)
        )

    def select_rates(self, rates: DataFrame) -> DataFrame:
        """Return all rates in the affected weeks, including unchanged ones."""
        pruned_rates = rates.where(is_in_dates("rate_date", self.days)).withColumn(
            "week_start_date", week_start("rate_date")
        )
        return self.select_bars(pruned_rates).select(*rates.columns)


@dataclass(frozen=True)
class AffectedRanges:
    """The row ranges of each series affected by changes, for windows over the preceding `lookback_rows` rows.

    A row is *due* for recomputation if it changed or is at most `lookback_rows` rows after a change, and it needs that
    many preceding rows as context. Both are looked up in the calendar, so no other dates are scanned, even for sparse
    or new series.
    """

    changed: DataFrame
    masks: DataFrame
    days: list[date]

    @classmethod
    def of(
        cls,
        changed_rows: DataFrame,
        key_cols: Sequence[str],
        calendar: DataFrame,
        lookback_rows: int,
    ) -> Self:
        """Find the ranges around each `rate_date` in `changed_rows`, for all series that match on `key_cols`.

        `calendar` is the output of `build_series_calendar` after the change. Changes within a month are merged into
        one range, from the first changed date to the last.
        """
        change_ranges = changed_rows.groupBy(
            *key_cols, month_start("rate_date").alias("month")
        ).agg(
            F.min("rate_date").alias("first"),
            F.max("rate_date").alias("last"),
            F.bit_or(_day_bit()).alias("changed"),
        )
        change_ranges = checkpoint_df(change_ranges)
        masks = checkpoint_df(
            _compute_day_masks(
                calendar.join(
                    change_ranges.select(*key_cols, "first", "last"), list(key_cols)
                ),
                lookback_rows,
            )
        )
        change_ranges, changed_days = _broadcast_masks_with_dates(
            change_ranges.drop("first", "last"), "changed"
        )
        masks, read_days = _broadcast_masks_with_dates(masks, "read")
        return cls(change_ranges, masks, sorted({*changed_days, *read_days}))

    def with_context(self, rates: DataFrame) -> DataFrame:
        """Return the rates to recompute, flagged by `is_due`, along with their lookback context."""
        pruned_rates = rates.where(is_in_dates("rate_date", self.days)).withColumn(
            "month", month_start("rate_date")
        )
        required_rates = pruned_rates.join(self.masks, [*SERIES_KEY, "month"]).where(
            _has_day("read")
        )
        return required_rates.select(*rates.columns, _has_day("due").alias("is_due"))

    def select(self, df: DataFrame) -> DataFrame:
        """Filter rows derived from rates to those that need recomputing or whose rate may have been deleted."""
        with_month = _with_char_code(df).withColumn("month", month_start("rate_date"))
        with_masks = with_month.join(self.masks, [*SERIES_KEY, "month"], "left")
        with_masks = with_masks.join(
            self.changed, self.changed.drop("changed").columns, "left"
        )
        return with_masks.where(_has_day("due") | _has_day("changed")).select(
            *df.columns
        )


def build_series_calendar(
    rates: DataFrame, other_calendar: DataFrame | None = None
) -> DataFrame:
    """Build a bitmask of `days` with a rate per series and month (day 1 is the lowest bit), merging in `other_calendar`."""
    day_bits = rates.select(
        *SERIES_KEY, month_start("rate_date").alias("month"), _day_bit().alias("days")
    )
    day_bits = (
        day_bits if other_calendar is None else day_bits.unionByName(other_calendar)
    )
    return day_bits.groupBy(*SERIES_KEY, "month").agg(F.bit_or("days").alias("days"))


def remove_calendar_days(calendar: DataFrame, days: Iterable[date]) -> DataFrame:
    """Clear the given days from a calendar and drop any rows left empty."""
    masks = Counter()
    for day in days:
        masks[day.replace(day=1)] |= 1 << (day.day - 1)
    keep_mask = F.coalesce(
        *(F.when(F.col("month") == month, ~mask) for month, mask in masks.items()),
        F.lit(-1)
    )
    return calendar.withColumn("days", F.col("days").bitwiseAND(keep_mask)).where(
        F.col("days") != 0
    )


def _compute_day_masks(
    calendar_with_ranges: DataFrame, lookback_rows: int
) -> DataFrame:
    """Compute bitmasks of the days to scan (`read`) and recompute (`due`) from a calendar joined to its change ranges."""
    day_mask = F.col("days")
    range_window = Window.partitionBy(*SERIES_KEY, "first")

    def count_rows_before(day: Column) -> Column:
        return F.sum(F.bit_count(day_mask.bitwiseAND(_days_before_mask(day)))).over(
            range_window
        )

    # Row indices are zero-based within each series. Rows in [`due_from`, `due_until`) need recomputing.
    indexed = calendar_with_ranges.withColumns(
        {
            "earlier": F.sum(F.bit_count(day_mask)).over(range_window.orderBy("month"))
            - F.bit_count(day_mask),
            "due_from": count_rows_before(F.col("first")),
            "due_until": F.least(
                count_rows_before(F.date_add("last", 1)) + lookback_rows,
                F.sum(F.bit_count(day_mask)).over(range_window),
            ),
        }
    )
    row_offset = F.col("earlier")
    due_from = F.col("due_from")
    due_until = F.col("due_until")
    overlaps = (
        (due_from < due_until)
        & (row_offset < due_until)
        & (row_offset + F.bit_count(day_mask) > due_from - lookback_rows)
    )
    set_bits = F.filter(
        F.lit([1 << bit_index for bit_index in range(31)]),
        lambda bit: day_mask.bitwiseAND(bit) != 0,
    )
    row_index = row_offset + F.col("place")
    daily_rows = indexed.where(overlaps).select(
        "*", F.posexplode(set_bits).alias("place", "bit")
    )
    required_by_month = daily_rows.where(
        (row_index >= due_from - lookback_rows) & (row_index < due_until)
    ).groupBy(*SERIES_KEY, "month")
    return required_by_month.agg(
        F.bit_or("bit").alias("read"),
        F.bit_or(F.when(row_index >= due_from, F.col("bit"))).alias("due"),
    )


def _broadcast_masks_with_dates(
    masks: DataFrame, mask_col: str
) -> tuple[DataFrame, list[date]]:
    """Return the checkpointed masks, with a broadcast hint if they are small enough, and the dates set in any mask."""
    monthly_masks = (
        masks.groupBy("month").agg(F.bit_or(mask_col), F.count("*")).collect()
    )
    days = [
        month + timedelta(bit_index)
        for month, bits, _ in monthly_masks
        for bit_index in range(31)
        if bits >> bit_index & 1
    ]
    return (
        F.broadcast(masks)
        if fits_broadcast(sum(row_count for *_, row_count in monthly_masks))
        else masks
    ), days


def _day_bit() -> Column:
    return F.expr("shiftleft(1L, day(rate_date) - 1)")


def _has_day(mask_col: str) -> Column:
    return F.col(mask_col).bitwiseAND(_day_bit()) != 0


def _days_before_mask(day: Column) -> Column:
    """Return a bitmask of the days in `month` that precede `day`."""
    day_count = F.least(F.greatest(F.datediff(day, "month"), F.lit(0)), F.lit(31))
    return F.call_function("shiftleft", F.lit(1).cast("long"), day_count) - 1


def _with_char_code(df: DataFrame) -> DataFrame:
    """Add `char_code` if it is missing. The marts name this column `currency_code`."""
    return (
        df
        if "char_code" in df.columns
        else df.withColumn("char_code", F.col("currency_code"))
    )

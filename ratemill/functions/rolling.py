"""Window specifications and exact rolling statistics for daily time series.

A series has at most one row per day, so window partition size is bounded by the number of days at any table size.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from ratemill.functions.decimals import exact_square
from ratemill.schemas import SERIES_KEY

# Squares of daily values below this limit can be summed over any date range without int64 overflow.
INT64_SAFE_LIMIT = 2**20

# Within this relative tolerance, floating-point comparison of a score with a threshold is unreliable.
THRESHOLD_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SeriesColumns:
    """The key, date and price column names of a time series table. The price is a decimal with scale 4."""

    key: tuple[str, ...] = SERIES_KEY
    date: str = "rate_date"
    price: str = "rate_per_unit"

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by series key and ordered by date."""
        return Window.partitionBy(*self.key).orderBy(self.date)

    @property
    def so_far(self) -> WindowSpec:
        """A cumulative window from the first row of the series to the current row."""
        return self.window.rowsBetween(Window.unboundedPreceding, 0)

    def previous(self, column: Column | str, offset: int = 1) -> Column:
        """Lag a column by `offset` rows within its series, regardless of date gaps."""
        return F.lag(column, offset).over(self.window)


RATE_SERIES = SeriesColumns()


@dataclass(frozen=True)
class TrailingFrame:
    """A window frame over the last N rows or days of a series, ending at the current row.

    Spark recomputes a sliding frame's aggregate for every row. This class subtracts two cumulative sums instead, so
    the cost is independent of the frame size and the result is exact for integers.
    """

    through_frame: WindowSpec
    before_frame: WindowSpec

    @classmethod
    def of_rows(cls, num_rows: int, series: SeriesColumns = RATE_SERIES) -> Self:
        """Create a frame over the current row and the preceding `num_rows - 1` rows."""
        return cls(
            *(
                series.window.rowsBetween(Window.unboundedPreceding, end)
                for end in (0, -num_rows)
            )
        )

    @classmethod
    def of_days(cls, num_days: int, series: SeriesColumns) -> Self:
        """Create a frame over the current day and the preceding `num_days - 1` days. Dates must be day numbers."""
        return cls(
            *(
                series.window.rangeBetween(Window.unboundedPreceding, end)
                for end in (0, -num_days)
            )
        )

    def count(self, column: Column) -> Column:
        """Count the non-null values in the frame."""
        return F.count(column).over(self.through_frame) - F.count(column).over(
            self.before_frame
        )

    def sum(self, column: Column) -> Column:
        """Sum the non-null values in the frame."""
        total = F.sum(column)
        return total.over(self.through_frame) - F.coalesce(
            total.over(self.before_frame), F.lit(0)
        )


def rolling_median(values: Column, frame: WindowSpec) -> Column:
    """Return the upper median of the non-null values in a small frame, or null if there are none."""
    return F.get(
        F.sort_array(F.collect_list(values).over(frame)),
        F.floor(F.count(values).over(frame) / 2).cast("int"),
    )


def exceeds_threshold(
    score: Column, threshold: float, squared_distance: Column, squared_scale: Column
) -> Column:
    """Return whether the absolute score is strictly greater than `threshold`, or null if the score is null.

    The squared score is the ratio of the integers `squared_distance` and `squared_scale`. Exact arithmetic on them is
    slow, so it is only used for scores within `THRESHOLD_TOLERANCE` of the threshold.
    """
    numerator, denominator = (Fraction(str(threshold)) ** 2).as_integer_ratio()
    margin = F.abs(score) - threshold
    exact_comparison = squared_distance * denominator > squared_scale * numerator
    return F.when(
        F.abs(margin) < threshold * THRESHOLD_TOLERANCE, exact_comparison
    ).otherwise(margin > 0)


@dataclass(frozen=True)
class Moments:
    """Rolling statistics of an integer column, read from the columns that `with_moments` adds with prefix `name`.

    Rounding only happens in the final step, so constant values have a standard deviation of exactly 0 and a score
    equal to a threshold does not exceed it.
    """

    name: str

    def column(self, suffix: str) -> Column:
        """Return the column added by `with_moments` with the given suffix."""
        return F.col(f"{self.name}_{suffix}")

    @property
    def count(self) -> Column:
        """The number of values."""
        return self.column("count")

    @property
    def sum(self) -> Column:
        """The sum of the values."""
        return self.column("sum")

    @property
    def spread(self) -> Column:
        """The population variance times the squared count, an integer stored as a high-precision decimal."""
        sum_of_squares = self.column("narrow_squares") + F.coalesce(
            self.column("wide_squares"), F.lit(0)
        )
        return self.count * sum_of_squares - exact_square(self.sum)

    def mean(self, steps_per_unit: int) -> Column:
        """Return the mean divided by `steps_per_unit`, or null if there are no values."""
        return F.try_divide(self.sum, self.count * steps_per_unit)

    def deviation(self, steps_per_unit: int) -> Column:
        """Return the population standard deviation divided by `steps_per_unit`, or null if there are no values."""
        return F.try_divide(self.column("root_spread"), self.count * steps_per_unit)

    def z_score(self, value: Column) -> Column:
        """Return the z-score of `value`, or null if the standard deviation is 0."""
        return F.try_divide(self._offset(value), self.column("root_spread"))

    def exceeds(self, value: Column, threshold: float) -> Column:
        """Return whether the exact absolute z-score is strictly greater than `threshold`, or null if undefined."""
        return exceeds_threshold(
            self.z_score(value),
            threshold,
            exact_square(self._offset(value)),
            self.spread,
        )

    def _offset(self, value: Column) -> Column:
        return self.count * value - self.sum


def with_moments(
    df: DataFrame, values: Column, frames: Mapping[Moments, TrailingFrame]
) -> DataFrame:
    """Add the moments of the integer column `values` over each frame, in a single pass over the series.

    Squares are summed as int64. The rare values that could overflow are summed separately as high-precision decimals.
    """
    fits_int64 = F.abs(values) < INT64_SAFE_LIMIT
    int64_square = F.when(fits_int64, values * values)
    decimal_square = F.when(~fits_int64, exact_square(values))
    agg_cols = {}
    for moments, frame in frames.items():
        agg_cols[f"{moments.name}_count"] = frame.count(values)
        agg_cols[f"{moments.name}_sum"] = frame.sum(values)
        agg_cols[f"{moments.name}_narrow_squares"] = frame.sum(
            int64_square.otherwise(0)
        )
        agg_cols[f"{moments.name}_wide_squares"] = frame.sum(decimal_square)
    sqrt_cols = {
        f"{moments.name}_root_spread": _sqrt_spread(moments) for moments in frames
    }
    return df.withColumns(agg_cols).withColumns(sqrt_cols)


def _sqrt_spread(moments: Moments) -> Column:
    """Return the square root of the spread, computing the spread in int64 with a decimal fallback on overflow."""
    int64_spread = F.try_multiply(
        moments.count, moments.column("narrow_squares")
    ) - F.try_multiply(moments.sum, moments.sum)
    fast_path_spread = F.when(moments.column("wide_squares").isNull(), int64_spread)
    return F.coalesce(F.sqrt(fast_path_spread), F.sqrt(moments.spread))

"""Return calculations on prices in ticks. Results are null if either price is null or the previous price is zero."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratemill.functions.decimals import (
    PERCENT,
    divide_rounded,
    divide_truncated,
    from_ticks,
)


@dataclass(frozen=True)
class ReturnRule:
    """A rule for quantising returns to integer steps, such as basis points, so their statistics can be exact."""

    steps: Callable[[Column, Column], Column]
    steps_per_pct: int

    def as_pct(self, steps: Column) -> Column:
        """Convert integer steps to a decimal percentage."""
        return from_ticks(steps, PERCENT, self.steps_per_pct)

    def return_pct(self, ticks: Column, previous: Column) -> Column:
        """Compute the return from `previous` to `ticks` as a decimal percentage."""
        return self.as_pct(self.steps(ticks, previous))


def _truncated_return_bps(ticks: Column, previous: Column) -> Column:
    return divide_truncated(ticks * 10_000, previous) - 10_000


def _rounded_return_ppm(ticks: Column, previous: Column) -> Column:
    return divide_rounded((ticks - previous) * 1_000_000, previous)


# The marts truncate the price ratio to four decimal places: 90 to 91.2345 is 1.37%, whereas PRECISE gives 1.3717%.
TRUNCATED = ReturnRule(_truncated_return_bps, steps_per_pct=100)
PRECISE = ReturnRule(_rounded_return_ppm, steps_per_pct=10_000)


def unrounded_return_pct(ticks: Column, previous: Column) -> Column:
    """Compute the percentage return as a double. Only the division rounds, so equal ratios give equal doubles."""
    return F.try_divide((ticks - previous) * 100, previous)


def log_return(ticks: Column, previous: Column) -> Column:
    """Compute the natural logarithm of the price ratio."""
    return F.log(F.try_divide(ticks, previous))

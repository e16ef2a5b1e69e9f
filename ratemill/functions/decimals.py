"""Exact fixed-point arithmetic on prices.

Prices have four decimal places, so each is an integer number of *ticks* of 0.0001. Sums and quotients of ticks are
exact in 64-bit integers, which are also much faster than Spark's high-precision decimals.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

PRICE = "decimal(10,4)"
PERCENT = "decimal(18,4)"
TICKS_PER_UNIT = 10_000


def to_ticks(price: Column) -> Column:
    """Convert a decimal with scale 4 to integer ticks. The intermediate double is lossless for up to 15 digits."""
    return F.rint(price.cast("double") * TICKS_PER_UNIT).cast("long")


def from_ticks(
    ticks: Column, decimal_type: str = PRICE, ticks_per_unit: int = TICKS_PER_UNIT
) -> Column:
    """Convert integer ticks to a decimal."""
    return (ticks * F.lit(Decimal(1) / ticks_per_unit)).cast(decimal_type)


def divide_truncated(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, truncating toward zero. Return null if the divisor is zero."""
    return F.call_function("div", dividend, F.when(divisor != 0, divisor))


def divide_rounded(dividend: Column, divisor: Column) -> Column:
    """Divide two integers, rounding half away from zero. Return null if the divisor is zero."""
    return divide_truncated(dividend * 2, divisor) - divide_truncated(dividend, divisor)


def exact_square(value: Column) -> Column:
    """Square an integer as a decimal with enough precision to avoid overflow."""
    decimal_value = value.cast("decimal(18,0)")
    return decimal_value * decimal_value

"""Market-level statistics per currency and day, aggregated across all sources.

Each (currency, day) group has one row per source, so its size grows with the table. Rates are therefore never
partitioned by that key: they are aggregated first, and the small result is joined back.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

from ratemill.frames import checkpoint_df, get_date_range
from ratemill.functions.dates import utc_date
from ratemill.functions.decimals import TICKS_PER_UNIT, from_ticks, to_ticks
from ratemill.operators.medians import (
    fixed_width_buckets,
    compute_exact_medians,
    log_scale_buckets,
)
from ratemill.operators.quotes import collect_currency_codes
from ratemill.operators.returns import filter_positive_prices
from ratemill.operators.skew import skew_aware_join
from ratemill.schemas import MARKET_DAY_KEY, RATE_KEY

# Tuned to spread the values of a typical market day across a few dozen buckets.
PRICE_BUCKETS = log_scale_buckets(0.002)
DISTANCE_BUCKETS = log_scale_buckets(0.15)
RETURN_BUCKETS = fixed_width_buckets(2e-4)


def compute_market_medians(rates: DataFrame, with_ends: bool = False) -> DataFrame:
    """Compute the `source_count` and exact `median_rate` of positive prices per currency and day.

    `with_ends` adds the min and max price and the lowest source ID quoting each, without an extra scan.
    """
    ticks = to_ticks(F.col("rate_per_unit"))
    extrema = ("min", "max") if with_ends else ()
    medians = compute_exact_medians(
        filter_positive_prices(rates),
        MARKET_DAY_KEY,
        ticks,
        PRICE_BUCKETS,
        "source_id" if extrema else None,
    )
    return medians.select(
        *MARKET_DAY_KEY,
        F.col("value_count").alias("source_count"),
        from_ticks(F.col("twice_median"), "decimal(11,5)", 2 * TICKS_PER_UNIT).alias(
            "median_rate"
        ),
        *(from_ticks(F.col(f"{stat}_value")).alias(f"{stat}_rate") for stat in extrema),
        *(F.col(f"{stat}_owner").alias(f"{stat}_source_id") for stat in extrema),
    )


def compute_market_returns(returns: DataFrame) -> DataFrame:
    """Compute `market_return`, the exact median `log_return` per currency and day. Scans the input twice."""
    medians = compute_exact_medians(
        returns, MARKET_DAY_KEY, F.col("log_return"), RETURN_BUCKETS
    )
    return medians.select(
        *MARKET_DAY_KEY, (F.col("twice_median") / 2).alias("market_return")
    )


def compute_consensus_rates(rates: DataFrame) -> DataFrame:
    """Compute the market median per currency and day, with the min and max positive prices and their sources."""
    return compute_market_medians(rates, with_ends=True)


def find_off_market_rates(
    rates: DataFrame, mad_threshold: int = 6, min_sources: int = 3
) -> DataFrame:
    """Find positive prices more than `mad_threshold` median absolute deviations (MAD) from the daily market median."""
    medians = compute_market_medians(rates).where(F.col("source_count") >= min_sources)
    medians = medians.withColumn(
        "median_half_ticks", to_ticks(F.col("median_rate") * 2)
    )
    deviation_half_ticks = F.abs(
        to_ticks(F.col("rate_per_unit")) * 2 - F.col("median_half_ticks")
    )
    deviations = skew_aware_join(
        filter_positive_prices(rates), medians, MARKET_DAY_KEY
    ).withColumn("distance", deviation_half_ticks)
    median_deviations = compute_exact_medians(
        deviations, MARKET_DAY_KEY, F.col("distance"), DISTANCE_BUCKETS
    )
    mad = from_ticks(F.col("twice_median"), "decimal(12,6)", 4 * TICKS_PER_UNIT)
    return (
        skew_aware_join(deviations, median_deviations, MARKET_DAY_KEY)
        .where(F.col("distance") * 2 > F.col("twice_median") * mad_threshold)
        .select(*RATE_KEY, "rate_per_unit", "median_rate", mad.alias("median_gap"))
    )


def convert_amounts(
    events: DataFrame, rates: DataFrame, currencies: DataFrame
) -> DataFrame:
    """Convert each event's home-currency `value` to every currency, using the market rate as of the date of `ts`.

    Market rates are forward-filled into a daily calendar, which turns the as-of lookup into an equi-join.
    """
    market_rates = checkpoint_df(
        compute_market_medians(rates).select(
            *MARKET_DAY_KEY, F.col("median_rate").alias("market_rate")
        )
    )
    last_day = F.lit(get_date_range(market_rates, "rate_date").end).cast("date")
    next_date = F.lead("rate_date").over(
        Window.partitionBy("char_code").orderBy("rate_date")
    )
    calendar = (
        market_rates.withColumn(
            "valid_to", F.coalesce(F.date_sub(next_date, 1), last_day)
        )
        .withColumn("day", F.explode(F.sequence("rate_date", "valid_to")))
        .drop("valid_to")
    )

    is_tz_aware = isinstance(events.schema["ts"].dataType, TimestampType)
    event_day = utc_date(F.col("ts")) if is_tz_aware else F.col("ts").cast("date")
    event_currencies = events.select(
        "event_id",
        F.when(F.abs("value") < float("inf"), F.col("value")).alias("value"),
        F.when(event_day > last_day, last_day).otherwise(event_day).alias("day"),
        F.explode(
            F.lit(list(collect_currency_codes(currencies))).cast("array<string>")
        ).alias("char_code"),
    )
    return skew_aware_join(
        event_currencies, calendar, ["char_code", "day"], "left"
    ).select(
        "event_id",
        *MARKET_DAY_KEY,
        "market_rate",
        (F.col("value") / F.col("market_rate")).alias("amount"),
    )

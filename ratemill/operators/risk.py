"""Per-series risk metrics that complement the mart's 30-row volatility."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.frames import repartition_by_key
from ratemill.functions.decimals import to_ticks
from ratemill.functions.returns import TRUNCATED, unrounded_return_pct
from ratemill.functions.rolling import (
    RATE_SERIES,
    Moments,
    SeriesColumns,
    TrailingFrame,
    with_moments,
)
from ratemill.operators.returns import (
    compute_truncated_returns,
    filter_positive_prices,
    with_previous_price,
    with_returns,
)
from ratemill.operators.series import collect_series_histories
from ratemill.schemas import SERIES_KEY

DAY_NUMBER_SERIES = SeriesColumns(date="day_no")

# Lower bound on EWMA weights, chosen so that dividing any squared return by it cannot overflow a double.
MIN_WEIGHT = 1e-200


def calendar_volatility(
    rates: DataFrame, spans: Sequence[int] = (7, 30, 90)
) -> DataFrame:
    """Compute the rolling count and population standard deviation of returns for each span of calendar days."""
    returns = with_returns(
        rates.withColumn("day_no", F.unix_date("rate_date")), series=DAY_NUMBER_SERIES
    )
    frames, metric_cols = {}, []
    for days in spans:
        moments = Moments(f"last_{days}")
        frames[moments] = TrailingFrame.of_days(days, DAY_NUMBER_SERIES)
        metric_cols.append(moments.count.cast("int").alias(f"returns_{days}d"))
        metric_cols.append(
            moments.deviation(TRUNCATED.steps_per_pct).alias(f"volatility_{days}d")
        )
    return with_moments(returns, F.col("return_steps"), frames).select(
        *SERIES_KEY, "rate_date", *metric_cols
    )


def max_drawdown(rates: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown in percent, with its peak, trough and recovery dates."""
    day = F.col("rate_date")
    ticks = F.col("ticks")
    peak = F.col("peak")
    drawdown = F.when(
        ticks < peak, F.struct(((ticks - peak) / peak).alias("change"), day, peak)
    )
    with_drawdown = (
        filter_positive_prices(rates)
        .withColumn("ticks", to_ticks(F.col("rate_per_unit")))
        .withColumn("peak", F.max(ticks).over(RATE_SERIES.so_far))
        .withColumn("worst", F.min(drawdown).over(Window.partitionBy(*SERIES_KEY)))
    )
    drawdown_peak = F.col("worst.peak")
    trough_date = F.col("worst.rate_date")
    return with_drawdown.groupBy(*SERIES_KEY).agg(
        F.coalesce(F.min("worst.change") * -100, F.lit(0.0)).alias("drawdown_pct"),
        F.min(F.when(ticks == drawdown_peak, day)).alias("peak_date"),
        F.min(trough_date).alias("trough_date"),
        F.min(F.when((day > trough_date) & (ticks >= drawdown_peak), day)).alias(
            "recovery_date"
        ),
    )


def backtest_value_at_risk(
    rates: DataFrame, history: int = 100, rank: int = 5
) -> DataFrame:
    """Summarize historical VaR breaches per series. VaR is the `rank`-th smallest of the previous `history` returns."""
    steps = F.col("return_steps")
    var_limit = F.col("limit")
    # Slicing one array per series is much cheaper than a sliding window, which rebuilds its list for every row.
    # Returns are never null here; the coalesce marks them non-nullable so Spark can sort them as primitives.
    histories = collect_series_histories(
        compute_truncated_returns(rates), F.coalesce(steps, F.lit(0))
    ).where(F.size("values") > history)
    position = F.col("position")
    backtest = histories.select(
        "*", F.posexplode("values").alias("position", "return_steps")
    ).where(position >= history)
    backtest = backtest.withColumn(
        "limit",
        F.sort_array(F.slice("values", position - history + 1, history))[rank - 1],
    )
    breach = F.when(steps < var_limit, steps)
    return backtest.groupBy(*SERIES_KEY).agg(
        F.count("*").cast("int").alias("tested_days"),
        F.count(breach).cast("int").alias("breaches"),
        TRUNCATED.as_pct(F.max_by(var_limit, position)).alias("last_limit_pct"),
        TRUNCATED.as_pct(F.min(breach)).alias("worst_breach_pct"),
    )


def ewma_volatility(rates: DataFrame, decay: float = 0.94) -> DataFrame:
    """Compute the EWMA volatility of percent returns between positive prices, seeded with the first return.

    The recurrence v = decay * v + (1 - decay) * r^2 becomes a running sum when each term is divided by its power of
    `decay`. Those powers would underflow on a long series, so the exponent resets for each block of rows, and each
    block carries over the previous block's final variance. Older blocks have weights below `MIN_WEIGHT` and are ignored.
    """
    if not 0 < decay < 1:
        raise ValueError("The decay must lie between 0 and 1.")
    block_size = max(int(math.log(MIN_WEIGHT, decay)), 1)
    return_index = F.col("row_no") - 2
    block = F.floor(return_index / block_size)
    offset = return_index % block_size
    weight = F.pow(F.lit(decay), offset)
    term = (
        F.when(return_index == 0, 1.0).otherwise(1 - decay)
        * F.col("return_pct") ** 2
        / weight
    )
    block_window = (
        Window.partitionBy(*SERIES_KEY, block)
        .orderBy("rate_date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    preceding_window = RATE_SERIES.window.rowsBetween(Window.unboundedPreceding, -1)
    previous_block_variance = F.last(
        F.when(offset == block_size - 1, F.col("in_block")), ignorenulls=True
    ).over(preceding_window)
    variance = F.col("in_block") + F.coalesce(
        previous_block_variance * decay * weight, F.lit(0.0)
    )
    return (
        with_previous_price(
            filter_positive_prices(repartition_by_key(rates, SERIES_KEY))
        )
        .where(return_index >= 0)
        .withColumn(
            "return_pct", unrounded_return_pct(F.col("ticks"), F.col("previous_ticks"))
        )
        .withColumn("in_block", F.sum(term).over(block_window) * weight)
        .select(
            *SERIES_KEY,
            "rate_date",
            "return_pct",
            F.sqrt(variance).alias("ewma_volatility"),
        )
    )

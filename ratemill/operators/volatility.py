"""Rolling volatility, z-scores and anomaly flags, computed with a single shuffle and sort by series."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.dates import DateRange
from ratemill.functions.decimals import (
    TICKS_PER_UNIT,
    divide_rounded,
    exact_square,
    from_ticks,
)
from ratemill.functions.returns import TRUNCATED, ReturnRule
from ratemill.functions.rolling import (
    RATE_SERIES,
    Moments,
    SeriesColumns,
    TrailingFrame,
    exceeds_threshold,
    with_moments,
)
from ratemill.operators.returns import with_returns

RETURN_MOMENTS = Moments("returns")


@dataclass(frozen=True)
class Scoring:
    """Anomaly scoring settings. The window frame is measured in rows, not days, and includes the current row."""

    frame_rows: int = 30
    threshold: float = 2
    rule: ReturnRule = TRUNCATED
    series: SeriesColumns = RATE_SERIES

    def __post_init__(self) -> None:
        if self.frame_rows < 2 or self.threshold <= 0:
            raise ValueError(
                "Scoring needs a frame of at least two rows and a positive threshold."
            )

    @property
    def frame_is_full(self) -> Column:
        """Whether a `with_scores` row has a full window frame. Rows with null prices count toward the frame."""
        return F.col("row_no") >= self.frame_rows


MART_SCORING = Scoring()


def with_scores(rates: DataFrame, scoring: Scoring = MART_SCORING) -> DataFrame:
    """Add returns, their `RETURN_MOMENTS`, `z_score` and `anomalous`. The last two are null until the frame is full.

    Also adds `price_count` and `price_sum`, the count and the sum (in ticks) of the prices in the window frame.
    """
    frame = TrailingFrame.of_rows(scoring.frame_rows, scoring.series)
    return_steps = F.col("return_steps")
    ticks = F.col("ticks")
    returns = with_returns(rates, scoring.rule, scoring.series)
    rolling_totals = returns.withColumns(
        {"price_count": frame.count(ticks), "price_sum": frame.sum(ticks)}
    )
    return with_moments(
        rolling_totals, return_steps, {RETURN_MOMENTS: frame}
    ).withColumns(
        {
            "z_score": F.when(
                scoring.frame_is_full, RETURN_MOMENTS.z_score(return_steps)
            ),
            "anomalous": F.when(
                scoring.frame_is_full,
                RETURN_MOMENTS.exceeds(return_steps, scoring.threshold),
            ),
        }
    )


def to_mart_rows(scored_rates: DataFrame, scoring: Scoring = MART_SCORING) -> DataFrame:
    """Filter `with_scores` output to rows with a full window frame and project it to the volatility mart schema."""
    steps_per_pct = scoring.rule.steps_per_pct
    return _select_mart_rows(
        scored_rates,
        scoring,
        rolling_avg_30d=F.try_divide(
            F.col("price_sum"), F.col("price_count") * TICKS_PER_UNIT
        ),
        rolling_volatility_30d=RETURN_MOMENTS.deviation(steps_per_pct),
        rolling_avg_return_30d=RETURN_MOMENTS.mean(steps_per_pct),
        z_score=F.col("z_score"),
        is_anomaly=F.col("anomalous").cast("int"),
    )


def rate_volatility(rates: DataFrame, scoring: Scoring = MART_SCORING) -> DataFrame:
    """Score each return against the rolling mean and population standard deviation, over the full history."""
    return to_mart_rows(with_scores(rates, scoring), scoring)


def compute_incremental_volatility(
    rates: DataFrame, run_date: date, scoring: Scoring = MART_SCORING
) -> DataFrame:
    """Score only the 31 days ending on `run_date`, ignoring earlier history.

    A series without gaps yields two rows. The first uses only 29 returns, so it differs slightly from a full build.
    """
    lookback = DateRange.lookback(run_date, scoring.frame_rows)
    return rate_volatility(rates.where(lookback.covers(scoring.series.date)), scoring)


def compute_level_volatility(
    rates: DataFrame, run_date: date, scoring: Scoring = MART_SCORING
) -> DataFrame:
    """Score the price on `run_date` against its 30-day mean, for each series with a row on all 30 days.

    The score divides a price difference by the volatility of percent returns, so it scales with the price level.
    """
    lookback = DateRange.lookback(run_date, scoring.frame_rows - 1)
    return _select_mart_rows(
        with_scores(rates.where(lookback.covers(scoring.series.date)), scoring),
        scoring,
        rolling_avg_30d=from_ticks(
            divide_rounded(F.col("price_sum"), F.col("price_count"))
        ),
        rolling_volatility_30d=RETURN_MOMENTS.deviation(scoring.rule.steps_per_pct),
        z_score=_level_score(scoring),
        is_anomaly=is_level_anomalous(scoring).cast("int"),
    )


def is_level_anomalous(scoring: Scoring = MART_SCORING) -> Column:
    """Return whether a `with_scores` row's exact price-level score exceeds the threshold, or null if it has none."""
    ticks_per_step = TICKS_PER_UNIT // scoring.rule.steps_per_pct
    squared_distance = exact_square(_level_offset() * RETURN_MOMENTS.count)
    squared_scale = RETURN_MOMENTS.spread * exact_square(
        F.col("price_count") * ticks_per_step
    )
    return exceeds_threshold(
        _level_score(scoring), scoring.threshold, squared_distance, squared_scale
    )


def _level_score(scoring: Scoring) -> Column:
    diff_from_mean = F.try_divide(
        _level_offset(), F.col("price_count") * TICKS_PER_UNIT
    )
    return F.try_divide(
        diff_from_mean, RETURN_MOMENTS.deviation(scoring.rule.steps_per_pct)
    )


def _level_offset() -> Column:
    """Return the price minus its rolling mean, in ticks, multiplied by `price_count`."""
    return F.col("price_count") * F.col("ticks") - F.col("price_sum")


def _select_mart_rows(
    scored_rates: DataFrame, scoring: Scoring, **statistics: Column
) -> DataFrame:
    series = scoring.series
    mart_rows = scored_rates.where(scoring.frame_is_full).select(
        *series.key,
        series.date,
        series.price,
        scoring.rule.as_pct(F.col("return_steps")).alias("daily_return_pct"),
        from_ticks(F.col("ticks") - F.col("previous_ticks"), "decimal(11,4)").alias(
            "daily_return_abs"
        ),
        *(column.alias(name) for name, column in statistics.items()),
    )
    return mart_rows.withColumnRenamed("char_code", "currency_code")

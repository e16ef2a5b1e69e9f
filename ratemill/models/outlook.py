"""Point-in-time features available the day before a rate's date. Predictive models take all their features from here."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.functions.dates import is_weekend
from ratemill.functions.rolling import RATE_SERIES, rolling_median
from ratemill.operators.market import compute_market_medians
from ratemill.operators.skew import skew_aware_join
from ratemill.schemas import MARKET_DAY_KEY, SERIES_KEY

MARGIN_ROWS = 15
ACTIVITY_ROWS = 8


def with_forecast_signals(rates: DataFrame) -> DataFrame:
    """Add features that use only the calendar and prices from earlier dates. All returns are log returns.

    - `last_move`: the series' previous return.
    - `market_move`, `market_unrest`: the market median's previous-day return and its ten-day mean absolute return.
    - `pull`: the return that would restore the series' median margin over the previous day's market. It is large after
      a mistyped price and for sources that lag the market.
    """
    market_window = Window.partitionBy("char_code").orderBy("rate_date")
    market = checkpoint_df(
        compute_market_medians(rates)
        .select(*MARKET_DAY_KEY, F.log("median_rate").alias("level"))
        .withColumn("market_move", F.col("level") - F.lag("level").over(market_window))
        .withColumn(
            "market_unrest",
            F.avg(F.abs("market_move")).over(market_window.rowsBetween(-9, 0)),
        )
    )
    lagged_market = market.withColumn(
        "rate_date", F.date_add("rate_date", 1)
    ).withColumnRenamed("level", "eve_level")
    market_features = market.select(*MARKET_DAY_KEY, "level").join(
        lagged_market, list(MARKET_DAY_KEY), "full"
    )

    log_price = F.col("log_price")
    previous_log_price = F.col("last_price")
    log_return = F.col("move")
    margin = rolling_median(
        log_price - F.col("level"), RATE_SERIES.window.rowsBetween(-MARGIN_ROWS, -1)
    )
    return (
        skew_aware_join(rates, market_features, MARKET_DAY_KEY, "left")
        .withColumn("log_price", F.log("rate_per_unit"))
        .withColumns({"last_price": RATE_SERIES.previous(log_price), "margin": margin})
        .withColumns(
            {
                "move": log_price - previous_log_price,
                "pull": F.col("eve_level") + F.col("margin") - previous_log_price,
            }
        )
        .withColumn("last_move", RATE_SERIES.previous(log_return))
        .fillna({"last_move": 0, "market_move": 0, "market_unrest": 0, "pull": 0})
    )


def with_activity(outlook: DataFrame) -> DataFrame:
    """Add `weekend` and `activity`, the fraction of recent days of the same type (weekday or weekend) with a price change.

    This re-sorts each series, so it is cheapest to apply after all other window functions.
    """
    day_type_window = (
        Window.partitionBy(*SERIES_KEY, "weekend")
        .orderBy("rate_date")
        .rowsBetween(-ACTIVITY_ROWS, -1)
    )
    activity = F.coalesce(
        F.avg((F.col("move") != 0).cast("int")).over(day_type_window), F.lit(0.5)
    )
    return outlook.withColumn("weekend", is_weekend("rate_date")).withColumn(
        "activity", activity
    )


def clamp(value: Column, bound: float) -> Column:
    """Clamp a non-null value to the range from `-bound` to `bound`."""
    return F.greatest(F.lit(-bound), F.least(value, F.lit(bound)))

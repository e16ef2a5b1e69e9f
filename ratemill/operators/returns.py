"""Price changes and returns between consecutive rows of a series."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.functions.decimals import to_ticks
from ratemill.functions.returns import PRECISE, TRUNCATED, ReturnRule, log_return
from ratemill.functions.rolling import RATE_SERIES, SeriesColumns
from ratemill.schemas import SERIES_KEY


def filter_positive_prices(rates: DataFrame) -> DataFrame:
    """Keep only rates with a positive unit price."""
    return rates.where(F.col("rate_per_unit") > 0)


def with_previous_price(
    rates: DataFrame, series: SeriesColumns = RATE_SERIES
) -> DataFrame:
    """Add the price in `ticks`, the lagged `previous_ticks` and `previous_date`, and a 1-based `row_no`."""
    return rates.withColumn("ticks", to_ticks(F.col(series.price))).withColumns(
        {
            "previous_ticks": series.previous("ticks"),
            "previous_date": series.previous(series.date),
            "row_no": F.row_number().over(series.window),
        }
    )


def with_returns(
    rates: DataFrame, rule: ReturnRule = TRUNCATED, series: SeriesColumns = RATE_SERIES
) -> DataFrame:
    """Add the `with_previous_price` columns and `return_steps`, the return in integer steps defined by `rule`."""
    steps = rule.steps(F.col("ticks"), F.col("previous_ticks"))
    return with_previous_price(rates, series).withColumn("return_steps", steps)


def compute_truncated_returns(rates: DataFrame) -> DataFrame:
    """Compute truncated returns in basis points as `return_steps`, dropping rows where the return is null."""
    return with_returns(rates).where(F.col("return_steps").isNotNull())


def compute_log_returns(rates: DataFrame) -> DataFrame:
    """Compute `log_return` between consecutive positive prices, dropping the first of each series."""
    with_previous = with_previous_price(filter_positive_prices(rates)).where(
        F.col("previous_ticks").isNotNull()
    )
    return with_previous.withColumn(
        "log_return", log_return(F.col("ticks"), F.col("previous_ticks"))
    )


def compute_one_day_log_returns(rates: DataFrame) -> DataFrame:
    """Compute log returns that span exactly one day, so they are comparable across series."""
    return compute_log_returns(rates).where(
        F.datediff("rate_date", "previous_date") == 1
    )


def daily_returns(rates: DataFrame) -> DataFrame:
    """Compute each rate's signed change and its truncated and precise percent returns relative to the previous row."""
    ticks = F.col("ticks")
    previous_ticks = F.col("previous_ticks")
    return (
        with_previous_price(rates)
        .withColumn("previous_rate", RATE_SERIES.previous("rate_per_unit"))
        .select(
            *SERIES_KEY,
            "rate_date",
            "rate_per_unit",
            "previous_date",
            "previous_rate",
            (F.col("rate_per_unit") - F.col("previous_rate")).alias("return_abs"),
            TRUNCATED.return_pct(ticks, previous_ticks).alias("return_pct"),
            PRECISE.return_pct(ticks, previous_ticks).alias("precise_return_pct"),
        )
    )

"""Queries that profile and audit each series in the rates table."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators import audits, bars, returns, series
from ratemill.queries import RUN_DATE
from ratemill.sources.datasets import read_table


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each rate's change from the previous rate, with both truncated and precise percent returns."""
    return returns.daily_returns(read_table(spark, data_dir, "rates"))


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly, quarterly and yearly OHLC bars, with the period-over-period change in the close."""
    return bars.period_bars(read_table(spark, data_dir, "rates"))


def calendar_filled_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each series with its last valid price to produce one row per calendar day."""
    return series.fill_calendar(read_table(spark, data_dir, "rates"))


def rate_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date gaps in each series, which cause incremental volatility runs to produce no output."""
    return series.find_rate_gaps(read_table(spark, data_dir, "rates"))


def stale_rate_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of seven or more identical prices, which indicate a pegged or stale series."""
    return series.stale_runs(read_table(spark, data_dir, "rates"))


def decimal_slip_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prices that are off by a power of ten for a single day and suggest a corrected price for each."""
    return series.find_decimal_shifts(read_table(spark, data_dir, "rates"))


def lot_size_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the validity periods of each series' lot size, which explain jumps in the quoted lot price."""
    return series.build_lot_size_periods(read_table(spark, data_dir, "rates"))


def rate_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored rates with null or non-positive values, or a unit price inconsistent with the lot price and size."""
    return audits.integrity_problems(read_table(spark, data_dir, "rates"))


def source_freshness(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Report each source's data freshness and the number of days with late-arriving data."""
    sources_df = read_table(spark, data_dir, "feed_sources")
    rates_df = read_table(spark, data_dir, "rates")
    return audits.source_freshness(sources_df, rates_df, run_date)

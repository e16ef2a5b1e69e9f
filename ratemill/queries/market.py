"""Queries that compare rates across sources and currencies."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.operators import bars, market, pairs, trust
from ratemill.sources.datasets import read_table


def consensus_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the consensus rate per currency and day, with the minimum and maximum rates and their sources."""
    return market.compute_consensus_rates(read_table(spark, data_dir, "rates"))


def off_market_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rates that are outliers relative to the same day's consensus rate."""
    return market.find_off_market_rates(read_table(spark, data_dir, "rates"))


def convert_event_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert home-currency event amounts to every tracked currency at the consensus rate as of the event date."""
    return market.convert_amounts(
        *(
            read_table(spark, data_dir, name)
            for name in ("events", "rates", "currencies")
        )
    )


def weekly_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten sources per currency and week by absolute percent change in the weekly close."""
    return bars.weekly_top_movers(read_table(spark, data_dir, "rates"))


def cross_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross rate for each foreign currency pair per source and day."""
    return pairs.compute_cross_rates(read_table(spark, data_dir, "rates"))


def currency_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and hedge ratio of daily returns per source and currency pair."""
    return pairs.compute_currency_correlations(read_table(spark, data_dir, "rates"))


def mirror_source_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group sources that mirror each other's prices and are therefore not independent."""
    return trust.find_mirror_groups(read_table(spark, data_dir, "rates"))


def trailing_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag sources that lag the market by one day, which also delays their anomalies by a day."""
    return trust.find_lagging_sources(read_table(spark, data_dir, "rates"))


def source_trust_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's normalized trust weight based on how closely it tracks the market."""
    return trust.compute_trust_weights(read_table(spark, data_dir, "rates"))

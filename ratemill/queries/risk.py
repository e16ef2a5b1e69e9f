"""Queries on anomalies, volatility and losses."""

from pyspark.sql import DataFrame, SparkSession

from ratemill.functions.returns import PRECISE
from ratemill.operators import anomalies, risk
from ratemill.operators.sketches import estimate_return_quantiles
from ratemill.operators.volatility import Scoring, rate_volatility
from ratemill.sources.datasets import read_table


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count anomalies by currency, month and source kind, with rollup subtotals."""
    return anomalies.summarize_anomalies(
        read_table(spark, data_dir, "rates"),
        read_table(spark, data_dir, "feed_sources"),
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each series' anomalies into episodes so that a volatile period raises only one alert."""
    return anomalies.anomaly_episodes(read_table(spark, data_dir, "rates"))


def market_shock_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days when at least half of a currency's sources are anomalous, indicating a market move, not bad data."""
    return anomalies.find_market_shock_days(read_table(spark, data_dir, "rates"))


def increment_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift between a full volatility build and daily increments, which rescore yesterday from 29 returns."""
    return anomalies.compute_incremental_drift(read_table(spark, data_dir, "rates"))


def anomaly_rule_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement between the three anomaly rules: truncated returns, full-precision returns and price level."""
    return anomalies.compare_rules(read_table(spark, data_dir, "rates"))


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail and central quantiles of daily returns per currency and month, for setting alert thresholds."""
    return estimate_return_quantiles(read_table(spark, data_dir, "rates"))


def precise_volatility_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute volatility mart rows with returns rounded to 0.0001% instead of the mart's truncation to 0.01%."""
    return rate_volatility(read_table(spark, data_dir, "rates"), Scoring(rule=PRECISE))


def calendar_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling volatility over 7, 30 and 90 calendar days instead of the mart's row-based window."""
    return risk.calendar_volatility(read_table(spark, data_dir, "rates"))


def ewma_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exponentially weighted volatility, which reacts quickly and avoids jumps when spikes leave a window."""
    return risk.ewma_volatility(read_table(spark, data_dir, "rates"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' maximum peak-to-trough drawdown and its recovery date."""
    return risk.max_drawdown(read_table(spark, data_dir, "rates"))


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the rolling 95% historical value at risk for each series."""
    return risk.backtest_value_at_risk(read_table(spark, data_dir, "rates"))

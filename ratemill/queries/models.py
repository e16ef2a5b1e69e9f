"""Queries that fit models to the rate history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratemill.functions.dates import DateRange
from ratemill.models import clipping, factors
from ratemill.models.anomaly_chance import predict_anomalies
from ratemill.models.autoregression import fit_autoregression
from ratemill.models.clusters import cluster_series
from ratemill.models.forecast import forecast_next_rates
from ratemill.models.garch import fit_garch
from ratemill.models.neighbours import find_nearest_series, build_return_profiles
from ratemill.models.regimes import label_regimes
from ratemill.models.suspects import rank_outliers
from ratemill.queries import RUN_DATE
from ratemill.sources.datasets import read_table

FORECASTS_FROM = date(2024, 2, 1)
ANOMALY_PREDICTIONS_FROM = date(2024, 1, 1)


def approx_nearest_series(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Find each series' five approximate nearest neighbours over the last 30 days, as fallback sources for outages."""
    return find_nearest_series(
        build_return_profiles(
            read_table(spark, data_dir, "rates"), DateRange.lookback(run_date, 30)
        )
    )


def clipped_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' baseline volatility after removing outliers by iterative sigma clipping."""
    return clipping.compute_clipped_volatility(read_table(spark, data_dir, "rates"))


def return_autoregression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an AR(1) model to each series' returns to measure momentum or mean reversion."""
    return fit_autoregression(read_table(spark, data_dir, "rates"))


def garch_volatility_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model to each series and forecast its next-day volatility."""
    return fit_garch(read_table(spark, data_dir, "rates"))


def volatility_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each rate with a low- or high-volatility regime and a regime-specific alert threshold."""
    return label_regimes(read_table(spark, data_dir, "rates"))


def next_rate_forecast(
    spark: SparkSession, data_dir: str, test_from: date = FORECASTS_FROM
) -> DataFrame:
    """Forecast each price from `test_from` onward using a model trained on earlier dates."""
    return forecast_next_rates(read_table(spark, data_dir, "rates"), test_from)


def next_anomaly_model(
    spark: SparkSession, data_dir: str, test_from: date = ANOMALY_PREDICTIONS_FROM
) -> DataFrame:
    """Predict each rate's anomaly probability from `test_from` onward using a model trained on earlier dates."""
    return predict_anomalies(read_table(spark, data_dir, "rates"), test_from)


def series_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster series by return behaviour to separate pegged, low-volatility and high-volatility series."""
    return cluster_series(read_table(spark, data_dir, "rates"))


def currency_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top three principal components of the currencies' daily market returns."""
    return factors.compute_currency_factors(read_table(spark, data_dir, "rates"))


def suspect_rate_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all stored rates by a learned outlier score for manual review."""
    return rank_outliers(
        read_table(spark, data_dir, "rates"),
        read_table(spark, data_dir, "feed_sources"),
    )

"""Per-series AR(1) model to measure momentum or mean reversion in returns."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.functions.rolling import RATE_SERIES
from ratemill.operators.returns import compute_log_returns
from ratemill.schemas import SERIES_KEY


def fit_autoregression(rates: DataFrame, min_pairs: int = 30) -> DataFrame:
    """Regress each series' log returns on their first lag by least squares and predict the next return."""
    current = F.col("log_return")
    lagged = F.col("earlier")
    pairs = (
        compute_log_returns(rates)
        .withColumn("earlier", RATE_SERIES.previous(current))
        .where(lagged.isNotNull())
    )
    varies = F.min(lagged) < F.max(lagged)
    intercept = F.when(varies, F.regr_intercept(current, lagged))
    slope = F.when(varies, F.regr_slope(current, lagged))
    fitted_df = pairs.groupBy(*SERIES_KEY).agg(
        F.count("*").cast("int").alias("pair_count"),
        intercept.alias("intercept"),
        slope.alias("slope"),
        (intercept + slope * F.max_by(current, "rate_date")).alias("next_return"),
    )
    return fitted_df.where(F.col("pair_count") >= min_pairs)

"""Logistic regression for the probability that a series' next rate is flagged as an anomaly."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.functions.rolling import RATE_SERIES
from ratemill.models.outlook import clamp, with_activity, with_forecast_signals
from ratemill.operators.volatility import MART_SCORING, RETURN_MOMENTS, with_scores
from ratemill.schemas import SERIES_KEY

# Absolute log returns: a negligible move used for smoothing, and the cap on one day's contribution to an average.
TINY_MOVE, LARGE_MOVE = 1e-4, 0.03


def predict_anomalies(rates: DataFrame, test_from: date) -> DataFrame:
    """Train on scored rates before `test_from` and predict the anomaly `probability` of those from that date on.

    If either class is missing from the training set, every prediction is the Laplace-smoothed training anomaly rate.
    """
    features = _build_features()
    features_df = checkpoint_df(
        with_scores(with_forecast_signals(rates))
        .withColumns(_build_history_features())
        .transform(with_activity)
        .where(F.col("z_score").isNotNull())
        .withColumns(features)
        .select(
            *SERIES_KEY,
            "rate_date",
            F.col("anomalous").cast("int").alias("is_anomaly"),
            *features
        )
        .fillna(0, list(features))
    )
    probability = _fit_probability_model(
        features_df.where(F.col("rate_date") < test_from), list(features)
    )
    test_df = features_df.where(F.col("rate_date") >= test_from)
    return test_df.select(
        *SERIES_KEY, "rate_date", "is_anomaly", probability.alias("probability")
    )


def _fit_probability_model(train_df: DataFrame, feature_cols: list[str]) -> Column:
    """Fit the model and return it as a native column expression that Spark compiles with the rest of the query."""
    row_count, anomaly_count = train_df.agg(
        F.count("*"), F.count_if(F.col("is_anomaly") == 1)
    ).first()
    if not 0 < anomaly_count < row_count:
        return F.lit((anomaly_count + 1) / (row_count + 2))
    vectors_df = train_df.select(
        "is_anomaly", array_to_vector(F.array(*feature_cols)).alias("features")
    )
    model = LogisticRegression(
        labelCol="is_anomaly", regParam=1e-3, maxIter=25, tol=1e-4
    ).fit(vectors_df)
    weights = zip(feature_cols, model.coefficients.toArray().tolist(), strict=True)
    log_odds = model.intercept + sum(F.col(name) * weight for name, weight in weights)
    return 1 / (1 + F.exp(-log_odds))


def _build_history_features() -> dict[str, Column]:
    abs_return = F.when(F.col("move") != 0, F.abs(clamp(F.col("move"), LARGE_MOVE)))
    return {
        "last_volatility": RATE_SERIES.previous(
            RETURN_MOMENTS.deviation(100 * MART_SCORING.rule.steps_per_pct)
        ),
        "recent_size": F.avg(abs_return).over(RATE_SERIES.window.rowsBetween(-7, -1)),
        "usual_size": F.avg(abs_return).over(
            RATE_SERIES.window.rowsBetween(Window.unboundedPreceding, -1)
        ),
    }


def _build_features() -> dict[str, Column]:
    """Build features with returns scaled by lagged rolling volatility, since anomalies are relative to volatility."""
    scale = F.col("last_volatility") + TINY_MOVE
    activity = F.col("activity")

    def scale_by_volatility(name: str) -> Column:
        return F.least(F.abs(name) / scale, F.lit(4.0))

    def log_ratio(name: str) -> Column:
        return F.log((F.col(name) + TINY_MOVE) / scale)

    return {
        "log_activity": F.log(activity + 0.02),
        "on_weekend": F.col("weekend").cast("double"),
        "on_monday": (F.weekday("rate_date") == 0).cast("double"),
        "expected_pull": activity * scale_by_volatility("pull"),
        "expected_pull_squared": activity * scale_by_volatility("pull") ** 2,
        "last_move_size": scale_by_volatility("last_move"),
        "market_move_size": scale_by_volatility("market_move"),
        "recent_ratio": log_ratio("recent_size"),
        "usual_ratio": log_ratio("usual_size"),
        "market_ratio": activity * log_ratio("market_unrest"),
    }

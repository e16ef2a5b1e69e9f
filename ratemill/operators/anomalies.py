"""Anomaly reports and audits of the anomaly detection rules."""

import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.functions.dates import month_start
from ratemill.functions.returns import unrounded_return_pct
from ratemill.functions.rolling import RATE_SERIES, Moments, TrailingFrame, with_moments
from ratemill.operators.series import with_run_number
from ratemill.operators.volatility import (
    MART_SCORING,
    Scoring,
    is_level_anomalous,
    with_scores,
)
from ratemill.schemas import MARKET_DAY_KEY, SERIES_KEY

# Estimated upper bound on the relative error of a window frame's mean and standard deviation in double precision.
FLOAT_TOLERANCE = 64 * sys.float_info.epsilon


def summarize_anomalies(
    rates: DataFrame, sources: DataFrame, scoring: Scoring = MART_SCORING
) -> DataFrame:
    """Count scored rows and anomalies by currency, month and source kind (`level` 3), rolled up to `level` 0."""
    monthly_counts = (
        _get_scored_rows(rates, scoring)
        .groupBy(*SERIES_KEY, month_start("rate_date").alias("month_start"))
        .agg(
            F.count("*").alias("scored_rows"),
            F.count_if("anomalous").alias("anomalies"),
        )
    )
    dimensions = ("char_code", "month_start", "kind")
    totals = (
        monthly_counts.join(sources.select("source_id", "kind"), "source_id", "left")
        .rollup(*dimensions)
        .agg(
            (len(dimensions) - F.bit_count(F.grouping_id())).alias("level"),
            F.sum("scored_rows").alias("scored_rows"),
            F.sum("anomalies").alias("anomalies"),
        )
    )
    return totals.select("level", *dimensions, "scored_rows", "anomalies")


def anomaly_episodes(
    rates: DataFrame, max_gap_days: int = 5, scoring: Scoring = MART_SCORING
) -> DataFrame:
    """Sessionize each series' anomalies into one row per episode, allowing gaps of up to `max_gap_days`."""
    anomalies = with_scores(rates, scoring).where("anomalous")
    is_within_gap = (
        F.datediff("rate_date", RATE_SERIES.previous("rate_date")) <= max_gap_days
    )
    episodes = (
        with_run_number(anomalies, is_within_gap)
        .groupBy(*SERIES_KEY, "run_no")
        .agg(
            F.min("rate_date").alias("first_date"),
            F.max("rate_date").alias("last_date"),
            F.count("*").cast("int").alias("anomalies"),
            F.count_if(F.col("z_score") > 0).cast("int").alias("rises"),
            F.max(F.abs("z_score")).alias("peak_z"),
        )
    )
    return episodes.drop("run_no")


def find_market_shock_days(
    rates: DataFrame, scoring: Scoring = MART_SCORING
) -> DataFrame:
    """Return the days on which at least two, and at least half, of a currency's scored sources are anomalous."""
    is_anomalous = F.col("anomalous")
    z_score = F.col("z_score")
    daily_counts = (
        _get_scored_rows(rates, scoring)
        .groupBy(*MARKET_DAY_KEY)
        .agg(
            F.count("*").alias("scored_sources"),
            F.count_if(is_anomalous & (z_score > 0)).alias("rising"),
            F.count_if(is_anomalous & (z_score < 0)).alias("falling"),
        )
    )
    anomaly_count = F.col("rising") + F.col("falling")
    return daily_counts.where(
        (anomaly_count >= 2) & (anomaly_count * 2 >= F.col("scored_sources"))
    )


def compute_incremental_drift(
    rates: DataFrame, scoring: Scoring = MART_SCORING
) -> DataFrame:
    """Measure score drift per currency and month when the next day's incremental run rescores with one fewer return."""
    lookback_rows = scoring.frame_rows - 1
    return_steps = F.col("return_steps")
    incremental_moments = Moments("shorter")
    days_spanned = F.datediff(
        "rate_date", RATE_SERIES.previous("rate_date", lookback_rows)
    )
    compared = (
        with_moments(
            with_scores(rates, scoring),
            return_steps,
            {incremental_moments: TrailingFrame.of_rows(lookback_rows)},
        )
        .withColumn("days", days_spanned)
        .withColumn(
            "z_gap", F.abs(F.col("z_score") - incremental_moments.z_score(return_steps))
        )
        .where((F.col("days") == lookback_rows) & F.col("z_gap").isNotNull())
    )
    full_flag = F.col("anomalous")
    incremental_flag = incremental_moments.exceeds(return_steps, scoring.threshold)
    return compared.groupBy(
        "char_code", month_start("rate_date").alias("month_start")
    ).agg(
        F.count("*").alias("compared_rows"),
        F.count_if(incremental_flag & ~full_flag).alias("flags_added"),
        F.count_if(full_flag & ~incremental_flag).alias("flags_lost"),
        F.avg("z_gap").alias("mean_z_gap"),
        F.max("z_gap").alias("max_z_gap"),
    )


def compare_rules(rates: DataFrame, scoring: Scoring = MART_SCORING) -> DataFrame:
    """Count rows per currency and combination of anomaly flags from truncated returns, unrounded returns and price level."""
    window = RATE_SERIES.window.rowsBetween(1 - scoring.frame_rows, 0)
    unrounded_return = F.col("uncut")
    mean = F.col("uncut_mean")
    stddev = F.col("uncut_deviation")
    scored = (
        with_scores(rates, scoring)
        .withColumn(
            "uncut", unrounded_return_pct(F.col("ticks"), F.col("previous_ticks"))
        )
        .withColumns(
            {
                "uncut_mean": F.avg(unrounded_return).over(window),
                "uncut_deviation": F.stddev_pop(unrounded_return).over(window),
            }
        )
        .where(scoring.frame_is_full)
    )
    # Unrounded returns are not integers, so treat a score within rounding error of the threshold as equal to it.
    limit = stddev * scoring.threshold + (stddev + F.abs(mean)) * FLOAT_TOLERANCE
    return scored.groupBy(
        "char_code",
        _anomaly_label(F.col("anomalous")).alias("return_flag"),
        _anomaly_label(
            F.when(stddev > 0, F.abs(unrounded_return - mean) > limit)
        ).alias("precise_flag"),
        _anomaly_label(is_level_anomalous(scoring)).alias("level_flag"),
    ).agg(F.count("*").alias("row_count"))


def _get_scored_rows(rates: DataFrame, scoring: Scoring) -> DataFrame:
    return with_scores(rates, scoring).where(F.col("z_score").isNotNull())


def _anomaly_label(is_anomalous: Column) -> Column:
    return F.coalesce(
        F.get(F.lit(["normal", "anomaly"]), is_anomalous.cast("int")),
        F.lit("undefined"),
    )

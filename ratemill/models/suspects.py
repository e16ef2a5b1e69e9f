"""Rank stored rates by outlier score for manual review.

The score follows empirical-distribution outlier detection (Li et al., 2022). It estimates the distribution of each
signal's strength per source kind, then sums the surprisal, -ln(tail probability), of a rate's signals. A late load
therefore adds little for a source kind that is often late, and no labels or hand-tuned weights are needed.
"""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.frames import broadcast_if_small, checkpoint_df, create_small_df
from ratemill.functions.dates import utc_date
from ratemill.functions.parsing import rate_per_unit
from ratemill.functions.rolling import RATE_SERIES, rolling_median
from ratemill.operators.market import compute_market_medians
from ratemill.operators.skew import skew_aware_join
from ratemill.schemas import MARKET_DAY_KEY, RATE_KEY

SIGNALS = (
    "own_history",
    "other_sources",
    "lot_mismatch",
    "lot_change",
    "load_delay",
    "missing_number",
)
PROFILE_COLUMNS = ("kind", *SIGNALS)

# Strengths are integer log-scale buckets, two per doubling of a signal, capped at this value.
MAX_STRENGTH = 40


def rank_outliers(rates: DataFrame, sources: DataFrame) -> DataFrame:
    """Return each rate with its `outlier_score`, top contributor (`main_signal`) and `suspect_rank`. Ties share a rank.

    Rates with the same source kind and signal strengths share a *profile*. There are far fewer profiles than rates, so
    fitting, scoring and ranking run on profile counts, which avoids a global sort of the rates.
    """
    source_kinds = broadcast_if_small(sources.select("source_id", "kind"))
    signals = checkpoint_df(
        _compute_signal_strengths(rates)
        .join(source_kinds, "source_id", "left")
        .fillna("unknown", "kind")
    )
    profiles = checkpoint_df(
        _score_profiles(checkpoint_df(signals.groupBy(*PROFILE_COLUMNS).count()))
    )
    ranked_profiles = profiles.join(_rank_scores(profiles), "outlier_score")
    return skew_aware_join(signals, ranked_profiles, PROFILE_COLUMNS).select(
        *RATE_KEY, "rate_per_unit", "outlier_score", "main_signal", "suspect_rank"
    )


def _compute_signal_strengths(rates: DataFrame) -> DataFrame:
    price = F.col("rate_per_unit").cast("double")
    nominal = F.col("nominal")
    value = F.col("value")
    market_ratio = price / F.col("median_rate")
    centred_window = RATE_SERIES.window.rowsBetween(-3, 3)
    previous_nominal = F.last(nominal, ignorenulls=True).over(
        RATE_SERIES.window.rowsBetween(Window.unboundedPreceding, -1)
    )
    raw_signals = {
        "own_history": _log_distance_per_mille(
            price, rolling_median(price, centred_window)
        ),
        "other_sources": _log_distance_per_mille(
            market_ratio,
            rolling_median(market_ratio, RATE_SERIES.window.rowsBetween(-7, 7)),
        ),
        "lot_mismatch": _log_distance_per_mille(price, rate_per_unit(value, nominal)),
        "lot_change": (nominal != previous_nominal).cast("int"),
        "load_delay": F.abs(F.datediff(utc_date(F.col("loaded_at")), "rate_date")),
        "missing_number": (price.isNull() | nominal.isNull() | value.isNull()).cast(
            "int"
        ),
    }
    rates_with_medians = skew_aware_join(
        rates, compute_market_medians(rates), MARKET_DAY_KEY, "left"
    )
    return rates_with_medians.select(
        *RATE_KEY,
        "rate_per_unit",
        *(_to_signal_strength(raw_signals[name]).alias(name) for name in SIGNALS)
    )


def _log_distance_per_mille(actual: Column, expected: Column) -> Column:
    """Return the absolute log ratio of two values in thousandths, or infinity if `actual` is zero or negative."""
    return F.when(actual <= 0, float("inf")).otherwise(
        F.abs(F.log(F.try_divide(actual, expected))) * 1000
    )


def _to_signal_strength(raw_signal: Column) -> Column:
    return F.least(
        F.log2(F.coalesce(raw_signal, F.lit(0)) + 1) * 2, F.lit(MAX_STRENGTH)
    ).cast("int")


def _score_profiles(profiles: DataFrame) -> DataFrame:
    """Compute the surprisal of each signal strength per source kind, then sum the surprisals for each profile."""
    strengths = F.map_from_arrays(F.lit(list(SIGNALS)), F.array(*SIGNALS))
    unpivoted = profiles.select("*", F.explode(strengths).alias("signal", "strength"))

    signal_window = Window.partitionBy("kind", "signal")
    tail_count = F.sum("rates").over(signal_window.orderBy(F.desc("strength")))
    surprisals = (
        unpivoted.groupBy("kind", "signal", "strength")
        .agg(F.sum("count").alias("rates"))
        .withColumn("surprise", F.log(F.sum("rates").over(signal_window) / tail_count))
    )

    top_signal = F.max(F.when(F.col("surprise") > 0, F.struct("surprise", "signal")))
    return (
        unpivoted.join(surprisals, ["kind", "signal", "strength"])
        .groupBy(*PROFILE_COLUMNS, "count")
        .agg(
            F.round(F.sum("surprise"), 2).alias("outlier_score"),
            top_signal["signal"].alias("main_signal"),
        )
    )


def _rank_scores(profiles: DataFrame) -> DataFrame:
    """Rank the distinct scores on the driver. Scores have two decimals and stay under 300, so there are at most 30,000."""
    histogram = sorted(
        profiles.groupBy("outlier_score").sum("count").collect(), reverse=True
    )
    ranks = accumulate((rate_count for _, rate_count in histogram), initial=1)
    ranked_scores = [
        (score, rank) for (score, _), rank in zip(histogram, ranks, strict=False)
    ]
    return create_small_df(
        profiles.sparkSession,
        ranked_scores,
        "outlier_score double, suspect_rank bigint",
    )

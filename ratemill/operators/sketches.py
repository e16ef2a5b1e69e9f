"""Approximate data profiling with mergeable, bounded-size sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.functions.dates import month_start
from ratemill.functions.returns import TRUNCATED
from ratemill.operators.returns import compute_truncated_returns

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000

# 2^14 registers take at most 16 kB and have a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_return_quantiles(rates: DataFrame) -> DataFrame:
    """Compute the exact count and approximate quantiles of percent returns across sources, per currency and month."""
    approx_quantiles = F.percentile_approx(
        "return_steps", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    monthly_groups = compute_truncated_returns(rates).groupBy(
        "char_code", month_start("rate_date").alias("month_start")
    )
    quantile_cols = {
        name: TRUNCATED.as_pct(F.col("estimates")[index])
        for index, name in enumerate(QUANTILES)
    }
    monthly_stats = monthly_groups.agg(
        F.count("*").alias("return_count"), approx_quantiles.alias("estimates")
    )
    return monthly_stats.withColumns(quantile_cols).drop("estimates")


def build_daily_quote_sketches(raw: DataFrame) -> DataFrame:
    """Count raw rows and build HyperLogLog sketches of their sources and value strings, per currency and day."""
    # Hash the values first because HLL sketches ignore empty strings.
    price_hash = F.when(F.col("value").isNotNull(), F.xxhash64("value"))
    return (
        raw.where(F.col("char_code").isNotNull())
        .groupBy("char_code", "feed_date")
        .agg(
            F.count("*").alias("quote_rows"),
            F.hll_sketch_agg("source_id", HLL_LG_CONFIG_K).alias("sources"),
            F.hll_sketch_agg(price_hash, HLL_LG_CONFIG_K).alias("prices"),
        )
    )


def build_monthly_quote_profile(sketches: DataFrame) -> DataFrame:
    """Merge daily sketches into row counts and approximate distinct source and price counts per currency and month."""
    return sketches.groupBy(
        "char_code", month_start("feed_date").alias("month_start")
    ).agg(
        F.sum("quote_rows").alias("quote_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("sources")).alias("source_count"),
        F.hll_sketch_estimate(F.hll_union_agg("prices")).alias("price_count"),
    )

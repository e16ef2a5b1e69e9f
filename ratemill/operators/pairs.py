"""Cross rates and correlations for currency pairs within a source.

Pairs are built per source and day, where each tracked currency appears at most once. The number of pairs per group
depends only on the currency list (28 for eight currencies), not on the table size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratemill.operators.returns import compute_one_day_log_returns
from ratemill.schemas import SOURCE_DAY_KEY


def compute_cross_rates(rates: DataFrame) -> DataFrame:
    """Compute cross rates (quote currency units per base unit) for each source, day and currency pair.

    Only rates with a positive lot size and lot price are used. Unit prices are derived from the lot price because
    the stored `rate_per_unit` loses precision for large lots.
    """
    positive_rates = rates.where((F.col("value") > 0) & (F.col("nominal") > 0))
    return _build_currency_pairs(
        positive_rates, F.col("value").cast("double") / F.col("nominal")
    ).select(
        *SOURCE_DAY_KEY,
        F.col("code_a").alias("base_code"),
        F.col("code_b").alias("quote_code"),
        (F.col("a") / F.col("b")).alias("cross_rate"),
    )


def compute_currency_correlations(rates: DataFrame, min_days: int = 30) -> DataFrame:
    """Compute the correlation and beta (slope of b on a) of one-day log returns per source and currency pair."""
    pairs = _build_currency_pairs(
        compute_one_day_log_returns(rates), F.col("log_return")
    )
    moments = pairs.groupBy("source_id", "code_a", "code_b").agg(
        F.count("*").alias("common_days"),
        F.covar_pop("a", "b").alias("covariance"),
        *(
            F.when(F.min(side) < F.max(side), F.var_pop(side)).alias(f"variance_{side}")
            for side in "ab"
        ),
    )
    return moments.where(F.col("common_days") >= min_days).select(
        "source_id",
        "code_a",
        "code_b",
        "common_days",
        F.try_divide(
            "covariance", F.sqrt(F.col("variance_a") * F.col("variance_b"))
        ).alias("correlation"),
        F.try_divide("covariance", "variance_a").alias("beta"),
    )


def _build_currency_pairs(df: DataFrame, value: Column) -> DataFrame:
    """Build currency pairs per source and day, with `code_a` sorted before `code_b` and their values as `a` and `b`."""
    entry = F.struct(F.col("char_code").alias("code"), value.alias("number"))
    daily_entries = df.groupBy(*SOURCE_DAY_KEY).agg(
        F.sort_array(F.collect_list(entry)).alias("sheet")
    )
    later_entries = F.slice("sheet", F.col("position") + 2, F.size("sheet"))
    return (
        daily_entries.select("*", F.posexplode("sheet").alias("position", "first"))
        .select(*SOURCE_DAY_KEY, "first.*", F.inline(later_entries))
        .toDF(*SOURCE_DAY_KEY, "code_a", "a", "code_b", "b")
    )

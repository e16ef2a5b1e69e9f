"""Source reliability analysis: mirror detection, lag detection and trust weights based on deviation from the market."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.functions.dates import week_start
from ratemill.functions.rolling import SeriesColumns
from ratemill.operators.components import connected_components
from ratemill.operators.returns import (
    compute_one_day_log_returns,
    filter_positive_prices,
)
from ratemill.operators.skew import skew_aware_join
from ratemill.schemas import MARKET_DAY_KEY, SERIES_KEY

WEEKDAY_PRICE_COLUMNS = tuple(f"price_{weekday}" for weekday in range(7))
ERROR_FLOOR = 0.001


def find_mirror_groups(rates: DataFrame, min_distinct_prices: int = 5) -> DataFrame:
    """Transitively group sources that quoted the same seven daily prices for a currency in any week.

    Weeks with a missing day, a price below 1 or too few distinct prices are excluded to avoid chance matches.
    Each source is linked only to the lowest matching source ID, which limits the edge count for widely copied weeks.
    """
    daily_prices = [
        F.max(F.when(F.weekday("rate_date") == weekday, F.col("rate_per_unit"))).alias(
            name
        )
        for weekday, name in enumerate(WEEKDAY_PRICE_COLUMNS)
    ]
    weekly_prices = checkpoint_df(
        rates.where(F.col("rate_per_unit") >= 1)
        .groupBy(*SERIES_KEY, week_start("rate_date").alias("week"))
        .agg(*daily_prices)
        .dropna(subset=WEEKDAY_PRICE_COLUMNS)
        .where(
            F.size(F.array_distinct(F.array(*WEEKDAY_PRICE_COLUMNS)))
            >= min_distinct_prices
        )
    )
    join_keys = ["char_code", "week", *WEEKDAY_PRICE_COLUMNS]
    match_stats = weekly_prices.groupBy(join_keys).agg(
        F.min("source_id").alias("lowest"), F.count("*").alias("sources")
    )
    edges = skew_aware_join(
        weekly_prices, match_stats.where(F.col("sources") > 1), join_keys
    ).select("source_id", "lowest")

    roots = connected_components(edges).toDF("source_id", "root")
    mirror_counts = roots.groupBy(F.col("root").alias("group_id")).agg(
        F.count("*").alias("followers")
    )
    sources = rates.select("source_id").distinct().join(roots, "source_id", "left")
    members = sources.select(
        "source_id", F.coalesce("root", "source_id").alias("group_id")
    )
    group_size = F.coalesce("followers", F.lit(0)) + 1
    return skew_aware_join(members, mirror_counts, ["group_id"], "left").select(
        *members.columns, group_size.alias("group_size")
    )


def find_lagging_sources(rates: DataFrame) -> DataFrame:
    """Count each source's daily price moves that match the market direction of the same day and of the previous day.

    The market direction is the majority direction across sources. `trails_market` is true if a source matches the
    previous day more often, and null if it has no moves. The counts give the sample size behind the flag.
    """
    nonzero_returns = compute_one_day_log_returns(rates).where(F.col("log_return") != 0)
    moves = checkpoint_df(
        nonzero_returns.select(
            *SERIES_KEY, "rate_date", F.signum("log_return").alias("direction")
        )
    )
    market_directions = moves.groupBy(*MARKET_DAY_KEY).agg(
        F.signum(F.sum("direction")).alias("same_day")
    )
    series = SeriesColumns(key=("char_code",))
    previous_direction = F.when(
        F.datediff("rate_date", series.previous("rate_date")) == 1,
        series.previous("same_day"),
    )
    counts = (
        skew_aware_join(
            moves,
            market_directions.withColumn("day_before", previous_direction),
            MARKET_DAY_KEY,
        )
        .groupBy("source_id")
        .agg(
            F.count("*").alias("moves"),
            F.count_if(F.col("direction") == F.col("same_day")).alias("with_same_day"),
            F.count_if(F.col("direction") == F.col("day_before")).alias(
                "with_day_before"
            ),
        )
    )
    is_lagging = F.col("with_day_before") > F.col("with_same_day")
    sources = rates.select("source_id").distinct().join(counts, "source_id", "left")
    return sources.withColumn("trails_market", is_lagging).fillna(0, counts.columns[1:])


def compute_trust_weights(
    rates: DataFrame, iterations: int = 10, min_sources: int = 3
) -> DataFrame:
    """Weight sources by their deviation from the market, alternately updating the market levels and the weights.

    A source's error is the mean absolute deviation of its log prices from the market levels, and its weight is
    1 / (error + 0.001)^2. Rates are repartitioned by series once and cached; iterations shuffle only aggregates.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed.")
    prices = filter_positive_prices(rates).select(
        *SERIES_KEY, "rate_date", F.log("rate_per_unit").alias("log_price")
    )
    prices = prices.repartition(*SERIES_KEY).persist()
    try:
        initial_levels = prices.groupBy(*MARKET_DAY_KEY).agg(
            F.avg("log_price").alias("level"), F.count("*").alias("sources")
        )
        weights = _compute_source_weights(prices, initial_levels, min_sources)
        for _ in range(iterations - 1):
            weights = _compute_source_weights(
                prices, _compute_weighted_levels(prices, weights), min_sources
            )
        source_weights = checkpoint_df(
            weights.drop("char_code").dropDuplicates(["source_id"])
        )
    finally:
        prices.unpersist()
    (total_weight,) = source_weights.agg(F.sum("weight")).first()
    weight_share = F.col("weight") / total_weight
    return source_weights.select(
        "source_id", "used_rows", "mean_error", weight_share.alias("weight_share")
    )


def _compute_source_weights(
    prices: DataFrame, market_levels: DataFrame, min_sources: int
) -> DataFrame:
    """Return one row per series with the `used_rows`, `mean_error` and `weight` of its source."""
    joined = skew_aware_join(
        prices, market_levels.where(F.col("sources") >= min_sources), MARKET_DAY_KEY
    )
    errors = joined.groupBy(*SERIES_KEY).agg(
        F.count("*").alias("rows"),
        F.sum(F.abs(F.col("log_price") - F.col("level"))).alias("error"),
    )
    source_window = Window.partitionBy("source_id")
    used_rows = F.sum("rows").over(source_window)
    mean_error = F.sum("error").over(source_window) / used_rows
    source_stats = errors.select(
        *SERIES_KEY, used_rows.alias("used_rows"), mean_error.alias("mean_error")
    )
    return source_stats.withColumn(
        "weight", F.pow(F.col("mean_error") + ERROR_FLOOR, -2)
    )


def _compute_weighted_levels(prices: DataFrame, weights: DataFrame) -> DataFrame:
    weighted_prices = prices.join(weights.hint("shuffle_hash"), list(SERIES_KEY))
    weighted_mean = F.sum(F.col("weight") * F.col("log_price")) / F.sum("weight")
    return weighted_prices.groupBy(*MARKET_DAY_KEY).agg(
        weighted_mean.alias("level"), F.count("*").alias("sources")
    )

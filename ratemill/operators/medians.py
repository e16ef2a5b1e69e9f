"""Exact medians for groups that are too large for a single task."""

from collections.abc import Callable, Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df, fits_broadcast
from ratemill.operators.skew import skew_aware_join

# Approximate upper bound on histogram buckets per group after the first pass.
MAX_BUCKETS = 100_000

# Maps a value to its bucket index. Must be monotonically non-decreasing.
BucketFunction = Callable[[Column], Column]


def fixed_width_buckets(width: float) -> BucketFunction:
    """Return a fixed-width bucket function, suited to values of similar magnitude."""
    return lambda value: F.floor(value / width)


def log_scale_buckets(relative_width: float) -> BucketFunction:
    """Return a log-scale bucket function, suited to non-negative integers of unknown magnitude."""
    return lambda value: F.floor(F.log1p(value) / relative_width)


def compute_exact_medians(
    df: DataFrame,
    key: Sequence[str],
    value: Column,
    bucket_fn: BucketFunction,
    owner_col: str | None = None,
) -> DataFrame:
    """Compute `value_count` (non-null values) and `twice_median` (sum of the two middle values) per non-null key.

    Spark's `median` holds an entire group in one task's memory. Instead, each pass builds a histogram to find the
    bucket containing the median ranks, and the next pass refines only that bucket: by distinct value if it is small,
    otherwise with finer buckets. Every pass aggregates before the shuffle, so no task holds more than a histogram.
    `bucket_fn` is used for the first pass and only affects performance.

    If `owner_col` is set, the same passes also compute each group's `min_value` and `max_value`, plus `min_owner` and
    `max_owner`: the smallest value of that column among the rows with the min and max value, respectively.
    """
    values = df.select(
        *key, value.alias("value"), *([owner_col] if owner_col else [])
    ).where(F.col("value").isNotNull())
    value = F.col("value")
    low = F.col("low")
    high = F.col("high")
    size = F.col("size")
    is_unresolved = F.col("twice_median").isNull()
    in_median_range = value.between(low, high)
    refined_bucket = (
        F.when(~is_unresolved, (2 * value > F.col("twice_median")).cast("int"))
        .when(size <= MAX_BUCKETS, value)
        .otherwise(F.floor((value - low) / (high - low) * MAX_BUCKETS))
    )
    # The first pass finds the min and max. The second finds their owners, so it must also rescan resolved groups.
    extrema, needs_rescan = (
        ({"min": value, "max": -value}, F.lit(True))
        if owner_col
        else ({}, is_unresolved)
    )
    owner_exprs = {
        f"{stat}_owner": F.when(signed_value == F.col(stat), F.col(owner_col))
        for stat, signed_value in extrema.items()
    }
    is_candidate = reduce(
        or_,
        (signed_value == F.col(stat) for stat, signed_value in extrema.items()),
        in_median_range,
    )

    initial_candidates = values.withColumns(
        {"value_count": F.lit(None).cast("long"), "below": F.lit(0), **extrema}
    )
    median_buckets = _find_median_buckets(
        initial_candidates, key, bucket_fn(value), extrema
    )
    large_group_count = True
    while large_group_count:
        median_buckets = checkpoint_df(median_buckets)
        ranges = median_buckets.where(needs_rescan).drop(*owner_exprs)
        group_count, large_group_count = ranges.agg(
            F.count("*"), F.count_if(is_unresolved & (size > MAX_BUCKETS))
        ).first()
        joined = (
            values.join(F.broadcast(ranges), [*key])
            if fits_broadcast(group_count)
            else skew_aware_join(values, ranges, key)
        )
        candidates = joined.where(is_candidate).withColumns(
            {"value": F.when(in_median_range, value), **owner_exprs}
        )
        median_buckets = median_buckets.where(~needs_rescan).unionByName(
            _find_median_buckets(
                candidates, key, refined_bucket, [*extrema, *owner_exprs]
            ),
            allowMissingColumns=True,
        )
    extrema_cols = (
        [
            F.col("min").alias("min_value"),
            (-F.col("max")).alias("max_value"),
            *owner_exprs,
        ]
        if owner_col
        else []
    )
    return median_buckets.select(*key, "value_count", "twice_median", *extrema_cols)


def _find_median_buckets(
    candidates: DataFrame, key: Sequence[str], bucket: Column, min_cols: Collection[str]
) -> DataFrame:
    """Find the range [`low`, `high`] containing each group's median, with `size` values in it and `below` under it.

    `twice_median` is resolved once all values in the range are equal or the two middle values fall in different
    buckets. Each column in `min_cols` is aggregated to its group minimum, including rows whose `value` is null.
    """
    min_aggs = [F.min(name).alias(name) for name in min_cols]
    histogram = candidates.groupBy(*key, "value_count", "below", bucket).agg(
        F.count("value").alias("size"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        *min_aggs,
    )
    # Both window frames share an ordering, so they need only one sort and one pass over the histogram.
    window = Window.partitionBy(*key).orderBy("low")
    running_window, full_window = (
        window.rowsBetween(Window.unboundedPreceding, end)
        for end in (0, Window.unboundedFollowing)
    )
    total = F.col("value_count")
    below = F.col("below")
    size = F.col("size")
    cumulative_histogram = histogram.withColumns(
        {
            "value_count": F.coalesce(total, F.sum(size).over(full_window)),
            "below": below + F.sum(size).over(running_window) - size,
        }
    )
    lower_rank = F.floor((total + 1) / 2)
    upper_rank = F.floor(total / 2) + 1
    is_median_bucket = (below < upper_rank) & (below + size >= lower_rank)
    below, size, low, high = (
        F.when(is_median_bucket, F.col(name))
        for name in ("below", "size", "low", "high")
    )
    is_resolved = (F.count(size) == 2) | (F.min(low) == F.max(high))
    return cumulative_histogram.groupBy(*key, total).agg(
        F.min(below).alias("below"),
        F.sum(size).alias("size"),
        F.min(low).alias("low"),
        F.max(high).alias("high"),
        F.when(is_resolved, F.min(high) + F.max(low)).alias("twice_median"),
        *min_aggs,
    )

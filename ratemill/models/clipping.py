"""Outlier-robust volatility using iterative sigma clipping."""

import math
from bisect import bisect_left, bisect_right
from itertools import accumulate
from operator import mul

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratemill.functions.returns import TRUNCATED
from ratemill.operators.returns import compute_truncated_returns
from ratemill.schemas import SERIES_KEY

CLIP_SCHEMA = "rounds int, kept_returns int, removed_returns int, mean_return double, volatility double"


def compute_clipped_volatility(
    rates: DataFrame, n_sigma: int = 3, min_returns: int = 30
) -> DataFrame:
    """Compute per-series return statistics after clipping at `n_sigma` standard deviations until convergence.

    The iteration count varies by series, so each one's sorted returns (at most one per day) are clipped within a task.
    """
    schema = StructType.fromDDL(CLIP_SCHEMA)
    steps_per_pct = TRUNCATED.steps_per_pct

    @F.pandas_udf(schema)
    def sigma_clip_udf(histories: pd.Series) -> pd.DataFrame:
        results = [
            _sigma_clip(steps.tolist(), n_sigma, steps_per_pct) for steps in histories
        ]
        return pd.DataFrame(results, columns=schema.names)

    return (
        compute_truncated_returns(rates)
        .groupBy(*SERIES_KEY)
        .agg(F.sort_array(F.collect_list("return_steps")).alias("steps"))
        .where(F.size("steps") >= min_returns)
        .select(*SERIES_KEY, sigma_clip_udf("steps").alias("clipped"))
        .select(*SERIES_KEY, "clipped.*")
    )


def _sigma_clip(
    sorted_returns: list[int], n_sigma: int, steps_per_pct: int
) -> tuple[int, int, int, float, float]:
    """Sigma-clip using integer arithmetic scaled by the count, so returns exactly on the threshold are retained.

    Prefix sums are precomputed, so each iteration needs only two binary searches.
    """
    prefix_sums = list(accumulate(sorted_returns, initial=0))
    prefix_square_sums = list(
        accumulate(map(mul, sorted_returns, sorted_returns), initial=0)
    )
    start, end, iterations = 0, len(sorted_returns), 0
    while True:
        count = end - start
        total = prefix_sums[end] - prefix_sums[start]
        scaled_variance = (
            count * (prefix_square_sums[end] - prefix_square_sums[start])
            - total * total
        )
        threshold = math.isqrt(n_sigma**2 * scaled_variance)
        lower = -((threshold - total) // count)
        upper = (total + threshold) // count
        start, end = bisect_left(sorted_returns, lower, start, end), bisect_right(
            sorted_returns, upper, start, end
        )
        if end - start == count:
            scale = count * steps_per_pct
            return (
                iterations,
                count,
                len(sorted_returns) - count,
                total / scale,
                math.sqrt(scaled_variance) / scale,
            )
        iterations += 1

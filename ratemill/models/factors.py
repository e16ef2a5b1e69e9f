"""Common currency factors from principal component analysis (PCA) of daily market returns.

The number of days is bounded, but the number of currencies is not. PCA therefore uses the day-by-day Gram matrix, which
has the same non-zero eigenvalues as the currency-by-currency matrix, and the loadings are computed in Spark.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.frames import broadcast_if_small, checkpoint_df
from ratemill.operators.market import compute_market_returns
from ratemill.operators.returns import compute_one_day_log_returns
from ratemill.schemas import MARKET_DAY_KEY

MIN_VARIANCE_SHARE = 1e-9


def compute_currency_factors(rates: DataFrame, n_components: int = 3) -> DataFrame:
    """Compute each currency's loadings on the top components, using dates on which every currency has a market return.

    Components have unit norm and are signed so that their largest-magnitude loading is positive. Components with
    negligible variance are dropped.
    """
    returns = checkpoint_df(
        compute_one_day_log_returns(rates).select(*MARKET_DAY_KEY, "log_return")
    )
    histories = checkpoint_df(
        _get_complete_histories(checkpoint_df(compute_market_returns(returns)))
    )
    weights, variance_ratios = _compute_day_weights(histories, n_components)

    def compute_loadings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for component, loadings in enumerate(weights @ _centre_returns(batch).T, 1):
                components = np.full(len(loadings), component, np.int32)
                yield pa.record_batch(
                    {
                        "component": components,
                        "char_code": batch["char_code"],
                        "loading": loadings,
                    }
                )

    loadings = checkpoint_df(
        histories.mapInArrow(
            compute_loadings, "component int, char_code string, loading double"
        )
    )
    signs = loadings.groupBy("component").agg(
        F.signum(F.max_by("loading", F.abs("loading"))).alias("sign")
    )
    return loadings.join(broadcast_if_small(signs), "component").select(
        "component",
        "char_code",
        (F.col("loading") * F.col("sign")).alias("loading"),
        F.get(
            F.lit(variance_ratios).cast("array<double>"), F.col("component") - 1
        ).alias("variance_share"),
    )


def _get_complete_histories(market_df: DataFrame) -> DataFrame:
    """Collect each currency's `returns` in date order, keeping only dates present for every currency."""
    currency_count = market_df.select("char_code").distinct().count()
    complete_dates = (
        market_df.groupBy("rate_date").count().where(F.col("count") == currency_count)
    )
    ordered_returns = F.sort_array(
        F.collect_list(F.struct("rate_date", "market_return"))
    )["market_return"]
    aligned_df = market_df.join(
        broadcast_if_small(complete_dates), "rate_date", "left_semi"
    )
    return aligned_df.groupBy("char_code").agg(ordered_returns.alias("returns"))


def _compute_day_weights(
    histories: DataFrame, n_components: int
) -> tuple[np.ndarray, list[float]]:
    """Return the top components' projection weights (centred returns to loadings) and explained variance ratios."""

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for returns in map(_centre_returns, batches):
            products = (returns.T @ returns).ravel()
            yield pa.record_batch(
                {"cell": np.arange(len(products)), "product": products}
            )

    gram_df = (
        histories.mapInArrow(compute_partial_gram, "cell long, product double")
        .groupBy("cell")
        .sum("product")
    )
    flat_gram = gram_df.toArrow().sort_by("cell").column(1).to_numpy()
    n_days = round(len(flat_gram) ** 0.5)
    eigvals, eigvecs = np.linalg.eigh(flat_gram.reshape(n_days, n_days))
    leading = np.flatnonzero(
        (eigvals > 0) & (eigvals >= MIN_VARIANCE_SHARE * eigvals.sum())
    )[::-1][:n_components]
    return (eigvecs[:, leading] / np.sqrt(eigvals[leading])).T, (
        eigvals[leading] / eigvals.sum()
    ).tolist()


def _centre_returns(histories: pa.RecordBatch) -> np.ndarray:
    """Mean-centre each currency's returns. Subtracting the first return beforehand makes constant series exactly 0."""
    returns = histories["returns"].flatten().to_numpy().reshape(histories.num_rows, -1)
    returns = returns - returns[:, :1]
    return returns - returns.mean(axis=1, keepdims=True)

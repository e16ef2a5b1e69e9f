"""Cluster series by return profile to distinguish pegged, low-volatility and high-volatility rates."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df
from ratemill.functions.returns import TRUNCATED
from ratemill.operators.returns import compute_truncated_returns
from ratemill.schemas import SERIES_KEY

SHARE_COLUMNS = ("flat_share", "rise_share", "fall_share")

# Restart k-means if any cluster is empty or the explained variance ratio is below this threshold.
GOOD_FIT_THRESHOLD = 0.7
MAX_STARTS = 8


def build_movement_profiles(rates: DataFrame, min_returns: int = 30) -> DataFrame:
    """Compute the fractions of each series' returns that are zero, above 1% and below -1%."""
    steps = F.col("return_steps")
    one_pct = TRUNCATED.steps_per_pct
    conditions = zip(
        SHARE_COLUMNS, (steps == 0, steps > one_pct, steps < -one_pct), strict=True
    )
    shares = [
        (F.count_if(condition) / F.count("*")).alias(name)
        for name, condition in conditions
    ]
    profiles = (
        compute_truncated_returns(rates)
        .groupBy(*SERIES_KEY)
        .agg(F.count("*").alias("returns"), *shares)
    )
    return profiles.where(F.col("returns") >= min_returns).drop("returns")


def cluster_series(rates: DataFrame, n_clusters: int = 4) -> DataFrame:
    """Assign each series' movement profile a k-means `cluster`, numbered from 0 by descending centroid `flat_share`."""
    profiles = checkpoint_df(build_movement_profiles(rates))
    distinct_profiles = profiles.select(*SHARE_COLUMNS).distinct()
    if distinct_profiles.count() <= n_clusters:
        centroids = [tuple(point) for point in distinct_profiles.collect()]
    else:
        centroids = _fit_centroids(profiles, n_clusters)
    distances = F.array(
        *(
            sum(
                (F.col(name) - value) ** 2
                for name, value in zip(SHARE_COLUMNS, centroid, strict=True)
            )
            for centroid in sorted(centroids, reverse=True)
        )
    ).cast("array<double>")
    return profiles.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def _fit_centroids(profiles: DataFrame, n_clusters: int) -> list[tuple[float, ...]]:
    features_df = VectorAssembler(
        inputCols=list(SHARE_COLUMNS), outputCol="features"
    ).transform(profiles)
    (total_sum_of_squares,) = profiles.agg(
        sum(F.var_pop(name) for name in SHARE_COLUMNS) * F.count("*")
    ).first()
    results = []
    for attempt in range(MAX_STARTS):
        model = KMeans(
            k=n_clusters, seed=attempt, initSteps=2 + attempt, maxIter=100, tol=1e-5
        ).fit(features_df)
        empty_clusters = n_clusters - sum(map(bool, model.summary.clusterSizes))
        cost = model.summary.trainingCost
        results.append(
            (
                empty_clusters,
                cost,
                [tuple(centroid.tolist()) for centroid in model.clusterCenters()],
            )
        )
        if (
            not empty_clusters
            and cost <= (1 - GOOD_FIT_THRESHOLD) * total_sum_of_squares
        ):
            break
    return min(results)[-1]

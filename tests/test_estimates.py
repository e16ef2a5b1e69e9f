"""Test that approximate queries match brute-force results within their stated error bounds."""

import numpy as np
import pandas as pd
import pytest

from ratemill.models.neighbours import find_nearest_series
from ratemill.operators.sketches import QUANTILES
from ratemill.queries import feeds, models, risk
from ratemill.queries.shared_sql import period_start, returns
from tests.helpers import collect_sorted_rows, run_sql


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    sql = f"""
        SELECT char_code, {period_start("month")}, list(CAST(bp AS BIGINT))
        FROM {returns()} WHERE bp IS NOT NULL GROUP BY ALL"""
    approx_rows = collect_sorted_rows(risk.approx_return_quantiles(spark, data_dir))
    for (code, month, count, *estimates), (*key, returns_bp) in zip(
        approx_rows, collect_sorted_rows(run_sql(data_dir, sql)), strict=True
    ):
        assert [code, month, count] == [*key, len(returns_bp)]
        assert estimates == sorted(estimates)
        for quantile, estimate in zip(QUANTILES.values(), estimates, strict=True):
            lower_rank, upper_rank = (
                np.searchsorted(np.sort(returns_bp), int(estimate * 100), side)
                for side in ("left", "right")
            )
            assert (
                lower_rank < upper_rank
                and lower_rank <= (quantile + 0.002) * count + 1
                and upper_rank >= (quantile - 0.002) * count - 1
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = f"""
        SELECT char_code, {period_start("month", "feed_date")}, count(*), count(DISTINCT source_id), count(DISTINCT value)
        FROM raw_quotes WHERE char_code IS NOT NULL GROUP BY ALL"""
    approx_rows = collect_sorted_rows(feeds.approx_distinct_quotes(spark, data_dir))
    for estimate, exact in zip(
        approx_rows, collect_sorted_rows(run_sql(data_dir, sql)), strict=True
    ):
        assert estimate[:3] == exact[:3]
        assert estimate[3:] == pytest.approx(exact[3:], rel=0.05, abs=2)


def check_neighbour_accuracy(neighbours: pd.DataFrame, profiles: pd.DataFrame) -> float:
    """Validate nearest-neighbour results and return the fraction within 10% of the brute-force distance."""
    within_tolerance = []
    for code, group in profiles.sort_values("source_id").groupby("char_code"):
        points, source_ids, k = (
            np.stack(group["profile"]),
            group["source_id"].to_numpy(),
            min(5, len(group) - 1),
        )
        rows = neighbours[neighbours["char_code"] == code].sort_values(
            ["source_id", "distance", "neighbour_source_id"]
        )
        assert rows["source_id"].tolist() == source_ids.repeat(k).tolist()
        assert rows["place"].tolist() == list(range(1, k + 1)) * len(group)
        query_points, neighbour_points = (
            points[source_ids.searchsorted(rows[column])]
            for column in ("source_id", "neighbour_source_id")
        )
        assert rows["distance"].to_numpy() == pytest.approx(
            np.linalg.norm(query_points - neighbour_points, axis=1), abs=1e-9
        )
        exact_distances = np.concatenate(
            [
                np.sort(np.linalg.norm(points - point, axis=1))[1 : k + 1]
                for point in points
            ]
        )
        within_tolerance += list(rows["distance"] <= 1.1 * exact_distances + 1e-9)
    assert (neighbours["source_id"] != neighbours["neighbour_source_id"]).all()
    assert not neighbours.duplicated(
        ["source_id", "char_code", "neighbour_source_id"]
    ).any()
    assert len(within_tolerance) == len(neighbours)
    return np.mean(within_tolerance)


def test_neighbours_are_exact_for_small_inputs(spark, data_dir):
    recent_rates_sql = "(FROM rates WHERE rate_per_unit > 0 AND rate_date BETWEEN DATE '2024-02-12' AND DATE '2024-03-13')"
    sql = f"""
        SELECT source_id, char_code, list(100 * (ratio - 1) ORDER BY rate_date) AS profile
        FROM {returns(recent_rates_sql)} WHERE rn > 1 GROUP BY ALL HAVING count(*) = 30"""
    neighbours_df = models.approx_nearest_series(spark, data_dir)
    assert (
        check_neighbour_accuracy(
            neighbours_df.toPandas(), run_sql(data_dir, sql).to_pandas()
        )
        == 1
    )


def test_neighbours_are_accurate_for_skewed_currency_with_duplicate_profiles(spark):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(3, 30))[rng.integers(3, size=3000)]
    points[1000:] += rng.normal(size=(2000, 30)) * rng.uniform(
        0.05, 0.3, size=(2000, 1)
    )
    points[:1000] = 0
    codes = ["USD"] * 2997 + ["EUR"] * 3
    profiles = pd.DataFrame(
        {"source_id": range(3000), "char_code": codes, "profile": points.tolist()}
    )
    neighbours_df = find_nearest_series(spark.createDataFrame(profiles), block_size=128)
    assert check_neighbour_accuracy(neighbours_df.toPandas(), profiles) >= 0.9


def test_neighbours_are_accurate_per_currency_regardless_of_partitioning(spark):
    points = np.random.default_rng(2).normal(size=(421, 8))
    codes = ["USD"] * 300 + ["EUR"] * 120 + ["GBP"]
    profiles = pd.DataFrame(
        {"source_id": range(421), "char_code": codes, "profile": points.tolist()}
    )
    neighbours_df, multi_partition_df = (
        find_nearest_series(
            spark.createDataFrame(profiles).repartition(n), block_size=40
        )
        for n in (1, 7)
    )
    assert collect_sorted_rows(neighbours_df) == collect_sorted_rows(multi_partition_df)
    for code in ("USD", "EUR"):
        currency_neighbours = neighbours_df.where(
            neighbours_df["char_code"] == code
        ).toPandas()
        assert (
            check_neighbour_accuracy(
                currency_neighbours, profiles[profiles["char_code"] == code]
            )
            >= 0.9
        )

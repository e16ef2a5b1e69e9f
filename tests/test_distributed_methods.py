"""Test that distributed algorithms for large groups match their reference implementations."""

import random
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from ratemill import frames, session
from ratemill.operators import medians, skew
from ratemill.operators.components import connected_components
from ratemill.operators.market import find_off_market_rates
from ratemill.operators.medians import (
    fixed_width_buckets,
    compute_exact_medians,
    log_scale_buckets,
)
from ratemill.operators.revisions import build_quote_revisions
from ratemill.operators.risk import ewma_volatility
from ratemill.operators.trust import find_mirror_groups
from ratemill.queries.feeds_sql import QUOTE_REVISIONS
from ratemill.queries.market_sql import MIRROR_GROUPS, OFF_MARKET_RATES
from ratemill.sources.datasets import read_table
from tests.helpers import (
    add_file,
    assert_same_rows,
    make_df,
    make_quote,
    collect_sorted_rows,
    run_sql,
    series,
)


@pytest.mark.parametrize(
    ("buckets", "lowest"),
    [
        (fixed_width_buckets(1), -40),
        (fixed_width_buckets(7), -40),
        (fixed_width_buckets(10_000), -40),
        (log_scale_buckets(0.3), 0),
    ],
    ids=["fine", "coarse", "single", "widening"],
)
@pytest.mark.parametrize("max_buckets", [medians.MAX_BUCKETS, 3])
def test_exact_medians_are_independent_of_bucketing(
    spark, monkeypatch, buckets, lowest, max_buckets
):
    monkeypatch.setattr(medians, "MAX_BUCKETS", max_buckets)
    rng = random.Random(2)
    groups = {
        size: [rng.randint(lowest, 40) for _ in range(size)]
        for size in (1, 2, 3, 4, 10, 11, 600)
    }
    rows = [
        (key, value) for key, values in groups.items() for value in [*values, None]
    ] + [(0, None)]
    medians_df = compute_exact_medians(
        spark.createDataFrame(rows, "key int, x long"), ["key"], F.col("x"), buckets
    )
    assert collect_sorted_rows(medians_df) == [
        (key, len(values), 2 * statistics.median(values))
        for key, values in groups.items()
    ]

    with_ids_df = spark.createDataFrame(
        [(*row, row_id) for row_id, row in enumerate(rows)],
        "key int, x long, owner int",
    )
    rows_with_extrema = collect_sorted_rows(
        compute_exact_medians(with_ids_df, ["key"], F.col("x"), buckets, "owner")
    )
    for row, median, (key, values) in zip(
        rows_with_extrema, collect_sorted_rows(medians_df), groups.items(), strict=True
    ):
        extrema = min(values), max(values)
        assert row == (
            *median,
            *extrema,
            *(rows.index((key, value)) for value in extrema),
        )


def test_connected_components_handles_long_paths_and_high_degree_nodes(spark):
    path = random.Random(4).sample(range(100), 100)
    edges = [
        *zip(path, path[1:], strict=False),
        *((900, leaf) for leaf in range(500, 800)),
        (1000, 1000),
        (900, 500),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    assert collect_sorted_rows(components_df) == [
        (node, 0) for node in range(1, 100)
    ] + [(node, 500) for node in [*range(501, 800), 900]]


@pytest.mark.parametrize("slice_seconds", [1, 300, 100_000])
def test_time_slicing_high_volume_days_preserves_revisions(
    spark, tmp_path, slice_seconds
):
    rng = random.Random(6)
    random_quotes = [
        make_quote("USD", rng.choice("aaabbc"), minute=rng.randrange(400))
        for _ in range(500)
    ]
    stable_quotes = [
        make_quote("EUR", "a" if minute < 77 else "b", minute=minute)
        for minute in range(150)
    ]
    add_file(
        tmp_path,
        "raw_quotes",
        [
            *random_quotes,
            *stable_quotes,
            make_quote("USD", "a", on=1),
            make_quote("USD", None),
            make_quote(None, "a"),
        ],
    )
    raw_df = read_table(spark, str(tmp_path), "raw_quotes")
    revisions_df = build_quote_revisions(
        raw_df, busy_rows=10, slice_seconds=slice_seconds
    )
    assert_same_rows(revisions_df, run_sql(str(tmp_path), QUOTE_REVISIONS))


def test_ewma_matches_pandas_across_block_boundaries(spark):
    rng = random.Random(8)
    prices = pd.Series([rng.randint(50, 60) for _ in range(700)])
    expected = (100 * prices.pct_change().dropna()).pow(2).ewm(
        alpha=0.9, adjust=False
    ).mean() ** 0.5
    ewma_df = ewma_volatility(make_df(spark, "rates", series(prices)), decay=0.1)
    assert [row[-1] for row in collect_sorted_rows(ewma_df)] == pytest.approx(
        expected.tolist(), rel=1e-9
    )


def test_falls_back_to_shuffle_join_above_broadcast_limit(
    spark, sample_dir, monkeypatch, capsys
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 1)
    with session.scoped_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result_df = find_off_market_rates(read_table(spark, sample_dir, "rates"))
        result_df.explain()
        assert "Broadcast" not in capsys.readouterr().out
        assert_same_rows(result_df, run_sql(sample_dir, OFF_MARKET_RATES))


def test_skew_aware_join_spreads_hot_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 10)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 20)
    skewed_df = spark.range(3000).selectExpr(
        "id", "CASE WHEN id < 1000 THEN 0 WHEN id < 2990 THEN id END AS key"
    )
    lookup_df = spark.range(0, 3000, 2).selectExpr("id AS key", "-id AS found")
    shuffle_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session.scoped_settings(spark, shuffle_join_conf):
        joined_df = skew.skew_aware_join(skewed_df, lookup_df, ["key"], "left")
        assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
        assert (
            max(
                size
                for _, size in joined_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            )
            < 600
        )


def test_salted_joins_preserve_mirror_groups(spark, sample_dir, monkeypatch):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 1)
    assert_same_rows(
        find_mirror_groups(read_table(spark, sample_dir, "rates")),
        run_sql(sample_dir, MIRROR_GROUPS),
    )

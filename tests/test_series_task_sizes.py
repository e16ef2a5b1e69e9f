"""Test that series operators scale task count with row count, keeping per-task memory bounded."""

from pyspark.sql import functions as F

from ratemill import frames
from ratemill.operators.risk import ewma_volatility
from ratemill.operators.series import stale_runs
from tests.helpers import assert_same_rows, day, make_df, series

SOURCES = range(400)


def max_series_per_task(df) -> int:
    by_partition = df.withColumn("task", F.spark_partition_id()).groupBy("task")
    return max(
        count for _, count in by_partition.agg(F.count_distinct("source_id")).collect()
    )


def test_stale_runs_task_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 80)
    runs_df = stale_runs(
        make_df(
            spark,
            "rates",
            [row for source in SOURCES for row in series([1] + [2] * 7, source)],
        )
    )
    assert max_series_per_task(runs_df) <= 25
    assert_same_rows(
        runs_df, [(source, "USD", day(1), day(7), 7, 2, True) for source in SOURCES]
    )


def test_ewma_volatility_task_size_is_bounded(spark, monkeypatch):
    monkeypatch.setattr(frames, "ROWS_PER_TASK", 40)
    rates_df = make_df(
        spark,
        "rates",
        [row for source in SOURCES for row in series([10, 11, None, 11], source)],
    )
    ewma_df = ewma_volatility(rates_df)
    assert max_series_per_task(ewma_df) <= 25
    expected = [(day(1), 10.0, 10.0), (day(3), 0.0, 94**0.5)]
    assert_same_rows(
        ewma_df, [(source, "USD", *row) for source in SOURCES for row in expected]
    )

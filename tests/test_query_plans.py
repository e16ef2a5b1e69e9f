"""Test that physical plans scale: minimal shuffles, pruned scans and no Python UDFs in core operators."""

import re

import pytest
from ratemill.operators import anomalies, quotes, returns, risk, series, volatility
from ratemill.plans.setup import import_rates
from ratemill.sources.datasets import read_table
from tests.helpers import day, make_df, make_rate


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.mark.parametrize(
    "operator",
    [
        returns.daily_returns,
        volatility.rate_volatility,
        anomalies.anomaly_episodes,
        risk.calendar_volatility,
        risk.ewma_volatility,
        risk.max_drawdown,
        risk.backtest_value_at_risk,
        series.stale_runs,
        series.fill_calendar,
    ],
)
def test_series_operators_scan_four_columns_once_and_shuffle_once(
    spark, sample_dir, plan_of, operator
):
    plan = plan_of(operator(read_table(spark, sample_dir, "rates")))
    assert count_nodes(plan, "Exchange") == count_nodes(plan, "Scan") == 1
    assert (
        "ReadSchema: struct<source_id:bigint,rate_date:date,char_code:string,rate_per_unit:decimal(10,4)>"
        in plan
    )
    assert "Python" not in plan


def test_normalize_rates_pushes_down_filters_without_shuffling(
    spark, sample_dir, plan_of
):
    plan = plan_of(quotes.normalize_rates(read_table(spark, sample_dir, "raw_quotes")))
    assert count_nodes(plan, "Exchange") == 0
    assert re.search(r"PushedFilters: .*In\(char_code", plan)


def test_incremental_volatility_prunes_date_partitions(spark, warehouse):
    import_rates(
        warehouse,
        make_df(spark, "rates", [make_rate(offset, 1) for offset in (9, 10, 40, 41)]),
    )
    files = volatility.compute_incremental_volatility(
        warehouse.rates.read(), day(40)
    ).inputFiles()
    assert {file.split("/")[-2] for file in files} == {
        f"rate_date={day(10)}",
        f"rate_date={day(40)}",
    }

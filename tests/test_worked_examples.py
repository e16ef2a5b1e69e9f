"""Tests against hand-calculated results, to catch bugs shared by a query and its reference SQL."""

import math

from ratemill.models.clipping import compute_clipped_volatility
from ratemill.operators.directory import build_currency_directory
from ratemill.operators.market import compute_consensus_rates, convert_amounts
from ratemill.operators.risk import backtest_value_at_risk, max_drawdown
from ratemill.operators.trust import find_lagging_sources, compute_trust_weights
from tests.helpers import (
    assert_same_rows,
    make_timestamp,
    day,
    make_df,
    price,
    make_rate,
    series,
)


def test_max_drawdown_reports_peak_trough_and_recovery(spark):
    rates_df = make_df(
        spark,
        "rates",
        series([100, 90, 120, 60, 110, 120, 100]) + series([1, 2], source=2),
    )
    result_df = max_drawdown(rates_df).select(
        "source_id", "drawdown_pct", "peak_date", "trough_date", "recovery_date"
    )
    assert_same_rows(
        result_df, [(1, 50.0, day(2), day(3), day(5)), (2, 0.0, None, None, None)]
    )


def test_value_at_risk_backtest_counts_breaches(spark):
    # The returns are -10, 0, +10, -20, -20 and -50 percent; each is compared with the minimum of the previous three.
    rates_df = make_df(
        spark, "rates", series([1000, 900, 900, 990, 792, "633.6", "316.8"])
    )
    assert_same_rows(
        backtest_value_at_risk(rates_df, history=3, rank=1),
        [(1, "USD", 3, 2, -20, -50)],
    )


def test_clipping_removes_outlier_masked_by_larger_outlier(spark):
    # There are 30 zero returns, followed by +10 and +900 percent.
    rates_df = make_df(spark, "rates", series([100] * 31 + [110, 1100]))
    assert_same_rows(
        compute_clipped_volatility(rates_df), [(1, "USD", 2, 30, 2, 0.0, 0.0)]
    )


def test_trust_weights_scale_with_inverse_squared_error(spark):
    # The log prices are 0, 0 and 3 ln 2, so the consensus log price is ln 2.
    rates_df = make_df(
        spark,
        "rates",
        [
            make_rate(0, 1, source=1),
            make_rate(0, 1, source=2),
            make_rate(0, 8, source=3),
        ],
    )
    small_error = math.log(2)
    large_error = 2 * math.log(2)
    weights = [
        (error + 0.001) ** -2 for error in (small_error, small_error, large_error)
    ]
    expected = [
        (i + 1, 1, error, weights[i] / sum(weights))
        for i, error in enumerate((small_error, small_error, large_error))
    ]
    assert_same_rows(compute_trust_weights(rates_df, iterations=1), expected)


def test_conversion_uses_median_rate_as_of_event_date(spark):
    rates_df = make_df(
        spark,
        "rates",
        [make_rate(1, 40, source=1), make_rate(1, 60, source=2), make_rate(4, 25)],
    )
    events_df = make_df(
        spark,
        "events",
        [
            (day_offset, make_timestamp(day_offset).replace(tzinfo=None), 100.0)
            for day_offset in (0, 3, 9)
        ],
    )
    result_df = convert_amounts(
        events_df, rates_df, make_df(spark, "currencies", [("USD", None)])
    )
    assert_same_rows(
        result_df,
        [
            (0, "USD", None, None, None),
            (3, "USD", day(1), 50, 2.0),
            (9, "USD", day(4), 25, 4.0),
        ],
    )


def test_lag_detection_reports_every_source(spark):
    market_prices = [10, 11, 10, 11, 10]
    rate_rows = (
        series(market_prices, 1)
        + series(market_prices, 2)
        + series([10, *market_prices[:-1]], 3)
        + series([5, 5, None], 4)
    )
    expected = [
        (1, 4, 4, 0, False),
        (2, 4, 4, 0, False),
        (3, 3, 0, 3, True),
        (4, 0, 0, 0, None),
    ]
    assert_same_rows(find_lagging_sources(make_df(spark, "rates", rate_rows)), expected)


def test_directory_lists_all_codes_and_resolves_numbers_and_names_independently(spark):
    listings = [(1, "840", "USD", "Buck")] * 3 + [
        (2, "840", "USD", "Dollar"),
        (3, None, "USD", "Dollar"),
    ]
    listings += [
        (1, None, "AUD", "Aussie"),
        (1, None, "usd", None),
        (1, "1", None, "none"),
    ]
    raw_quotes = [
        (source_id, day(0), make_timestamp(0), "V", numeric_code, code, "1", name, "1")
        for source_id, numeric_code, code, name in listings
    ]
    result_df = build_currency_directory(
        make_df(spark, "raw_quotes", raw_quotes),
        make_df(spark, "currencies", [("USD", None)]),
    )
    expected = [
        ("USD", "840", "Dollar", 3, True, True),
        ("AUD", None, "Aussie", 1, True, False),
    ]
    assert_same_rows(result_df, [*expected, ("usd", None, None, 1, False, False)])


def test_consensus_min_max_ties_use_lowest_source_id_across_int64_range(spark):
    quotes_by_source = {
        2**63 - 1: "0.0001",
        7: "0.0001",
        -(2**63): "999999.9999",
        -1: "999999.9999",
        3: 5,
    }
    result_df = compute_consensus_rates(
        make_df(
            spark,
            "rates",
            [
                make_rate(0, value, source_id)
                for source_id, value in quotes_by_source.items()
            ],
        )
    )
    assert_same_rows(
        result_df,
        [("USD", day(0), 5, 5, price("0.0001"), price("999999.9999"), 7, -(2**63))],
    )

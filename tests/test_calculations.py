"""Example-based tests for parsing, rounding, OHLC bars and z-scores."""

import statistics
from datetime import date
from decimal import Decimal

import pytest

from ratemill.functions.dates import DateRange
from ratemill.operators.quotes import normalize_rates, get_rejected_quotes
from ratemill.operators.returns import daily_returns
from ratemill.operators.series import find_decimal_shifts
from ratemill.operators.volatility import (
    rate_volatility,
    compute_incremental_volatility,
    compute_level_volatility,
)
from ratemill.session import scoped_settings
from tests.helpers import (
    assert_same_rows,
    day,
    make_df,
    price,
    make_quote,
    collect_sorted_rows,
    series,
)

SPIKE = [10] * 30 + [11]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_quotes_are_parsed_or_rejected_regardless_of_ansi_mode(spark, ansi):
    # The malformed numbers are synthetic test data.
    cases = [
        ("54,3250", "100", price("0.5433")),
        (" -19.8765 ", " 010", price("-1.9877")),
        ("0,00005", "2", price("0.0001")),
        ("999999,99994", "1", price("999999.9999")),
        (None, "1", None),
        ("5", None, None),
        ("1 234,5", "0", "bad_value"),
        ("1,5\n", "1", "bad_value"),
        ("999999,99995", "x", "value_overflow"),
        ("1", "1,0", "bad_nominal"),
        (None, "00", "zero_nominal"),
    ]
    rows = [
        make_quote("USD", value, nominal, source=source_id)
        for source_id, (value, nominal, _) in enumerate(cases)
    ]
    raw_df = make_df(
        spark,
        "raw_quotes",
        rows + [make_quote(code, "oops") for code in ("AUD", "usd", None)],
    )
    with scoped_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        parsed = collect_sorted_rows(
            normalize_rates(raw_df).select("source_id", "rate_per_unit")
        )
        rejected = collect_sorted_rows(
            get_rejected_quotes(raw_df).select("source_id", "reason")
        )
    assert parsed + rejected == [
        (source_id, expected) for source_id, (*_, expected) in enumerate(cases)
    ]


def test_daily_returns_are_truncated_or_rounded(spark):
    rates = [
        row
        for source, next_rate in enumerate([89.9999, 90.0089, 91.2345])
        for row in series([90, next_rate], source)
    ]
    returns_df = daily_returns(
        make_df(spark, "rates", rates + series([0, 1], 3))
    ).dropna(subset="previous_date")
    assert collect_sorted_rows(
        returns_df.select("source_id", "return_pct", "precise_return_pct")
    ) == [
        (0, Decimal("-0.01"), Decimal("-0.0001")),
        (1, 0, Decimal("0.0099")),
        (2, Decimal("1.37"), Decimal("1.3717")),
        (3, None, None),
    ]


def test_week_starts_on_monday_across_year_boundary():
    assert DateRange.week_of(date(2027, 1, 1)) == DateRange(
        date(2026, 12, 28), date(2027, 1, 3)
    )
    with pytest.raises(ValueError, match="after its end"):
        DateRange(day(1), day(0))


def test_volatility_requires_30_rows_and_constant_series_has_null_z_score(spark):
    rates_df = make_df(
        spark,
        "rates",
        [row for length in (29, 30, 31) for row in series([4.2] * length, length)],
    )
    scores_df = rate_volatility(rates_df).select(
        "source_id", "rolling_volatility_30d", "z_score", "is_anomaly"
    )
    assert collect_sorted_rows(scores_df) == [
        (30, 0.0, None, None),
        (31, 0.0, None, None),
        (31, 0.0, None, None),
    ]


def test_spike_is_anomalous_by_return_but_not_by_level(spark):
    rates_df = make_df(spark, "rates", series(SPIKE))
    columns = ("rolling_volatility_30d", "z_score", "is_anomaly")
    by_return = (
        rate_volatility(rates_df)
        .where("daily_return_pct = 10")
        .select(*columns)
        .first()
    )
    by_level = compute_level_volatility(rates_df, day(30)).select(*columns).first()
    assert by_return == pytest.approx((1.795055, 5.385165, 1), abs=1e-6)
    assert by_level == pytest.approx((1.824656, 0.529780, 0), abs=1e-6)


def test_z_score_of_exactly_two_is_not_anomalous(spark):
    rates = [
        row
        for source in range(1, 200)
        for row in series([None] * 24 + [100] * 5 + [100 + source / 100], source)
    ]
    scores_df = (
        rate_volatility(make_df(spark, "rates", rates))
        .select("z_score", "is_anomaly")
        .distinct()
    )
    assert collect_sorted_rows(scores_df) == [(2.0, 0)]


def test_missing_dates_reduce_incremental_volatility_output(spark):
    rates = [
        row
        for gap_days in range(3)
        for row in series(SPIKE, gap_days)
        if not day(10) <= row[1] < day(10 + gap_days)
    ]
    incremental_df = compute_incremental_volatility(
        make_df(spark, "rates", rates), day(30)
    )
    assert collect_sorted_rows(incremental_df.select("source_id", "rate_date")) == [
        (0, day(29)),
        (0, day(30)),
        (1, day(30)),
    ]


def test_returns_whose_squares_overflow_int64_do_not_affect_later_windows(spark):
    prices = ["0.0001", "999999.9999", *[10] * 31]
    volatility_df = rate_volatility(make_df(spark, "rates", series(prices))).select(
        "rate_date", "rolling_volatility_30d"
    )
    returns = [999999999800, -100, *[0] * 30]
    expected = [
        statistics.pstdev(returns[max(end - 30, 0) : end]) for end in range(29, 33)
    ]
    assert [
        volatility for _, volatility in collect_sorted_rows(volatility_df)
    ] == pytest.approx(expected, rel=1e-12, abs=0)


def test_repairs_decimal_shifts_but_not_redenominations(spark):
    rates_df = make_df(
        spark, "rates", series([90, 905, 91, None, 0.92, 92, 9.2, 9.3, 47, 9.3])
    )
    shifts_df = find_decimal_shifts(rates_df).select(
        "rate_date", "places", "repaired_rate"
    )
    assert_same_rows(shifts_df, [(day(1), 1, 90.5), (day(4), -2, 92.0)])

"""Test batch job validation, idempotency, restarts and data corrections."""

import random

import pytest
from ratemill.operators.quotes import get_latest_valid_rates
from ratemill.operators.volatility import rate_volatility
from ratemill.plans import chain, loading, setup
from ratemill.sources.datasets import read_table
from ratemill.sources.warehouse import Warehouse
from tests.helpers import (
    assert_same_rows,
    day,
    make_fetch,
    make_df,
    price,
    make_quote,
    make_rate,
    collect_sorted_rows,
    series,
    make_sheet,
)


def test_setup_quarantines_unknown_currencies_and_is_idempotent(spark, tmp_path):
    rates_df = make_df(
        spark,
        "rates",
        [make_rate(0, 1), make_rate(0, None, code="EUR"), make_rate(0, 3, code="usd")],
    )
    for _ in range(2):
        warehouse = Warehouse(spark, str(tmp_path), "fresh")
        setup.set_up_warehouse(warehouse, setup.default_currencies(spark), rates_df)
        assert collect_sorted_rows(
            spark.sql("SELECT char_code FROM fresh_dwh.rates")
        ) == [("EUR",), ("USD",)]
        assert collect_sorted_rows(warehouse.set_aside_rates.read()) == [
            make_rate(0, 3, code="usd")
        ]
        assert spark.table("fresh_dwh.currencies").count() == 8
        assert (
            spark.table("fresh_mart.rates_weekly").isEmpty()
            and spark.table("fresh_mart.rates_volatility").isEmpty()
        )


def test_load_overwrites_entire_day_unless_landing_is_rejected(spark, warehouse):
    def load_and_get_values(*quotes):
        loading.load_rates(warehouse, make_df(spark, "raw_quotes", quotes))
        return [
            value
            for (value,) in collect_sorted_rows(warehouse.rates.read().select("value"))
        ]

    assert load_and_get_values(
        make_quote("USD", "1"), make_quote("EUR", "2"), make_quote("USD", "9", on=1)
    ) == [1, 2, 9]
    assert load_and_get_values(make_quote("USD", "3", minute=1)) == [3, 9]
    assert load_and_get_values(
        make_quote("USD", "4", minute=2),
        make_quote("EUR", "?", minute=2),
        *[make_quote("USD", "5", minute=3)] * 2,
    ) == [3, 9]
    assert load_and_get_values(make_quote("AUD", "?", minute=4)) == [9]
    assert collect_sorted_rows(warehouse.refused_landings.read().select("reason")) == [
        ("bad_value",),
        ("repeated_code",),
    ]


def test_backfill_resumes_after_interruption_and_loads_late_arriving_data(
    spark, warehouse, monkeypatch
):
    quotes = [make_quote("USD", str(offset), on=offset) for offset in range(4)]
    raw_df = make_df(spark, "raw_quotes", quotes)
    original_load_rates = loading.load_rates
    completed_loads = []

    def fail_after_second_load(*args):
        completed_loads.append(original_load_rates(*args))
        if len(completed_loads) == 2:
            raise InterruptedError

    monkeypatch.setattr(loading, "load_rates", fail_after_second_load)
    with pytest.raises(InterruptedError):
        loading.backfill_rates(warehouse, raw_df, days_per_step=2)

    reopened_warehouse = Warehouse(spark, warehouse.root, "resumed_backfill")
    assert loading.backfill_rates(reopened_warehouse, raw_df) == [day(2), day(3)]
    assert loading.backfill_rates(reopened_warehouse, raw_df) == []
    updated_raw_df = make_df(
        spark, "raw_quotes", [*quotes, make_quote("USD", "7", on=1, minute=9)]
    )
    assert loading.backfill_rates(reopened_warehouse, updated_raw_df) == [day(1)]
    assert collect_sorted_rows(reopened_warehouse.rates.read().select("value")) == [
        (0,),
        (2,),
        (3,),
        (7,),
    ]


def test_pipeline_output_is_independent_of_fetch_batching(spark, warehouse):
    initial_fetches = [
        make_fetch(1, make_sheet(("USD", "1"))),
        make_fetch(2, make_sheet(("USD", "2")), source=2),
    ]
    # The malformed price is synthetic test data.
    bad_price_fetch = make_fetch(3, make_sheet(("USD", "?")), minute=5)
    for fetches in (
        initial_fetches,
        [*initial_fetches, bad_price_fetch],
        [*initial_fetches, bad_price_fetch],
    ):
        chain.run_pipeline(warehouse, make_df(spark, "feed_documents", fetches))
    assert collect_sorted_rows(
        warehouse.weekly.read().select("source_id", "close_rate")
    ) == [(2, 2)]
    assert collect_sorted_rows(
        warehouse.refused_landings.read().select("source_id", "reason")
    ) == [(1, "bad_value")]


def test_quarantine_preserves_duplicates_and_is_idempotent(spark, warehouse):
    raw_df = make_df(
        spark,
        "raw_quotes",
        [make_quote("USD", "?"), make_quote("USD", "?"), make_quote("EUR", "1")],
    )
    for _ in range(2):
        loading.quarantine_quotes(warehouse, raw_df)
        assert warehouse.quarantined_quotes.read().count() == 2


def test_load_uses_warehouse_currencies_and_seeding_keeps_existing_codes(
    spark, warehouse
):
    setup.seed_currencies(
        warehouse, make_df(spark, "currencies", [("AUD", None), ("USD", "Dollar")])
    )
    setup.seed_currencies(warehouse, setup.default_currencies(spark))
    loading.load_rates(
        warehouse,
        make_df(
            spark,
            "raw_quotes",
            [make_quote("AUD", "1"), make_quote("USD", "2"), make_quote("CAD", "3")],
        ),
    )
    assert collect_sorted_rows(warehouse.rates.read().select("char_code")) == [
        ("AUD",),
        ("USD",),
    ]
    assert_same_rows(
        warehouse.currencies.read(), [("AUD", None), *setup.DEFAULT_CURRENCIES]
    )


def test_replaying_stale_landing_does_not_overwrite_corrections(spark, warehouse):
    stale_quotes = [
        make_quote("USD", "1"),
        make_quote("USD", "1", source=2),
        make_quote("USD", "1", source=3),
    ]
    corrections = [
        make_quote("USD", "2", minute=5),
        make_quote("AUD", "2", minute=5, source=2),
    ]
    for quotes in (corrections, stale_quotes):
        loading.load_rates(warehouse, make_df(spark, "raw_quotes", quotes))
    assert collect_sorted_rows(warehouse.rates.read().select("source_id", "value")) == [
        (1, 2),
        (3, 1),
    ]


def test_backfill_retries_date_after_missing_currency_is_seeded(spark, warehouse):
    raw_df = make_df(
        spark, "raw_quotes", [make_quote("USD", "1"), make_quote("AUD", "2")]
    )
    codes = ["USD", "AUD"]
    loading.backfill_rates(warehouse, raw_df, codes=codes)
    assert warehouse.rates.is_empty()
    setup.seed_currencies(warehouse, make_df(spark, "currencies", [("AUD", None)]))
    assert loading.backfill_rates(warehouse, raw_df, codes=codes) == [day(0)]
    assert warehouse.rates.read().count() == 2


def test_any_duplicate_code_rejects_landing_with_many_tracked_codes(spark):
    codes = [f"C{i}" for i in range(130)]
    unique_quotes = [make_quote(code, "1", source=0) for code in codes]
    duplicate_quotes = [
        make_quote(code, value, source=source)
        for source, code in enumerate(codes, 1)
        for value in "12"
    ]
    rates_df, rejected_df = get_latest_valid_rates(
        make_df(spark, "raw_quotes", unique_quotes + duplicate_quotes),
        [*codes, codes[0]],
    )
    assert_same_rows(
        rates_df.select("source_id", "char_code"), [(0, code) for code in codes]
    )
    assert_same_rows(
        rejected_df.select("source_id", "reason"),
        [(source, "repeated_code") for source in range(1, 131)],
    )

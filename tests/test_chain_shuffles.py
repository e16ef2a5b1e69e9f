"""Test that the pipeline avoids unnecessary shuffles of feed documents and rates."""

import pytest

from ratemill import frames
from ratemill.functions.dates import DateRange
from ratemill.plans import chain, landing
from tests.helpers import (
    assert_same_rows,
    make_timestamp,
    day,
    make_fetch,
    make_df,
    collect_sorted_rows,
    make_sheet,
)

SHEET = make_sheet(("USD", "1"))


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def record_calls(monkeypatch, target, name, capture) -> list:
    """Spy on a function and return a list that records `capture(*args)` for each call."""
    calls, original = [], getattr(target, name)
    monkeypatch.setattr(
        target, name, lambda *args: calls.append(capture(*args)) or original(*args)
    )
    return calls


@pytest.mark.parametrize(
    "broadcast_rows, compared_ids", [(4, range(3, 11)), (3, range(1, 11))]
)
def test_deduplication_skips_unique_keys_when_duplicate_keys_fit_broadcast_limit(
    spark, warehouse, monkeypatch, broadcast_rows, compared_ids
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", broadcast_rows)
    dedup_inputs = record_calls(
        monkeypatch,
        landing,
        "latest_version",
        lambda df, *_: df.select("fetch_id").distinct(),
    )
    non_conflicting = [
        make_fetch(1, SHEET),
        make_fetch(2, SHEET, on=1),
        make_fetch(20, None, minute=5),
        make_fetch(21, SHEET, minute=6, status=500),
    ]
    corrected = [
        make_fetch(3, SHEET, minute=5, source=2),
        make_fetch(4, SHEET, minute=5, source=2),
        make_fetch(5, SHEET, source=2),
    ]
    null_source = [
        make_fetch(6, SHEET, source=None),
        make_fetch(7, SHEET, minute=5, source=None),
    ]
    null_timestamp = [make_fetch(8, SHEET, source=3), (9, 3, day(0), None, 200, SHEET)]
    duplicates = [make_fetch(10, SHEET, source=4)] * 2
    fetches = non_conflicting + corrected + null_source + null_timestamp + duplicates
    landing.land_feed(warehouse, make_df(spark, "feed_documents", fetches))
    assert_same_rows(dedup_inputs[0], zip(compared_ids))
    assert_same_rows(
        warehouse.raw_quotes.read().select("fetch_id"), zip([1, 2, 4, 7, 8, 10])
    )


def test_catch_up_joins_fetches_only_for_previously_processed_dates(
    spark, warehouse, monkeypatch
):
    plan_has_join = record_calls(
        monkeypatch,
        chain,
        "land_feed",
        lambda _, fetches_df: "Join" in get_executed_plan(fetches_df),
    )
    null_key_fetches = [
        make_fetch(8, SHEET, source=None, on=1),
        (9, 1, None, make_timestamp(0), 200, SHEET),
    ]
    initial_fetches = [
        make_fetch(1, SHEET),
        make_fetch(2, SHEET, on=1),
        *null_key_fetches,
    ]
    chain.catch_up(
        warehouse,
        make_df(spark, "feed_documents", initial_fetches),
        DateRange(end=day(1)),
    )
    initial_rates = collect_sorted_rows(warehouse.rates.read())
    updated_fetches_df = make_df(
        spark, "feed_documents", [*initial_fetches, make_fetch(3, SHEET, source=2)]
    )
    chain.catch_up(warehouse, updated_fetches_df, DateRange(end=day(0)))

    assert plan_has_join == [False, True]
    assert_same_rows(warehouse.raw_quotes.read().select("fetch_id"), zip([1, 2, 3]))
    assert (
        collect_sorted_rows(warehouse.rates.read().where("source_id = 1"))
        == initial_rates
    )

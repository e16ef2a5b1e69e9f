"""Test that onboarding and mart builds reuse scans and shuffles."""

import pytest
from pyspark import StorageLevel

from ratemill.frames import kept_on_disk
from ratemill.operators.quotes import get_latest_valid_rates
from ratemill.plans import chain, setup
from ratemill.sources.versioned import VersionedTable
from tests.helpers import (
    assert_same_rows,
    make_timestamp,
    day,
    make_df,
    make_quote,
    series,
)


@pytest.fixture
def mart_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every write to a mart."""
    plans = []
    original_insert = VersionedTable._insert

    def record_insert(mart, df, overwrite):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        original_insert(mart, df, overwrite)

    monkeypatch.setattr(VersionedTable, "_insert", record_insert)
    return plans


def test_shared_dataframe_is_persisted_disk_only_and_unpersisted_on_error(spark):
    with pytest.raises(InterruptedError), kept_on_disk(spark.range(3)) as df:
        assert df.storageLevel == StorageLevel.DISK_ONLY
        raise InterruptedError
    assert df.storageLevel == StorageLevel.NONE


def test_latest_valid_rates_scans_input_once(spark):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    raw_df = make_df(
        spark,
        "raw_quotes",
        [make_quote("AUD", "1"), make_quote("USD", "2"), make_quote("AUD", "3", on=1)],
    )
    get_latest_valid_rates(raw_df.mapInArrow(count_rows, raw_df.schema), ["AUD"])
    assert rows_read.value == 3


def test_latest_valid_rates_handles_edge_cases(spark):
    # The malformed prices are synthetic test data.
    valid_fields = make_quote("AUD", "1")[3:]
    invalid_fields = make_quote("AUD", "?")[3:]
    null_keys = [
        (None, day(0), make_timestamp(0)),
        (6, None, make_timestamp(0)),
        (7, day(0), None),
    ]
    quotes = [
        *(make_quote("AUD", "1", source=1), make_quote("USD", "?", minute=5, source=1)),
        *(make_quote("AUD", "2", source=2), make_quote(None, None, minute=5, source=2)),
        *(
            make_quote("AUD", "3", source=3),
            *[make_quote("AUD", "9", minute=5, source=3)] * 2,
        ),
        *(
            make_quote("AUD", None, None, source=4),
            *[make_quote("USD", "?", source=4), make_quote(None, "?", source=4)] * 2,
        ),
        (5, day(0), None, *valid_fields),
        *((*key, *invalid_fields) for key in null_keys),
        make_quote("AUD", "7", source=7),
    ]
    rates_df, rejected_df = get_latest_valid_rates(
        make_df(spark, "raw_quotes", quotes), ["AUD"]
    )
    assert_same_rows(rates_df.select("source_id", "value"), [(3, 3), (4, None), (7, 7)])
    assert_same_rows(
        rejected_df,
        [
            (3, day(0), make_timestamp(0, 5), "repeated_code"),
            *((*key, "bad_value") for key in null_keys),
        ],
    )
    for rows, codes in (([], ["AUD"]), (quotes, [])):
        assert all(
            result_df.isEmpty()
            for result_df in get_latest_valid_rates(
                make_df(spark, "raw_quotes", rows), codes
            )
        )

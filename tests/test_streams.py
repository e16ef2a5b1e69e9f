"""Streams reach the batch result whatever the arrival order, the batch sizes and the restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from ratemill.plans.chain import run_pipeline
from ratemill.plans.landing import land_feed
from ratemill.plans.setup import create_scratch_warehouse
from ratemill.queries import marts_sql, streams_sql
from ratemill.schemas import TRACKED_CODES
from ratemill.sources.datasets import read_table, stream_table
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming import ingest, marts, outages
from ratemill.streaming.runner import run_available
from tests.awkward_tables import write_edge_case_tables
from tests.helpers import (
    add_file,
    assert_same_rows,
    make_timestamp,
    day,
    make_fetch,
    make_quote,
    make_rate,
    collect_sorted_rows,
    run_sql,
    series,
    make_sheet,
)


@pytest.fixture(scope="module")
def whole_dir(tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("whole"))


@pytest.fixture
def replay(spark, whole_dir, tmp_path, monkeypatch):
    """Feed a table to a job in three shuffled parts. The second batch fails once, after it has written everything."""

    def failing_once(warehouse, name, stream, apply):
        def apply_then_fail(batch, batch_id):
            apply(batch, batch_id)
            raise InterruptedError("stopped")

        run_available(warehouse, name, stream, apply_then_fail)

    def run(job, table: str) -> Warehouse:
        options = [TRACKED_CODES] if job is ingest.load_available else []
        rows = collect_sorted_rows(run_sql(whole_dir, f"FROM {table}"))
        random.Random(11).shuffle(rows)
        root = create_scratch_warehouse(read_table(spark, whole_dir, "currencies")).root

        def run_job():
            job(
                Warehouse(spark, root),
                stream_table(spark, str(tmp_path), table, files_per_batch=1),
                *options,
            )

        add_file(tmp_path, table, rows[0::3])
        run_job()
        add_file(tmp_path, table, rows[1::3])
        add_file(tmp_path, table, rows[2::3])
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="stopped"
        ):
            patch.setattr(f"{job.__module__}.run_available", failing_once)
            run_job()
        run_job()
        return Warehouse(spark, root)

    return run


@pytest.mark.parametrize(
    ("job", "table", "target", "sql"),
    [
        (ingest.load_available, "raw_quotes", "rates", streams_sql.LOADED_RATES),
        (marts.update_weekly_bars, "rates", "weekly", marts_sql.WEEKLY_BARS),
        (marts.update_alerts, "rates", "alerts", streams_sql.ALERTS),
        (marts.update_latest_rates, "rates", "latest_rates", streams_sql.LATEST_RATES),
        (outages.update_outages, "feed_documents", "outages", streams_sql.OUTAGES),
    ],
    ids=["load", "weekly", "alerts", "latest", "outages"],
)
def test_shuffled_batches_and_a_crash_do_not_change_the_result(
    replay, whole_dir, job, table, target, sql
):
    expected = run_sql(whole_dir, sql)
    assert_same_rows(
        getattr(replay(job, table), target).read().select(expected.column_names),
        expected,
    )


def test_shuffled_fetches_and_a_crash_land_like_one_batch(
    spark, replay, whole_dir, warehouse
):
    land_feed(warehouse, read_table(spark, whole_dir, "feed_documents"))
    streamed = replay(ingest.land_available, "feed_documents")
    assert_same_rows(
        streamed.raw_quotes.read().drop("landed_at"),
        warehouse.raw_quotes.read().drop("landed_at"),
    )
    assert_same_rows(streamed.refused_fetches.read(), warehouse.refused_fetches.read())


def test_shuffled_fetches_and_a_crash_end_like_one_run_of_the_chain(
    spark, replay, whole_dir
):
    expected = create_scratch_warehouse(read_table(spark, whole_dir, "currencies"))
    run_pipeline(expected, read_table(spark, whole_dir, "feed_documents"))
    streamed = replay(ingest.chain_available, "feed_documents")
    assert_same_rows(streamed.weekly.read(), expected.weekly.read())
    assert_same_rows(streamed.volatility.read(), expected.volatility.read())


@pytest.fixture
def deliver(spark, warehouse, tmp_path):
    def run(job, table: str, rows: list[tuple]) -> None:
        if rows:
            add_file(tmp_path, table, rows)
        job(warehouse, stream_table(spark, str(tmp_path), table))

    return run


def test_a_late_row_that_spoils_a_landing_brings_back_the_one_before(
    warehouse, deliver
):
    deliver(
        ingest.load_available,
        "raw_quotes",
        [make_quote("USD", "1"), make_quote("USD", "2", minute=5)],
    )
    loaded = collect_sorted_rows(warehouse.rates.read().select("value", "loaded_at"))
    deliver(ingest.load_available, "raw_quotes", [])
    assert (
        collect_sorted_rows(warehouse.rates.read().select("value", "loaded_at"))
        == loaded
        and loaded[0][0] == 2
    )
    deliver(ingest.load_available, "raw_quotes", [make_quote("USD", "2", minute=5)])
    assert collect_sorted_rows(warehouse.rates.read().select("value")) == [(1,)]
    deliver(ingest.load_available, "raw_quotes", [make_quote("EUR", "?")])
    assert warehouse.rates.is_empty()


def test_a_late_rate_withdraws_an_alert(warehouse, deliver):
    deliver(marts.update_alerts, "rates", [*series([10] * 30), make_rate(31, 11)])
    assert collect_sorted_rows(warehouse.alerts.read().select("rate_date")) == [
        (day(31),)
    ]
    deliver(marts.update_alerts, "rates", [make_rate(30, 11)])
    assert collect_sorted_rows(warehouse.alerts.read().select("rate_date")) == [
        (day(30),)
    ]


def test_a_late_failure_joins_two_outages(warehouse, deliver):
    an_hour_apart = [
        make_fetch(1, None, status=None),
        make_fetch(2, None, minute=60, status=500),
    ]
    deliver(outages.update_outages, "feed_documents", an_hour_apart)
    assert warehouse.outages.read().count() == 2
    deliver(
        outages.update_outages,
        "feed_documents",
        [make_fetch(3, None, minute=30, status=400)],
    )
    assert collect_sorted_rows(warehouse.outages.read()) == [
        (1, make_timestamp(0), make_timestamp(0, 60), 3, 1)
    ]


def test_a_corrected_sheet_reaches_the_marts_after_a_stop_between_the_stages(
    warehouse, deliver, monkeypatch
):
    def stop(*_):
        raise InterruptedError("stopped")

    deliver(
        ingest.chain_available,
        "feed_documents",
        [make_fetch(on, make_sheet(("USD", "1")), on) for on in range(30)],
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr("ratemill.plans.chain.update_marts", stop)
        deliver(
            ingest.chain_available,
            "feed_documents",
            [make_fetch(99, make_sheet(("EUR", "2")), on=29, minute=5)],
        )
    assert warehouse.volatility.read().count() == 1
    deliver(ingest.chain_available, "feed_documents", [])
    assert warehouse.volatility.read().isEmpty()
    last_week = (
        warehouse.weekly.read()
        .where("days_count < 7")
        .select("currency_code", "days_count")
    )
    assert collect_sorted_rows(last_week) == [("EUR", 1), ("USD", 1)]


def test_a_corrected_rate_replaces_the_old_one(warehouse, deliver):
    loaded_earlier = (*make_rate(0, 30)[:-1], make_timestamp(0))
    for arrival in (make_rate(0, 10), make_rate(0, 20), loaded_earlier):
        deliver(marts.update_weekly_bars, "rates", [arrival])
    assert collect_sorted_rows(
        warehouse.weekly.read().select("avg_rate", "days_count")
    ) == [(20, 1)]


def test_the_board_stays_compact(warehouse, deliver, monkeypatch):
    monkeypatch.setattr(marts, "BATCHES_PER_COMPACTION", 3)
    for arrival in (make_rate(0, 1), make_rate(40, 2), make_rate(40, 5)):
        deliver(marts.update_latest_rates, "rates", [arrival])
    assert collect_sorted_rows(
        warehouse.latest_rates.history().select("rate_per_unit", "rate_change")
    ) == [(5, 4)]


@pytest.mark.parametrize(
    ("job", "table", "arrival", "target"),
    [
        (
            ingest.load_available,
            "raw_quotes",
            lambda on: make_quote("USD", "1", on=on),
            "rates",
        ),
        (marts.update_weekly_bars, "rates", lambda on: make_rate(on, 1), "weekly"),
        (
            marts.update_alerts,
            "rates",
            lambda on: make_rate(on, 1 + on // 70),
            "alerts",
        ),
        (
            outages.update_outages,
            "feed_documents",
            lambda on: make_fetch(on, None, on, status=500),
            "outages",
        ),
    ],
    ids=["load", "weekly", "alerts", "outages"],
)
def test_a_daily_batch_opens_no_old_file(
    warehouse, deliver, job, table, arrival, target
):
    deliver(job, table, [arrival(on) for on in range(70)])
    before = getattr(warehouse, target).read().count()
    # January's files are corrupted on purpose, so that opening one fails the batch.
    january = Path(warehouse.root.removeprefix("file:")).glob(
        "*/*/*=2024-01-*/*.parquet"
    )
    originals = {
        file: file.read_bytes()
        for file in january
        if "calendar" not in file.parent.parent.name
    }
    for file, content in originals.items():
        file.write_bytes(bytes(len(content)))
    deliver(job, table, [arrival(70)])
    for file, content in originals.items():
        file.write_bytes(content)
    assert getattr(warehouse, target).read().count() == before + 1

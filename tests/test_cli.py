"""End-to-end tests for the command-line interface."""

import json

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ratemill.cli import main
from ratemill.sources.warehouse import Warehouse
from tests.helpers import (
    add_file,
    day,
    make_fetch,
    price,
    make_quote,
    collect_sorted_rows,
    series,
    make_sheet,
)


@pytest.fixture
def run(spark, tmp_path):
    def run_command(name: str, *options: object) -> Warehouse:
        root = str(tmp_path / "warehouse")
        main([name, "--warehouse", root, *map(str, options)], spark)
        return Warehouse(spark, root)

    return run_command


def test_backfill_loads_parquet_with_original_feed_field_names(run, tmp_path):
    partition_dir = tmp_path / "bucket" / "currencies" / f"date={day(0)}"
    partition_dir.mkdir(parents=True)
    quotes = pa.table({"CharCode": ["JPY"], "Nominal": ["100"], "Value": ["54,3250"]})
    pq.write_table(quotes, partition_dir / "currencies.parquet")
    run("setup")
    rates_df = run(
        "backfill", "--archive", tmp_path / "bucket", "--source-id", 7
    ).rates.read()
    assert collect_sorted_rows(
        rates_df.select("source_id", "rate_date", "rate_per_unit")
    ) == [(7, day(0), price(0.5433))]


def test_stream_and_query_commands_read_data_directory(spark, run, tmp_path):
    add_file(tmp_path, "rates", series([1, 3]))
    assert collect_sorted_rows(
        run("stream", "latest", "--data", tmp_path)
        .latest_rates.read()
        .select("rate_change")
    ) == [(2,)]
    main(
        [
            "query",
            "daily_returns",
            "--data",
            str(tmp_path),
            "--output",
            str(tmp_path / "returns"),
        ],
        spark,
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "returns")).select("return_pct")
    ) == [(None,), (200,)]


def test_quarantine_sketch_and_compact_commands_process_raw_zone(
    spark, run, tmp_path, capsys
):
    # The malformed price is synthetic test data.
    add_file(
        tmp_path,
        "raw_quotes",
        [make_quote("USD", "?"), make_quote("USD", "2", minute=1)],
    )
    run("quarantine", "--data", tmp_path)
    run("show", "quarantined_quotes")
    assert "bad_value" in capsys.readouterr().out
    assert collect_sorted_rows(
        run("sketch", "--data", tmp_path).quote_sketches.read().select("quote_rows")
    ) == [(2,)]
    run("compact-raw", "--data", tmp_path, "--output", tmp_path / "compacted")
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "compacted")).select("value")
    ) == [("2",)]


def test_backfill_before_setup_exits_without_recording_progress(run, tmp_path):
    add_file(tmp_path, "raw_quotes", [make_quote("USD", "2")])
    with pytest.raises(SystemExit, match="run setup first"):
        run("backfill", "--data", tmp_path)
    run("setup")
    assert collect_sorted_rows(
        run("backfill", "--data", tmp_path).rates.read().select("value")
    ) == [(2,)]


def test_onboarded_currency_persists_after_rerunning_setup_and_load(run, tmp_path):
    add_file(
        tmp_path,
        "feed_documents",
        [make_fetch(1, make_sheet(("USD", "1"), ("AUD", "2")))],
    )
    run("setup")
    run("stream", "chain", "--data", tmp_path)
    run("onboard", "AUD")
    run("setup")
    warehouse = run("load")
    assert collect_sorted_rows(
        warehouse.rates.read().select("value")
    ) == collect_sorted_rows(warehouse.weekly.read().select("close_rate"))
    assert warehouse.rates.read().count() == 2

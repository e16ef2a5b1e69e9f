"""Test that feed documents are parsed in small chunks regardless of batch size. All documents are synthetic."""

import tracemalloc

import pyarrow as pa
import pytest

from ratemill.plans.chain import run_pipeline
from ratemill.plans.landing import land_feed
from ratemill.sources.datasets import stream_table
from ratemill.streaming.ingest import land_available
from tests.helpers import add_file, make_arrow_table, make_fetch, make_df, make_sheet

ONE_FETCH = [make_fetch(1, make_sheet(("USD", "1")))]


@pytest.fixture
def openers(spark, monkeypatch):
    """Capture the functions that a job passes to `mapInArrow`."""
    df_class = type(spark.range(0))
    captured_funcs = []
    map_in_arrow = df_class.mapInArrow

    def record_call(df, func, schema):
        captured_funcs.append(func)
        return map_in_arrow(df, func, schema)

    monkeypatch.setattr(df_class, "mapInArrow", record_call)
    return captured_funcs


def assert_parses_large_batch_in_bounded_memory(parse_batches):
    bodies = [
        make_sheet(*[("USD", str(fetch_id))] * 20) if fetch_id % 10 else None
        for fetch_id in range(1500)
    ]
    batches = make_arrow_table(
        "feed_documents",
        [make_fetch(*id_and_body) for id_and_body in enumerate(bodies)],
    ).to_batches()
    tracemalloc.start()
    try:
        parsed = pa.Table.from_batches(parse_batches(iter(batches)))
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 4_000_000
    assert parsed["fetch_id"].to_pylist() == list(range(1500))
    values = [
        content and [quote["value"] for quote in content["quotes"]]
        for content in parsed["content"].to_pylist()
    ]
    assert values == [
        body and [str(fetch_id)] * 20 for fetch_id, body in enumerate(bodies)
    ]


def test_streaming_landing_parses_in_bounded_memory(
    spark, warehouse, tmp_path, openers
):
    add_file(tmp_path, "feed_documents", ONE_FETCH)
    land_available(warehouse, stream_table(spark, str(tmp_path), "feed_documents"))
    assert_parses_large_batch_in_bounded_memory(*openers)


def test_batch_landing_parses_in_bounded_memory(spark, warehouse, openers):
    land_feed(warehouse, make_df(spark, "feed_documents", ONE_FETCH))
    assert_parses_large_batch_in_bounded_memory(*openers)


def test_pipeline_parses_in_bounded_memory(spark, warehouse, openers):
    run_pipeline(warehouse, make_df(spark, "feed_documents", ONE_FETCH))
    assert_parses_large_batch_in_bounded_memory(*openers)


@pytest.fixture
def long_fetches(spark):
    """Generate 6 MB of feed documents per core, each with a distinct source ID."""
    num_cores = spark.sparkContext.defaultParallelism
    padded_df = make_df(
        spark,
        "feed_documents",
        [make_fetch(1, make_sheet(("USD", "1")) + b" " * 200_000)],
    )
    ids_df = spark.range(30 * num_cores, numPartitions=num_cores).selectExpr(
        "id AS fetch_id", "id AS source_id"
    )
    return ids_df.crossJoin(padded_df.drop(*ids_df.columns).hint("broadcast"))


@pytest.fixture
def received(spark, monkeypatch):
    """Return a callable reporting how many documents reach Python workers in batches under 2 MB and in larger ones."""
    df_class = type(spark.range(0))
    small_batch_rows = spark.sparkContext.accumulator(0)
    large_batch_rows = spark.sparkContext.accumulator(0)
    map_in_arrow = df_class.mapInArrow

    def count_rows(batch):
        (small_batch_rows if batch.nbytes < 2_000_000 else large_batch_rows).add(
            batch.num_rows
        )
        return batch

    def map_and_count_rows(df, func, schema):
        return map_in_arrow(df, lambda batches: func(map(count_rows, batches)), schema)

    monkeypatch.setattr(df_class, "mapInArrow", map_and_count_rows)
    return lambda: (small_batch_rows.value, large_batch_rows.value)


def test_landing_limits_arrow_batch_size(spark, warehouse, long_fetches, received):
    original_limit = spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch")
    land_feed(warehouse, long_fetches)
    assert received() == (long_fetches.count(), 0)
    assert warehouse.raw_quotes.read().count() == long_fetches.count()
    assert (
        spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == original_limit
    )


def test_pipeline_limits_arrow_batch_size(warehouse, long_fetches, received):
    run_pipeline(warehouse, long_fetches)
    assert received() == (long_fetches.count(), 0)
    assert warehouse.weekly.read().count() == long_fetches.count()

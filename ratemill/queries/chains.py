"""Queries that run multi-job pipelines, from sheets or raw quotes through to the marts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ratemill.functions.dates import ALL_DAYS, DateRange
from ratemill.operators.constraints import foreign_key_violations, is_known_currency
from ratemill.operators.directory import is_well_formed_code
from ratemill.operators.quotes import collect_currency_codes
from ratemill.operators.reports import stored_rows_per_series
from ratemill.plans import chain
from ratemill.plans.marts import rebuild_marts
from ratemill.plans.setup import create_scratch_warehouse
from ratemill.schemas import TRACKED_CODES, VOLATILITY_KEY, WEEKLY_KEY
from ratemill.sources.datasets import read_table
from ratemill.sources.warehouse import Warehouse

STOP_AFTER = date(2024, 8, 18)


def feed_to_marts(
    spark: SparkSession, data_dir: str, days: DateRange = ALL_DAYS
) -> DataFrame:
    """Load the fetched sheets through the raw zone and the rate table into both marts, and return the weekly mart."""
    warehouse = create_scratch_warehouse(read_table(spark, data_dir, "currencies"))
    chain.run_pipeline(warehouse, read_table(spark, data_dir, "feed_documents"), days)
    return warehouse.weekly.read()


def feed_catch_up_restart(
    spark: SparkSession, data_dir: str, stop_after: date = STOP_AFTER
) -> DataFrame:
    """Catch up through `stop_after`, reopen the warehouse and resume, then return the volatility mart's scores."""
    fetches = read_table(spark, data_dir, "feed_documents")
    warehouse = create_scratch_warehouse(read_table(spark, data_dir, "currencies"))
    chain.catch_up(warehouse, fetches, DateRange(end=stop_after))

    reopened_warehouse = Warehouse(spark, warehouse.root)
    chain.catch_up(reopened_warehouse, fetches)
    return reopened_warehouse.volatility.read().select(
        *VOLATILITY_KEY, "rate_per_unit", "z_score"
    )


def reload_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both marts from a copy of the rates, update all three from the raw zone, and return the weekly closes."""
    warehouse = create_scratch_warehouse(
        read_table(spark, data_dir, "currencies"), read_table(spark, data_dir, "rates")
    )
    rebuild_marts(warehouse, warehouse.rates.read())
    chain.load_to_marts(
        warehouse, read_table(spark, data_dir, "raw_quotes"), codes=TRACKED_CODES
    )
    return warehouse.weekly.read().select(*WEEKLY_KEY, "close_rate", "days_count")


def onboard_currencies(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = None
) -> DataFrame:
    """Add currencies to a populated warehouse, by default every well-formed new code in the raw zone.

    Returns a per-series summary of the resulting rate table and both marts.
    """
    currencies, rates, raw = (
        read_table(spark, data_dir, name)
        for name in ("currencies", "rates", "raw_quotes")
    )
    warehouse = create_scratch_warehouse(
        currencies, rates.where(is_known_currency(currencies))
    )
    rebuild_marts(warehouse, warehouse.rates.read())
    if codes is None:
        quoted_codes = raw.select("char_code").distinct().where(is_well_formed_code())
        codes = collect_currency_codes(foreign_key_violations(quoted_codes, currencies))
    chain.onboard_currencies(warehouse, raw, codes)
    return stored_rows_per_series(
        warehouse.rates.read(), warehouse.weekly.read(), warehouse.volatility.read()
    )

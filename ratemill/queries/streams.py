"""Queries that stream a table, process all available data, and return the resulting sink table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.operators.reports import rates_in_context
from ratemill.plans.setup import create_scratch_warehouse
from ratemill.schemas import FEED_DAY_KEY, TRACKED_CODES
from ratemill.sources.datasets import read_table, stream_table
from ratemill.sources.warehouse import Warehouse
from ratemill.streaming import ingest, marts, outages


def stream_land_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sheets into the raw zone and return the current fetch and its quote count per source and day."""
    warehouse = Warehouse.scratch(spark)
    ingest.land_available(warehouse, stream_table(spark, data_dir, "feed_documents"))
    quotes_by_fetch = warehouse.raw_quotes.read().groupBy(
        *FEED_DAY_KEY, "fetch_id", "fetched_at"
    )
    return quotes_by_fetch.agg(F.count("*").alias("quote_count"))


def stream_feed_to_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream sheets into the rate table and both marts, and return each rate with its weekly close and z-score."""
    warehouse = create_scratch_warehouse(read_table(spark, data_dir, "currencies"))
    ingest.chain_available(warehouse, stream_table(spark, data_dir, "feed_documents"))
    return rates_in_context(
        warehouse.rates.read(), warehouse.weekly.read(), warehouse.volatility.read()
    )


def stream_load_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream raw quotes into an empty rate table and return the table."""
    warehouse = create_scratch_warehouse(read_table(spark, data_dir, "currencies"))
    ingest.load_available(
        warehouse, stream_table(spark, data_dir, "raw_quotes"), TRACKED_CODES
    )
    return warehouse.rates.read().drop("loaded_at")


def stream_weekly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update the weekly mart from the rate stream, including late-arriving data, and return it."""
    warehouse = Warehouse.scratch(spark)
    marts.update_weekly_bars(warehouse, stream_table(spark, data_dir, "rates"))
    return warehouse.weekly.read()


def stream_volatility_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create, update and retract anomaly alerts from the rate stream, and return the active alerts."""
    warehouse = Warehouse.scratch(spark)
    marts.update_alerts(warehouse, stream_table(spark, data_dir, "rates"))
    return warehouse.alerts.read()


def stream_latest_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain and return a table of the latest rate and most recent change for each series."""
    warehouse = Warehouse.scratch(spark)
    marts.update_latest_rates(warehouse, stream_table(spark, data_dir, "rates"))
    return warehouse.latest_rates.read()


def stream_fetch_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the fetch log, sessionize each source's failed requests into outages, and return the outages."""
    warehouse = Warehouse.scratch(spark)
    outages.update_outages(warehouse, stream_table(spark, data_dir, "feed_documents"))
    return warehouse.outages.read()

"""Jobs that create a warehouse and import historical rates."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratemill.frames import checkpoint_df, create_small_df
from ratemill.operators.constraints import (
    foreign_key_violations,
    is_known_currency,
    primary_key_violations,
    require_no_rows,
)
from ratemill.schemas import CURRENCIES, RATE_KEY
from ratemill.session import run_concurrently
from ratemill.sources.tables import Table
from ratemill.sources.warehouse import Warehouse

# The tracked currencies with their Russian names, used when a warehouse has no currency list of its own.
DEFAULT_CURRENCIES = (
    ("USD", "Доллар США"),
    ("EUR", "Евро"),
    ("GBP", "Фунт стерлингов"),
    ("CNY", "Юань"),
    ("JPY", "Йена"),
    ("CHF", "Швейцарский франк"),
    ("HKD", "Гонконгский доллар"),
    ("TRY", "Турецкая лира"),
)


def default_currencies(spark: SparkSession) -> DataFrame:
    """Return the built-in currency list as a DataFrame."""
    return create_small_df(spark, DEFAULT_CURRENCIES, CURRENCIES)


def create_tables(warehouse: Warehouse) -> list[Table]:
    """Declare the currency and rate tables, both marts with their views, and the namespaces if they do not exist."""
    warehouse.weekly.declare_view()
    warehouse.volatility.declare_view()
    return [
        warehouse.currencies,
        warehouse.rates,
        warehouse.weekly,
        warehouse.volatility,
    ]


def seed_currencies(warehouse: Warehouse, currencies: DataFrame) -> None:
    """Validate the primary key and upsert the currencies. Rows are never deleted, as rates may reference them."""
    require_no_rows(
        primary_key_violations(currencies, ["char_code"]),
        "Currency codes must be present and unique",
    )
    existing = warehouse.currencies.read()
    currencies = currencies.select("char_code", "name")
    if currencies.join(existing, "char_code", "left_semi").subtract(existing).isEmpty():
        warehouse.currencies.append(currencies.join(existing, "char_code", "left_anti"))
    else:
        merged = checkpoint_df(
            existing.join(currencies, "char_code", "left_anti").union(currencies)
        )
        warehouse.currencies.overwrite_partitions(merged)


def import_rates(warehouse: Warehouse, rates: DataFrame) -> None:
    """Append historical rates unchanged, skipping keys that already exist.

    A null or duplicate key fails the import before any write. Rates in unknown currencies go to `set_aside_rates`.
    """
    require_no_rows(
        primary_key_violations(rates, RATE_KEY), "Rate keys must be present and unique"
    )
    currencies = warehouse.currencies.read()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.set_aside_rates.append_new(
            foreign_key_violations(rates, currencies)
        ),
        lambda: warehouse.rates.append_new(
            _with_null_landed_at(rates.where(is_known_currency(currencies)))
        ),
    )


def set_up_warehouse(
    warehouse: Warehouse, currencies: DataFrame, rates: DataFrame | None = None
) -> None:
    """Declare the tables, seed the currencies and import any historical rates. This is idempotent."""
    create_tables(warehouse)
    seed_currencies(warehouse, currencies)
    if rates is not None:
        import_rates(warehouse, rates)


def create_scratch_warehouse(
    currencies: DataFrame, rates: DataFrame | None = None
) -> Warehouse:
    """Copy already validated tables into a scratch warehouse, so jobs can run without modifying the originals."""
    warehouse = Warehouse.scratch(currencies.sparkSession)
    warehouse.currencies.append(currencies)
    if rates is not None:
        warehouse.rates.append(_with_null_landed_at(rates))
    return warehouse


def _with_null_landed_at(rates: DataFrame) -> DataFrame:
    return rates.withColumn("landed_at", F.lit(None))
